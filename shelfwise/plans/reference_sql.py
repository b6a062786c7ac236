"""Shared SQL fragments for cross-checking jobs with DuckDB.

Each job module keeps its own full SQL beside the job that it checks; the
common table expressions here spell out, in DuckDB's dialect, the canonical
ISBN rule, the validation of the raw ratings table (``rates``) and the keyed
split, so those SQL texts do not repeat them.
"""


def canonical_isbn_ctes(prefix: str, source: str) -> str:
    """CTEs ending in ``<prefix>_canon``: every column of ``source`` plus
    ``canonical``, the canonical ISBN-10 of its ``isbn`` column or NULL.

    Weights 10..2 apply to the nine body digits of a 978-prefixed ISBN-13.
    """
    return rf"""
{prefix}_sq AS (
  SELECT *, upper(regexp_replace(isbn, '[\s-]', '', 'g')) AS _squeezed FROM {source}
),
{prefix}_ck AS (
  SELECT *, (11 - (10 * TRY_CAST(substr(_squeezed, 4, 1) AS INTEGER)
                 + 9 * TRY_CAST(substr(_squeezed, 5, 1) AS INTEGER)
                 + 8 * TRY_CAST(substr(_squeezed, 6, 1) AS INTEGER)
                 + 7 * TRY_CAST(substr(_squeezed, 7, 1) AS INTEGER)
                 + 6 * TRY_CAST(substr(_squeezed, 8, 1) AS INTEGER)
                 + 5 * TRY_CAST(substr(_squeezed, 9, 1) AS INTEGER)
                 + 4 * TRY_CAST(substr(_squeezed, 10, 1) AS INTEGER)
                 + 3 * TRY_CAST(substr(_squeezed, 11, 1) AS INTEGER)
                 + 2 * TRY_CAST(substr(_squeezed, 12, 1) AS INTEGER)) % 11) % 11 AS _check
  FROM {prefix}_sq
),
{prefix}_c10 AS (
  SELECT *, CASE WHEN regexp_full_match(_squeezed, '978[0-9]{{10}}')
                 THEN substr(_squeezed, 4, 9) || CASE WHEN _check = 10 THEN 'X'
                                                      ELSE CAST(_check AS VARCHAR) END
                 ELSE _squeezed END AS _cand
  FROM {prefix}_ck
),
{prefix}_canon AS (
  SELECT * EXCLUDE (_squeezed, _check, _cand),
         CASE WHEN regexp_full_match(_cand, '[0-9]{{9}}[0-9X]') THEN _cand END AS canonical
  FROM {prefix}_c10
)"""


# Validation reason of every raw rates row (``annotated``), then the valid rows
# typed as ratings (``valid``).
VALID_RATINGS_CTE = canonical_isbn_ctes("r", "rates") + r""",
annotated AS (
  SELECT user_id, isbn, rating, rated_at, loaded_at, source, canonical,
         CASE WHEN canonical IS NULL THEN 'isbn'
              WHEN rating IS NULL OR rating < 0 OR rating > 10 THEN 'rating'
              WHEN user_id < -2147483648 OR user_id > 2147483647 THEN 'user_id'
         END AS reason
  FROM r_canon
),
valid AS (
  SELECT CAST(user_id AS INTEGER) AS user_id, canonical AS isbn, CAST(rating AS INTEGER) AS rating,
         rated_at, loaded_at, source
  FROM annotated WHERE reason IS NULL
)"""

# Valid ratings labelled by the seeded (user, isbn) hash bucket (seed 42,
# buckets below 80 train).
LABELLED_CTE = VALID_RATINGS_CTE + r""",
labelled AS (
  SELECT *, CAST(CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || isbn), 1, 8)
                      AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM valid
),
train AS (SELECT * FROM labelled WHERE bucket < 80),
test AS (SELECT * FROM labelled WHERE bucket >= 80)"""

# Score requests with the canonical form of their ISBN (``requests``).
REQUESTS_CTE = canonical_isbn_ctes("q", "score_requests") + """,
requests AS (SELECT request_id, user_id, isbn AS raw_isbn, canonical AS isbn FROM q_canon)"""
