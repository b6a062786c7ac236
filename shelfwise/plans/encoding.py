"""Splits and integer encodings of the valid ratings and of score requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.isbn import canonical_isbn
from shelfwise.functions.tokens import utc_date
from shelfwise.operators.indexing import (
    apply_dictionaries,
    apply_dictionary,
    extend_dictionary,
    fit_dictionaries,
    frequency_dictionary,
    read_extended,
    save_dictionary,
)
from shelfwise.operators.split import TRAIN, keyed_split, random_split
from shelfwise.operators.validate import TYPED_COLUMNS, ingest
from shelfwise.plans.reference_sql import LABELLED_CTE, REQUESTS_CTE, VALID_RATINGS_CTE
from shelfwise.session import new_scratch_path
from shelfwise.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(read_table(spark, tables_dir, "rates", *TYPED_COLUMNS))


def keyed_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with its hash bucket and train/test label."""
    return keyed_split(_valid(spark, tables_dir)).select("user_id", "isbn", "rating", "bucket", "split")


def random_split_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every valid rating labelled train or test by a seeded per-row draw."""
    return random_split(_valid(spark, tables_dir), 0.8, seed).select(
        "user_id", "isbn", "rating", "rated_at", "split")


def isbn_dictionary(valid: DataFrame, path: str | None = None) -> DataFrame:
    """Canonical ISBNs numbered by falling row count: ``isbn``, ``n``, ``idx``."""
    dictionary = frequency_dictionary(valid, "isbn").select(
        F.col("label").alias("isbn"), "n", "idx")
    if path is not None:
        dictionary = save_dictionary(dictionary, path)
    return dictionary


def index_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISBN dictionary, kept as a table for mapping results back."""
    return isbn_dictionary(_valid(spark, tables_dir), new_scratch_path(spark, "isbn-dictionary"))


def extend_isbn_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISBN dictionary as monthly refreshes would have grown it.

    Each month of arrival (UTC) extends the kept dictionary, so a book keeps the
    number of its first month for good.
    """
    month = F.trunc(utc_date("loaded_at"), "month").alias("month")
    path, target = new_scratch_path(spark, "monthly-isbns"), new_scratch_path(spark, "isbn-index")
    counts = _valid(spark, tables_dir).groupBy(month, F.col("isbn").alias("label")).agg(F.count("*").alias("n"))
    counts.write.partitionBy("month").parquet(path)
    counts = spark.read.schema("label string, n long, month date").parquet(path)
    dictionary = read_extended(spark, target)
    for row in counts.select("month").distinct().orderBy("month").collect():
        dictionary = extend_dictionary(counts.where(F.col("month") == F.lit(row["month"])), target, row["month"])
    return dictionary.select(F.col("label").alias("isbn"), "idx", "added")


# A book's number follows from its first month and its rank there.
EXTEND_ISBN_INDEX_SQL = "WITH " + VALID_RATINGS_CTE + """,
monthly AS (
  SELECT isbn, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS month, count(*) AS n,
         row_number() OVER (PARTITION BY isbn ORDER BY CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE)) AS place
  FROM valid GROUP BY isbn, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE)
)
SELECT isbn, CAST(row_number() OVER (ORDER BY month, n DESC, isbn) - 1 AS INTEGER) AS idx, month AS added
FROM monthly WHERE place = 1"""


def index_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids numbered by falling row count, ids compared as text on ties."""
    dictionary = frequency_dictionary(_valid(spark, tables_dir), F.col("user_id").cast("string"))
    return dictionary.select(F.col("label").cast("int").alias("user_id"), "label", "n", "idx")


def index_user_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User handles exactly as stored, numbered by falling frequency."""
    users = read_table(spark, tables_dir, "users")
    dictionary = frequency_dictionary(users, "handle").select(
        F.col("label").alias("handle"), "n", "idx")
    return save_dictionary(dictionary, new_scratch_path(spark, "handle-dictionary"))


def index_rating_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings with user, ISBN and rating indexes from saved dictionaries."""
    valid = _valid(spark, tables_dir).select("user_id", "isbn", "rating")
    path = new_scratch_path(spark, "rating-encodings")
    dictionaries = fit_dictionaries(valid, ["user_id", "isbn", "rating"], path)
    return apply_dictionaries(valid, dictionaries).select(
        "user_id", "isbn", "rating", "user_id_idx", "isbn_idx", "rating_idx").withColumnsRenamed(
        {"user_id_idx": "user_idx"})


def index_request_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests' books encoded with the ratings' ISBN dictionary.

    Books missing from the dictionary share the extra index n.
    """
    dictionary = isbn_dictionary(_valid(spark, tables_dir)).select(F.col("isbn").alias("label"), "idx")
    requests = read_table(spark, tables_dir, "score_requests").select(
        "request_id", canonical_isbn("isbn").alias("isbn"))
    return apply_dictionary(requests, dictionary, "isbn", "idx", handle_unseen="keep")


def cold_start_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests whose user and canonical book both occur in training rows."""
    train = keyed_split(_valid(spark, tables_dir)).filter(F.col("split") == TRAIN)
    requests = read_table(spark, tables_dir, "score_requests").select(
        "request_id", "user_id", canonical_isbn("isbn").alias("isbn"))
    return (requests.join(train.select("user_id").distinct(), "user_id", "left_semi")
            .join(train.select("isbn").distinct(), "isbn", "left_semi")
            .select("request_id", F.col("user_id").cast("int").alias("user_id"), "isbn"))


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

KEYED_SPLIT_SQL = "WITH " + LABELLED_CTE + """
SELECT user_id, isbn, rating, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM labelled"""

INDEX_ISBNS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT isbn, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, isbn) - 1 AS INTEGER) AS idx
FROM valid GROUP BY isbn"""

INDEX_USER_IDS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, CAST(user_id AS VARCHAR) AS label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(user_id AS VARCHAR)) - 1 AS INTEGER) AS idx
FROM valid GROUP BY user_id"""

INDEX_USER_HANDLES_SQL = """
SELECT handle, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, handle) - 1 AS INTEGER) AS idx
FROM users GROUP BY handle"""

INDEX_RATING_COLUMNS_SQL = "WITH " + VALID_RATINGS_CTE + """,
u AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, CAST(user_id AS VARCHAR)) - 1 AS i
      FROM valid GROUP BY user_id),
b AS (SELECT isbn, row_number() OVER (ORDER BY count(*) DESC, isbn) - 1 AS i FROM valid GROUP BY isbn),
r AS (SELECT rating, row_number() OVER (ORDER BY count(*) DESC, CAST(rating AS VARCHAR)) - 1 AS i
      FROM valid GROUP BY rating)
SELECT v.user_id, v.isbn, v.rating, CAST(u.i AS INTEGER) AS user_idx, CAST(b.i AS INTEGER) AS isbn_idx,
       CAST(r.i AS INTEGER) AS rating_idx
FROM valid v JOIN u ON v.user_id = u.user_id JOIN b ON v.isbn = b.isbn JOIN r ON v.rating = r.rating"""

INDEX_REQUEST_ISBNS_SQL = "WITH " + VALID_RATINGS_CTE + "," + REQUESTS_CTE + """,
dict AS (SELECT isbn, row_number() OVER (ORDER BY count(*) DESC, isbn) - 1 AS idx
         FROM valid GROUP BY isbn)
SELECT request_id, q.isbn,
       CAST(CASE WHEN q.isbn IS NULL THEN NULL
                 ELSE coalesce(d.idx, (SELECT count(*) FROM dict)) END AS INTEGER) AS idx
FROM requests q LEFT JOIN dict d ON q.isbn = d.isbn"""

COLD_START_FILTER_SQL = "WITH " + LABELLED_CTE + "," + REQUESTS_CTE + """
SELECT request_id, CAST(user_id AS INTEGER) AS user_id, isbn FROM requests
WHERE user_id IN (SELECT user_id FROM train) AND isbn IN (SELECT isbn FROM train)"""
