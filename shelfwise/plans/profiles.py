"""Profiles of the valid ratings: per-book and per-user statistics, skew,
matrix shape, approximate sketches, samples and previews.

All per-key statistics aggregate before any join (partial aggregation runs
map-side), so a best-seller drawing a large share of all rows is reduced to
one row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.split import sample_rows
from shelfwise.operators.validate import TYPED_COLUMNS, ingest
from shelfwise.plans.reference_sql import VALID_RATINGS_CTE
from shelfwise.session import scratch_root
from shelfwise.sources.tables import read_table

HOT_KEYS = 10
POPULAR_BOOKS = 100
QUANTILES = (0.25, 0.5, 0.75, 0.9)


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(read_table(spark, tables_dir, "rates", *TYPED_COLUMNS))


def _mean_score() -> F.Column:
    return F.avg(F.when(F.col("rating") > 0, F.col("rating").cast("double")))


def _latest() -> F.Column:
    # The winning row of a pair: latest rated_at, then latest loaded_at, then highest rating.
    return F.max(F.struct("rated_at", "loaded_at", "rating"))


def book_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: rows, distinct raters, scored rows, mean score, catalogue membership."""
    per_isbn = valid_ratings(spark, tables_dir).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("raters"),
        F.count_if(F.col("rating") > 0).alias("scored"), _mean_score().alias("mean_score"))
    books = read_table(spark, tables_dir, "books", "isbn", F.lit(True).alias("_known"))
    return (per_isbn.join(books, "isbn", "left")
            .withColumn("in_catalogue", F.coalesce(F.col("_known"), F.lit(False))).drop("_known"))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct books, mean score, first and last rating time."""
    return valid_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("isbn").alias("books"),
        _mean_score().alias("mean_score"), F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """Each (user, book) pair's current rating and how many rows it had."""
    return (valid.groupBy("user_id", "isbn")
            .agg(_latest().alias("_w"), F.count(F.lit(1)).alias("n"))
            .select("user_id", "isbn", F.col("_w.rating").alias("rating"),
                    F.col("_w.rated_at").alias("rated_at"), "n"))


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each book."""
    return latest_per_pair(valid_ratings(spark, tables_dir))


def conflicting_rerating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, book) pairs rated with at least two different scores."""
    return (valid_ratings(spark, tables_dir).groupBy("user_id", "isbn")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct("rating").alias("distinct_ratings"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 _latest().alias("_w"))
            .filter(F.col("distinct_ratings") >= 2)
            .select("user_id", "isbn", "n", "distinct_ratings", "min_rating", "max_rating",
                    F.col("_w.rating").alias("latest_rating")))


def matrix_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, users, books, distinct pairs and density of the rating matrix."""
    pairs = (valid_ratings(spark, tables_dir).groupBy("user_id", "isbn")
             .agg(F.count(F.lit(1)).alias("_n")))
    shape = pairs.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("ratings"),
                      F.countDistinct("user_id").alias("users"),
                      F.countDistinct("isbn").alias("items"),
                      F.count(F.lit(1)).alias("pairs"))
    density = F.when(F.col("ratings") > 0,
                     F.col("pairs") / (F.col("users").cast("double") * F.col("items")))
    return shape.withColumn("density", density)


def _top_keys(valid: DataFrame, key: str, kind: str, total: int) -> DataFrame:
    counts = valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(HOT_KEYS)
    # At most HOT_KEYS rows: a window over them is tiny.
    w = Window.orderBy(F.col("n").desc(), F.col(key).asc())
    return top.select(F.lit(kind).alias("kind"), F.row_number().over(w).alias("rank"),
                      F.col(key).cast("string").alias("key_value"), "n",
                      (F.col("n") / F.lit(float(total))).alias("share"))


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest books and users with their share of all valid rows.

    The row total is one number, counted first and applied as a literal.
    """
    valid = valid_ratings(spark, tables_dir)
    total = valid.count()
    return _top_keys(valid, "isbn", "isbn", total).unionByName(
        _top_keys(valid, "user_id", "user", total))


def popularity_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred books with most distinct raters, with mean score and title."""
    per_isbn = valid_ratings(spark, tables_dir).groupBy("isbn").agg(
        F.countDistinct("user_id").alias("raters"), F.count(F.lit(1)).alias("n"),
        _mean_score().alias("mean_score"))
    top = per_isbn.orderBy(F.col("raters").desc(), F.col("isbn").asc()).limit(POPULAR_BOOKS)
    titles = read_table(spark, tables_dir, "books", "isbn", "title")
    # At most POPULAR_BOOKS rows remain, so the numbering window is tiny.
    w = Window.orderBy(F.col("raters").desc(), F.col("isbn").asc())
    return (top.join(titles, "isbn", "left")
            .select(F.row_number().over(w).alias("rank"), "isbn", "raters", "n",
                    "mean_score", "title"))


def approx_distinct_raters(spark: SparkSession, tables_dir: str, log_buckets: int = 12) -> DataFrame:
    """Estimate of distinct raters per book from HyperLogLog sketches of 2^``log_buckets`` registers."""
    return (valid_ratings(spark, tables_dir).groupBy("isbn")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("raters_est")))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of scores above 0."""
    scored = valid_ratings(spark, tables_dir).filter(F.col("rating") > 0)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = scored.agg(F.percentile_approx("rating", list(QUANTILES), accuracy).alias("_v"))
    return (values.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")).alias("_z"))
            .select(F.explode("_z").alias("_e"))
            .select(F.col("_e.q").alias("q"), F.col("_e.value").cast("int").alias("value")))


def approx_top_books(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Books drawing more than ``share`` of all valid rows, with their counts.

    The ratings are read once: counts per book (partial aggregation per task,
    so a best-seller is pre-aggregated before the shuffle) are kept as a
    checkpoint, one row per distinct ISBN, and the total is their sum.
    Counts are exact, which keeps every reported count within any allowed
    error of the true one.
    """
    scratch_root(spark)
    counts = (valid_ratings(spark, tables_dir).groupBy("isbn")
              .agg(F.count(F.lit(1)).alias("n_est")).checkpoint(eager=True))
    total = counts.agg(F.sum("n_est")).first()[0] or 0
    return counts.filter(F.col("n_est") > F.lit(total * share))


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of valid ratings."""
    return sample_rows(valid_ratings(spark, tables_dir), fraction, seed)


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first n rows under a total order (a bounded top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def preview_stage(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first twenty valid ratings by user, book, rating and times."""
    return preview(valid_ratings(spark, tables_dir),
                   ["user_id", "isbn", "rating", "rated_at", "loaded_at"], n)


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

BOOK_RATING_STATS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT v.isbn, count(*) AS n, count(DISTINCT user_id) AS raters,
       count(*) FILTER (WHERE rating > 0) AS scored,
       avg(CASE WHEN rating > 0 THEN rating END) AS mean_score,
       v.isbn IN (SELECT isbn FROM books) AS in_catalogue
FROM valid v GROUP BY v.isbn"""

USER_RATING_STATS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, count(*) AS n, count(DISTINCT isbn) AS books,
       avg(CASE WHEN rating > 0 THEN rating END) AS mean_score,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid GROUP BY user_id"""

LATEST_RATING_PER_PAIR_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn,
       arg_max(rating, (rated_at, loaded_at, rating)) AS rating,
       max(rated_at) AS rated_at, count(*) AS n
FROM valid GROUP BY user_id, isbn"""

CONFLICTING_RERATING_PAIRS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, count(*) AS n, count(DISTINCT rating) AS distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       arg_max(rating, (rated_at, loaded_at, rating)) AS latest_rating
FROM valid GROUP BY user_id, isbn HAVING count(DISTINCT rating) >= 2"""

MATRIX_SHAPE_STATS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT isbn) AS items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, isbn FROM valid)) AS pairs,
       CASE WHEN count(*) > 0 THEN
         (SELECT count(*) FROM (SELECT DISTINCT user_id, isbn FROM valid))
         / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT isbn)) END AS density
FROM valid"""

HOT_KEY_SHARE_SQL = "WITH " + VALID_RATINGS_CTE + """,
b AS (SELECT isbn AS k, count(*) AS n FROM valid GROUP BY isbn),
u AS (SELECT user_id AS k, count(*) AS n FROM valid GROUP BY user_id),
t AS (SELECT count(*)::DOUBLE AS total FROM valid)
SELECT 'isbn' AS kind, CAST(row_number() OVER (ORDER BY n DESC, k) AS INTEGER) AS rank,
       k AS key_value, n, n / (SELECT total FROM t) AS share
FROM b QUALIFY rank <= 10
UNION ALL
SELECT 'user', CAST(row_number() OVER (ORDER BY n DESC, k) AS INTEGER),
       CAST(k AS VARCHAR), n, n / (SELECT total FROM t)
FROM u QUALIFY row_number() OVER (ORDER BY n DESC, k) <= 10"""

# Books above one percent of all valid rows with their exact counts (the job's
# counts are exact, so they meet any allowed error).
APPROX_TOP_BOOKS_SQL = "WITH " + VALID_RATINGS_CTE + """,
c AS (SELECT isbn, count(*) AS n_est FROM valid GROUP BY isbn)
SELECT isbn, n_est FROM c
WHERE n_est > CAST((SELECT count(*) FROM valid) AS DOUBLE) * CAST(0.01 AS DOUBLE)"""

POPULARITY_TOP_BOOKS_SQL = "WITH " + VALID_RATINGS_CTE + """,
p AS (SELECT isbn, count(DISTINCT user_id) AS raters, count(*) AS n,
             avg(CASE WHEN rating > 0 THEN rating END) AS mean_score
      FROM valid GROUP BY isbn)
SELECT CAST(row_number() OVER (ORDER BY raters DESC, p.isbn) AS INTEGER) AS rank,
       p.isbn, raters, n, mean_score, b.title
FROM p LEFT JOIN books b ON p.isbn = b.isbn
QUALIFY rank <= 100"""

PREVIEW_STAGE_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, rating, rated_at, loaded_at FROM valid
ORDER BY user_id, isbn, rating, rated_at, loaded_at LIMIT 20"""
