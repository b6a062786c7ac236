"""Ingestion of the raw ratings table and checks of its health.

The rating service's raw table is dirty: ISBNs come hyphenated, padded, as
ISBN-13 or as junk, ratings fall out of range, rows repeat and arrive late,
and some users or books are unknown. These jobs type the good rows, keep the
bad ones in quarantine with a reason, and report the input's health so the
feeds can be fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.isbn import canonical_isbn
from shelfwise.functions.tokens import decimal_number, utc_date
from shelfwise.operators.validate import (
    REASON_ISBN,
    REASON_RATING,
    REASON_USER,
    TYPED_COLUMNS,
    annotate,
    ingest,
    valid_rating,
    write_checked,
)
from shelfwise.plans.reference_sql import VALID_RATINGS_CTE, canonical_isbn_ctes
from shelfwise.session import new_scratch_path
from shelfwise.sources.tables import read_table, snapshot

LATE_AFTER_SECONDS = 3600


def _ingested(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, tables_dir, "rates", *TYPED_COLUMNS)
    return write_checked(raw, new_scratch_path(spark, "ingest"))


def ingest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid ratings, written as a table next to the quarantine."""
    return _ingested(spark, tables_dir)[0]


def rates_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: failing raw rows, unchanged, with the first failed check."""
    return _ingested(spark, tables_dir)[1]


def snapshot_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lake snapshot of the raw ratings table, every row exactly as stored."""
    return snapshot(read_table(spark, tables_dir, "rates"))


def normalize_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw ISBN spelling with its canonical key and catalogue membership."""
    raw = (read_table(spark, tables_dir, "rates", "isbn")
           .unionByName(read_table(spark, tables_dir, "score_requests", "isbn"))
           .filter(F.col("isbn").isNotNull()).distinct())
    books = read_table(spark, tables_dir, "books", F.col("isbn").alias("canonical"), F.lit(True).alias("_known"))
    mapped = raw.select(F.col("isbn").alias("raw"), canonical_isbn("isbn").alias("canonical"))
    return (mapped.join(books, "canonical", "left")
            .select("raw", "canonical",
                    F.when(F.col("canonical").isNotNull(),
                           F.coalesce(F.col("_known"), F.lit(False))).alias("in_catalogue")))


def isbn_decimal_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw ISBN with its whole-number DECIMAL(38,0) form or NULL."""
    raw = read_table(spark, tables_dir, "rates", "isbn").distinct()
    return raw.withColumn("isbn_number", decimal_number("isbn"))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every raw rating value, NULL and out-of-range values included."""
    rates = read_table(spark, tables_dir, "rates", "rating")
    return (rates.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("valid", F.when(F.col("rating").isNotNull(), valid_rating(F.col("rating")))))


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows stored more than once, identical in every column, with copies."""
    rates = read_table(spark, tables_dir, "rates")
    cols = rates.columns
    return (rates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def reject_rates_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client source: rows, valid rows, and rejects by first failed check."""
    annotated = annotate(read_table(spark, tables_dir, "rates", "source", "isbn", "rating", "user_id"))

    def reason_count(reason):
        if reason is None:
            return F.count_if(F.col("reason").isNull())
        return F.count_if(F.col("reason") == reason)

    return annotated.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        reason_count(None).alias("valid"),
        reason_count(REASON_ISBN).alias("bad_isbn"),
        reason_count(REASON_RATING).alias("bad_rating"),
        reason_count(REASON_USER).alias("bad_user"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load day: rows, rows arriving over an hour late, and the longest delay."""
    rates = read_table(spark, tables_dir, "rates", "rated_at", "loaded_at")
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(1_000_000))
    return (rates.select(utc_date("loaded_at").alias("load_date"), delay.cast("long").alias("delay"))
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late"),
                 F.max("delay").alias("max_delay")))


def ratings_unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per user id that is not registered (rows counted before the join)."""
    per_user = (read_table(spark, tables_dir, "rates", "user_id").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    users = read_table(spark, tables_dir, "users", "user_id")
    return per_user.join(users, "user_id", "left_anti")


def ratings_unknown_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per canonical ISBN missing from the catalogue."""
    valid = ingest(read_table(spark, tables_dir, "rates", *TYPED_COLUMNS))
    per_isbn = valid.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"),
                                         F.countDistinct("user_id").alias("users"))
    books = read_table(spark, tables_dir, "books", "isbn")
    return per_isbn.join(books, "isbn", "left_anti")


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

INGEST_RATES_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, rating, rated_at, loaded_at FROM valid"""

RATES_REJECTS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, rating, rated_at, loaded_at, reason FROM annotated WHERE reason IS NOT NULL"""

SNAPSHOT_RATES_SQL = "SELECT user_id, isbn, rating, rated_at, loaded_at, source FROM rates"

NORMALIZE_ISBN_SQL = "WITH " + canonical_isbn_ctes("n", """(
    SELECT DISTINCT isbn FROM (SELECT isbn FROM rates UNION ALL SELECT isbn FROM score_requests)
    WHERE isbn IS NOT NULL)""") + """
SELECT a.isbn AS raw, a.canonical,
       CASE WHEN a.canonical IS NULL THEN NULL ELSE b.isbn IS NOT NULL END AS in_catalogue
FROM n_canon a LEFT JOIN books b ON a.canonical = b.isbn"""

ISBN_DECIMAL_CAST_SQL = r"""
SELECT isbn,
       CASE WHEN regexp_full_match(trim(isbn), '[+-]?[0-9]{1,38}')
            THEN CAST(trim(isbn) AS DECIMAL(38,0)) END AS isbn_number
FROM (SELECT DISTINCT isbn FROM rates)"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n,
       CASE WHEN rating IS NULL THEN NULL ELSE rating BETWEEN 0 AND 10 END AS valid
FROM rates GROUP BY rating"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, isbn, rating, rated_at, loaded_at, source, count(*) AS copies
FROM rates GROUP BY ALL HAVING count(*) > 1"""

REJECT_RATES_BY_SOURCE_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT source, count(*) AS n,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'isbn') AS bad_isbn,
       count(*) FILTER (WHERE reason = 'rating') AS bad_rating,
       count(*) FILTER (WHERE reason = 'user_id') AS bad_user
FROM annotated GROUP BY source"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
         CAST(floor((epoch_us(loaded_at) - epoch_us(rated_at)) / 1000000.0) AS BIGINT) AS delay
  FROM rates)
SELECT load_date, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay
FROM d GROUP BY load_date"""

RATINGS_UNKNOWN_USERS_SQL = """
SELECT user_id, count(*) AS n FROM rates
WHERE user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY user_id"""

RATINGS_UNKNOWN_BOOKS_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT isbn, count(*) AS n, count(DISTINCT user_id) AS users FROM valid
WHERE isbn NOT IN (SELECT isbn FROM books) GROUP BY isbn"""
