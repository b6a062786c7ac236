"""Validation and typing of raw rating rows.

A raw row is kept when its ISBN has a canonical form, its rating is present
and within 0..10 (0 means "read, not scored" and is an observation), and its
user id fits a signed 32-bit integer. Nothing is de-duplicated: repeated rows
and re-ratings are all kept. Failing rows go to a quarantine table with the
first check they failed, so kept plus quarantined rows are all raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.isbn import with_canonical_isbn
from shelfwise.functions.tokens import INT32_MAX, INT32_MIN

RATING_MIN = 0
RATING_MAX = 10

# Checks in the order they are applied; a reject names the first one failed.
REASON_ISBN = "isbn"
REASON_RATING = "rating"
REASON_USER = "user_id"

TYPED_COLUMNS = ["user_id", "isbn", "rating", "rated_at", "loaded_at"]


def valid_rating(rating: Column) -> Column:
    return rating.isNotNull() & rating.between(RATING_MIN, RATING_MAX)


def valid_user(user: Column) -> Column:
    return user.isNotNull() & user.between(INT32_MIN, INT32_MAX)


def annotate(raw: DataFrame, isbn_col: str = "isbn", rating_col: str = "rating",
             user_col: str = "user_id") -> DataFrame:
    """Add ``canonical`` and ``reason`` (NULL for a valid row) to raw rows."""
    with_key = with_canonical_isbn(raw, isbn_col, "canonical")
    reason = (F.when(F.col("canonical").isNull(), F.lit(REASON_ISBN))
              .when(~valid_rating(F.col(rating_col)), F.lit(REASON_RATING))
              .when(~valid_user(F.col(user_col)), F.lit(REASON_USER)))
    return with_key.withColumn("reason", reason)


def typed_ratings(annotated: DataFrame) -> DataFrame:
    """Valid rows typed as ratings: user_id INT, canonical isbn, rating INT."""
    return (annotated.filter(F.col("reason").isNull())
            .select(F.col("user_id").cast("int").alias("user_id"),
                    F.col("canonical").alias("isbn"),
                    F.col("rating").cast("int").alias("rating"),
                    "rated_at", "loaded_at"))


def rejected_rows(annotated: DataFrame) -> DataFrame:
    """Failing rows with their raw values unchanged and the first failed check."""
    return (annotated.filter(F.col("reason").isNotNull())
            .select("user_id", "isbn", "rating", "rated_at", "loaded_at", "reason"))


def ingest(raw: DataFrame) -> DataFrame:
    """The valid rows of a raw ratings table, typed."""
    return typed_ratings(annotate(raw))


def rejects(raw: DataFrame) -> DataFrame:
    """The failing rows of a raw ratings table with their reason."""
    return rejected_rows(annotate(raw))


def write_checked(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write raw rows once, each with its check result; return typed ratings and rejects.

    The table is partitioned by whether a row is valid, so reading one side
    reads only its files, and both sides together are the raw rows exactly.
    """
    checked = annotate(raw).withColumn("valid", F.col("reason").isNull())
    checked.write.partitionBy("valid").parquet(path)
    stored = raw.sparkSession.read.schema(checked.schema).parquet(path)
    return typed_ratings(stored.where("valid")), rejected_rows(stored.where("not valid"))
