"""Train/test splits of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import split_bucket

TRAIN = "train"
TEST = "test"


def keyed_split(ratings: DataFrame, seed: int = 42, train_buckets: int = 80,
                user_col: str = "user_id", item_col: str = "isbn") -> DataFrame:
    """Label rows train or test by a seeded hash of their (user, item) pair.

    All rows of a pair fall on one side, and the label depends neither on
    partitioning nor on row order, so reruns and restarts split alike.
    Adds ``bucket`` (0..99) and ``split``.
    """
    bucket = split_bucket(F.col(user_col), F.col(item_col), seed=seed)
    return (ratings.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_buckets, F.lit(TRAIN))
                        .otherwise(F.lit(TEST))))


def train_test(ratings: DataFrame, seed: int = 42, train_buckets: int = 80,
               user_col: str = "user_id", item_col: str = "isbn") -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`keyed_split` without the label columns."""
    labelled = keyed_split(ratings, seed, train_buckets, user_col, item_col)
    cols = ratings.columns
    return (labelled.filter(F.col("split") == TRAIN).select(*cols),
            labelled.filter(F.col("split") == TEST).select(*cols))


def random_split(ratings: DataFrame, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Label each row train or test independently at random, seeded.

    Sizes are only approximately ``train_share``; the same seed and input
    partitioning give the same labels.
    """
    return ratings.withColumn(
        "split", F.when(F.rand(seed) < train_share, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def sample_rows(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)
