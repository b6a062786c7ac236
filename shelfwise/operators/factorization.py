"""Explicit-feedback matrix factorization by alternating least squares.

The model minimises sum (r_ui - x_u.y_i)^2 + reg * (sum n_u |x_u|^2 +
sum n_i |y_i|^2), n counting a user's or an item's rating rows; every row
counts, repeats included, and there is no bias term. Spark's own ALS fits it: ratings
stay packed on the executors, twelve bytes or so each, and only factors travel.
Single half-steps, and fits from given factors, are in
:mod:`shelfwise.operators.alternating`.

Items must be integer ids; the recommender numbers canonical ISBNs with a
frequency dictionary (see :mod:`shelfwise.operators.indexing`) and maps
results back with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import scratch_root
from shelfwise.sources.tables import snapshot

DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 10
DEFAULT_REG = 0.01
DEFAULT_SEED = 42
#: Blocks per side at least, and ratings in a block on average at most.
LEAST_BLOCKS = 12
BLOCK_RATINGS = 1 << 21
#: Sweeps after which factors are written, so that a lost executor costs no more, and shuffle files go.
SWEEPS_PER_CHECKPOINT = 2


@dataclass
class FactorModel:
    """A fitted factorization: ``id`` and ``features`` of every trained user and item."""

    user_factors: DataFrame
    item_factors: DataFrame

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write the model to a folder; an existing folder is an error unless ``overwrite``."""
        mode = "overwrite" if overwrite else "errorifexists"
        self.user_factors.write.mode(mode).parquet(f"{path}/users")
        self.item_factors.write.mode(mode).parquet(f"{path}/items")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        return cls(spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def _fit(ratings: DataFrame, user_col: str, item_col: str, rating_col: str, user_blocks: int | None,
         item_blocks: int | None, **settings: int | float | bool) -> FactorModel:
    scratch_root(ratings.sparkSession)
    blocks = max(LEAST_BLOCKS, -(-ratings.count() // BLOCK_RATINGS))
    als = ALS(userCol=user_col, itemCol=item_col, ratingCol=rating_col, numUserBlocks=user_blocks or blocks,
              numItemBlocks=item_blocks or blocks, checkpointInterval=SWEEPS_PER_CHECKPOINT, **settings)
    model = als.fit(ratings.select(user_col, item_col, F.col(rating_col).cast("float").alias(rating_col)))
    return FactorModel(snapshot(model.userFactors), snapshot(model.itemFactors))


def fit_als(train: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
            reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED, user_col: str = "user_id",
            item_col: str = "item_idx", rating_col: str = "rating",
            num_user_blocks: int | None = None, num_item_blocks: int | None = None) -> FactorModel:
    """Fit the model on rating rows; always seeded, so a rerun gives the same factors.

    Each of ``max_iter`` sweeps renews every item's factors and then every
    user's. The block counts set how many partitions each side is solved in;
    they follow the number of ratings when left out. An empty training set cannot
    be fitted; callers skip the fit instead.
    """
    return _fit(train, user_col, item_col, rating_col, num_user_blocks, num_item_blocks,
                rank=rank, maxIter=max_iter, regParam=reg, seed=seed)


def fit_reading(reads: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_MAX_ITER,
                reg: float = DEFAULT_REG, seed: int = DEFAULT_SEED, user_col: str = "user_id",
                item_col: str = "item_idx") -> FactorModel:
    """Fit who read what, whatever they scored; a row of ``reads`` is one reading.

    Every pair of a user and an item counts: read ones should score 1, the more
    so the more often they were read, and all others 0. Scores given play no part,
    so a book read but not scored speaks for its reader's taste like any other.
    An empty table cannot be fitted.
    """
    pairs = snapshot(reads.groupBy(user_col, item_col).agg(F.count(F.lit(1)).alias("times")))
    return _fit(pairs, user_col, item_col, "times", None, None, rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
                implicitPrefs=True, alpha=1.0)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays, computed in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                user_col: str = "user_id", item_col: str = "item_idx",
                keep_cold: bool = False, out: str = "prediction") -> DataFrame:
    """Score (user, item) pairs with factor tables (``id``, ``features``).

    Cold pairs, whose user or item has no factors, are dropped, or kept with
    a NULL score when ``keep_cold``. Both factor tables have one row per id;
    adaptive execution broadcasts them when their measured size allows.
    """
    how = "left" if keep_cold else "inner"
    uf = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_if"))
    scored = (pairs.join(uf, pairs[user_col] == uf["_uid"], how)
              .join(itf, F.col(item_col) == itf["_iid"], how))
    score = F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(),
                   dot(F.col("_uf"), F.col("_if")).cast("float"))
    return scored.withColumn(out, score).drop("_uid", "_uf", "_iid", "_if")


def factor_table(model: FactorModel, dictionary: DataFrame, label: str = "label",
                 idx_col: str = "idx") -> DataFrame:
    """User and item factors as one table: ``side``, ``id`` (text), ``features``.

    Item ids are mapped back from integer indexes to their labels.
    """
    features = F.col("features").cast("array<float>").alias("features")
    users = model.user_factors.select(F.lit("user").alias("side"),
                                     F.col("id").cast("string").alias("id"), features)
    items = (model.item_factors.join(dictionary.select(F.col(idx_col).alias("id"), label), "id")
             .select(F.lit("item").alias("side"), F.col(label).alias("id"), features))
    return users.unionByName(items)
