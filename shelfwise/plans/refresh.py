"""The recommendation refresh and the model jobs around it.

A refresh reads one snapshot of the raw ratings, validates it (quarantining
failing rows), numbers the canonical ISBNs, labels every rating train or test
by a seeded hash of its (user, book) pair, fits ALS on the training side,
publishes each trained user's ten best books as one wide row by atomic
replacement, and reports the held-out RMSE on the warm test rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import factorization as fz
from shelfwise.operators import metrics, ranking
from shelfwise.operators.alternating import half_step
from shelfwise.operators.indexing import frequency_dictionary
from shelfwise.operators.split import TEST, TRAIN, keyed_split
from shelfwise.operators.validate import TYPED_COLUMNS, write_checked
from shelfwise.session import new_scratch_path
from shelfwise.sources.publish import publish, read_published
from shelfwise.sources.tables import read_table, snapshot

log = logging.getLogger(__name__)

TOP_K = 10
WIDE_SCHEMA = "user_id int, " + ", ".join(f"recommendation{i} string" for i in range(1, TOP_K + 1))


@dataclass
class Prepared:
    """The validated, numbered and split input of one refresh."""

    ratings: DataFrame      # typed valid ratings
    quarantine: DataFrame   # failing raw rows with their reason
    dictionary: DataFrame   # label (canonical ISBN), n, idx
    labelled: DataFrame     # ratings + bucket, split, item_idx

    @property
    def train(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.labelled.filter(F.col("split") == TEST)


@dataclass
class RefreshResult:
    prepared: Prepared
    model: fz.FactorModel | None
    ranked: DataFrame       # user_id, rank, isbn, score
    nested: DataFrame       # user_id, recommendations array<struct<isbn, score>>
    wide: DataFrame         # user_id, recommendation1..10
    heldout: DataFrame      # rmse, n
    published: str | None


def prepare_typed(ratings: DataFrame, workdir: str | None = None, split_seed: int = 42,
                  quarantine: DataFrame | None = None) -> Prepared:
    """Number the ISBNs of typed ratings and label them train or test.

    The ISBN dictionary and the labelled ratings are written as tables under
    ``workdir``, which must be new, and read back, so every later step sees one
    snapshot. The ratings are partitioned by side of the split.
    """
    spark = ratings.sparkSession
    workdir = workdir or new_scratch_path(spark, "refresh")
    dictionary = snapshot(frequency_dictionary(ratings, "isbn"), f"{workdir}/isbn_dictionary")
    labelled = (keyed_split(ratings, seed=split_seed)
                .join(dictionary.select(F.col("label").alias("isbn"),
                                        F.col("idx").alias("item_idx")), "isbn"))
    labelled.write.partitionBy("split").parquet(f"{workdir}/labelled")
    if quarantine is None:
        quarantine = spark.createDataFrame([], "user_id bigint, isbn string, rating int, "
                                               "rated_at timestamp, loaded_at timestamp, reason string")
    return Prepared(ratings, quarantine, dictionary, spark.read.schema(labelled.schema).parquet(f"{workdir}/labelled"))


def prepare(raw: DataFrame, workdir: str | None = None, split_seed: int = 42) -> Prepared:
    """Write one snapshot of the raw ratings with their check results, then
    number and split the valid ones (see :func:`prepare_typed`)."""
    workdir = workdir or new_scratch_path(raw.sparkSession, "refresh")
    ratings, quarantine = write_checked(raw, f"{workdir}/checked")
    return prepare_typed(ratings, workdir, split_seed, quarantine)


def fit(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
        seed: int = 42, num_user_blocks: int | None = None,
        num_item_blocks: int | None = None) -> fz.FactorModel | None:
    """Fit the factorization on labelled training rows; None when there are none."""
    if train.isEmpty():
        return None
    return fz.fit_als(train, rank=rank, max_iter=max_iter, reg=reg, seed=seed,
                      num_user_blocks=num_user_blocks, num_item_blocks=num_item_blocks)


def empty_ranked(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "user_id int, rank int, isbn string, score float")


def heldout_rmse(model: fz.FactorModel | None, prepared: Prepared) -> DataFrame:
    """RMSE of the model on warm test rows (cold pairs left out), with n."""
    if model is None:
        empty = prepared.test.select("rating", F.lit(None).cast("float").alias("prediction"))
        return metrics.rmse(empty.limit(0))
    scored = fz.score_pairs(prepared.test, model.user_factors, model.item_factors)
    return metrics.rmse(scored)


def refresh(raw: DataFrame | None, publish_target: str | None = None, workdir: str | None = None,
            k: int = TOP_K, rank: int = 10, max_iter: int = 10, reg: float = 0.01,
            seed: int = 42, split_seed: int = 42, num_user_blocks: int | None = None,
            num_item_blocks: int | None = None, prepared: Prepared | None = None) -> RefreshResult:
    """The whole refresh over one snapshot; publishes when a target is given."""
    prepared = prepared or prepare(raw, workdir, split_seed)
    spark = prepared.ratings.sparkSession
    model = fit(prepared.train, rank, max_iter, reg, seed, num_user_blocks, num_item_blocks)
    if model is None:
        ranked = empty_ranked(spark)
    else:
        ranked = ranking.recommend_ranked(model, prepared.dictionary, k)
    nested = ranking.nest(ranked)
    wide = ranking.to_wide(nested, k)
    published = publish(wide, publish_target) if publish_target else None
    heldout = heldout_rmse(model, prepared)
    if published:
        row = heldout.first()
        log.info("published %s; held-out rmse %s over %s rows", published, row["rmse"], row["n"])
    return RefreshResult(prepared, model, ranked, nested, wide, heldout, published)


def publish_if_rmse_below(result: RefreshResult, target: str, threshold: float = 3.0,
                          decisions_path: str | None = None) -> bool:
    """Publish the refresh's table only when its held-out RMSE passes.

    Passing means at least one warm test row and ``rmse <= threshold``;
    otherwise the table already published stays in place. The decision and
    the RMSE are logged and, with ``decisions_path``, appended to a decision
    table.
    """
    row = result.heldout.first()
    rmse, n = row["rmse"], int(row["n"])
    passed = n > 0 and rmse is not None and rmse <= threshold
    if passed:
        publish(result.wide, target)
    log.info("%s recommendations: held-out rmse %s over %s rows, threshold %s",
             "published" if passed else "kept previous", rmse, n, threshold)
    if decisions_path:
        spark = result.wide.sparkSession
        decision = spark.createDataFrame(
            [(rmse, n, float(threshold), passed)],
            "rmse double, n bigint, threshold double, published boolean")
        decision.withColumn("decided_at", F.current_timestamp()).write.mode("append").parquet(decisions_path)
    return passed


def read_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ratings columns that a refresh reads."""
    return read_table(spark, tables_dir, "rates", *TYPED_COLUMNS)


def refresh_changed_users(train: DataFrame, dictionary: DataFrame, model: fz.FactorModel, since: datetime,
                          published: str, state: str, k: int = TOP_K, rank: int = 10, reg: float = 0.01) -> DataFrame:
    """Renew the published rows of users with new ratings, against the current book factors.

    ``train`` has the training rows of all time, ``model`` the last full
    refresh's factors, and ``since`` is the time of the last publish. Users with
    a later row on a book of the model are placed anew by one half-step over all
    their rows; everyone else keeps their row. The table at ``published`` is
    replaced in one step. ``state`` gets the book factors and this publish's time
    for the next run (:func:`last_publish`). Returns the new table, with
    ``refreshed`` saying whose row is new.
    """
    spark = train.sparkSession
    started = datetime.now(timezone.utc)
    known = model.item_factors.select(F.col("id").alias("item_idx"))
    changed = (train.where(F.col("loaded_at") > F.lit(since)).join(known, "item_idx", "left_semi")
               .select("user_id").distinct())
    rows = train.join(changed, "user_id", "left_semi")
    users = snapshot(half_step(rows, model.item_factors, "user_id", "item_idx", rank, reg))
    ranked = ranking.recommend_ranked(fz.FactorModel(users, model.item_factors), dictionary, k)
    renewed = ranking.to_wide(ranking.nest(ranked), k).withColumn("refreshed", F.lit(True))
    kept = read_published(spark, published).drop("refreshed").join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    publish(kept.withColumn("refreshed", F.lit(False)).unionByName(renewed), published)
    publish(model.item_factors, f"{state}/book_factors")
    publish(spark.createDataFrame([(started,)], "published_at timestamp"), f"{state}/last_publish")
    return read_published(spark, published)


def last_publish(spark: SparkSession, state: str) -> datetime:
    """The time that the next :func:`refresh_changed_users` counts new ratings from."""
    return read_published(spark, f"{state}/last_publish").first()["published_at"]


# ---------------------------------------------------------------- jobs


def refresh_incremental_users(spark: SparkSession, tables_dir: str,
                              since: datetime = datetime(2024, 12, 1, tzinfo=timezone.utc)) -> DataFrame:
    """A full refresh as of ``since``, then the users who rated after it."""
    base = new_scratch_path(spark, "incremental")
    prepared = prepare(read_rates(spark, tables_dir), f"{base}/work")
    model = fit(prepared.train.where(F.col("loaded_at") <= F.lit(since)))
    publish(ranking.to_wide(ranking.nest(ranking.recommend_ranked(model, prepared.dictionary))), f"{base}/published")
    return refresh_changed_users(prepared.train, prepared.dictionary, model, since, f"{base}/published", f"{base}/state")


def refresh_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh over the rates table and return the published wide table."""
    target = new_scratch_path(spark, "recommendations")
    refresh(read_rates(spark, tables_dir), publish_target=target)
    return read_published(spark, target)


def refresh_heldout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh's held-out RMSE (cold pairs left out) as a one-row table."""
    prepared = prepare(read_rates(spark, tables_dir))
    return heldout_rmse(fit(prepared.train), prepared)
