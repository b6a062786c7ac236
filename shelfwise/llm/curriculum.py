"""A training mix whose source weights change over the course of training.

Every source gets a target share of the mix's words, and a schedule that says
how its weight runs from the start of training (time 0) to its end (time 1).
Schedules are linear with mean one, so the integral of the weight up to time
``t`` is the share of its target that a source must have delivered by then. A
document's place follows by inverting that integral at the source's words
delivered before it. Sorting by place gives the order of training.

Running totals within a source are summed in two steps, over buckets of a hash
of the ids and then inside each bucket, so that no source has to fit in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import add_stored_place, read_columns, store

BUCKETS = 4096
MAX_REPEATS = 2


class Plan(NamedTuple):
    """Weights and schedules, dealt to the sources in turn; null comes last.

    ``start_weights`` are relative to a source's mean weight: 1.5 falls linearly
    from 1.5 to 0.5 times the mean over the training, 1.0 stays level.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    start_weights: tuple[float, ...] = (1.5, 1.0, 0.5)
    mix_share: float = 1.5


def count_words(text: Column) -> Column:
    """Number of ``[^\\x20\\x09-\\x0D]+`` in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _turn(values: tuple[float, ...], rank: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(rank) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``, one row each.

    Targets are in proportion to the weights but stop at twice the source's
    size; what is cut off goes to the other sources by weight. Ordered by size
    per weight, the capped sources come first, so one pass finds the level at
    which the rest shares what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).select(
        "source", "source_size", _turn(plan.weights, "rank").alias("weight"), _turn(plan.start_weights, "rank").alias("start_weight")
    )
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * MAX_REPEATS
    left = F.sum("source_size").over(everything) * plan.mix_share - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", F.when(level * F.col("weight") <= cap, level))
    # The first source below its cap sets the level for all.
    shared = F.first("level", ignorenulls=True).over(everything)
    return levels.select("source", "source_size", "start_weight", F.least(cap.cast("double"), F.coalesce(shared * F.col("weight"), cap)).alias("target"))


def training_time(share: Column, start_weight: Column) -> Column:
    """The time at which a source has delivered ``share`` of its target.

    The weight runs as ``a + 2 (1 - a) t``; its integral ``a t + (1 - a) t^2`` is
    inverted in the form that holds for ``a = 1`` as well.
    """
    return 2 * share / (start_weight + F.sqrt(start_weight * start_weight + 4 * (1 - start_weight) * share))


def mix_sources(documents: DataFrame, plan: Plan = Plan(), seed: int = 17) -> DataFrame:
    """Decide how often, and when, every document is trained on.

    Adds to the input's rows: ``size`` (words), ``source_size``, ``target`` (of
    its source), ``copies`` (0 to 2), ``taken`` (``size`` times ``copies``) and
    ``times`` (one training time from 0 to 1 per copy). A source is read in an
    order fixed by the seed, over again if its target exceeds its size, and a
    document counts if at least half of it lies before the target; so a source's
    taken words miss its target by half a document at most. Empty texts are taken
    where they lie. Rows without a source form one of their own. Columns of the
    input with the added names are replaced.
    """
    # A key without nulls lets the windows and the join share one shuffle of the texts.
    key = F.coalesce(F.concat(F.lit("."), "source"), F.lit(""))
    sized = documents.withColumns(
        {"size": count_words(F.col("text")), "_order": F.xxhash64(F.col("doc_id"), F.lit(seed)), "_source": key}
    ).withColumn("_bucket", F.pmod(F.col("_order"), F.lit(BUCKETS)))
    buckets = sized.groupBy("source", "_source", "_bucket").agg(F.sum("size").alias("bucket_size"))
    by_bucket = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = buckets.select("_source", "_bucket", F.coalesce(F.sum("bucket_size").over(by_bucket), F.lit(0)).alias("_base"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), plan)
    bases = bases.join(targets.withColumn("_source", key).drop("source"), "_source")
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.drop("source_size", "start_weight", "target", "copies", "taken", "times").withColumn(
        "_within", F.coalesce(F.sum("size").over(inside), F.lit(0))
    ).join(bases, ["_source", "_bucket"])
    middle = F.col("_base") + F.col("_within") + F.col("size") / 2
    middles = F.array(*(middle + F.col("source_size") * turn for turn in range(MAX_REPEATS)))
    taken_at = F.filter(middles, lambda at: at < F.col("target"))
    return placed.withColumns(
        {"_taken_at": taken_at, "copies": F.size(taken_at).cast("long")}
    ).withColumns(
        {
            "taken": F.col("size") * F.col("copies"),
            "times": F.transform("_taken_at", lambda at: training_time(at / F.col("target"), F.col("start_weight"))),
        }
    ).drop("_order", "_bucket", "_source", "_base", "_within", "_taken_at", "start_weight")


def order_by_time(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, range-sorted by its ``time``."""
    copies = mixed.withColumn("time", F.explode("times")).drop("times")
    return copies.repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id")


def number_stored(ordered: DataFrame, name: str) -> DataFrame:
    """Add the 0-based place of every row of a stored table, in stored order."""
    rows = add_stored_place(ordered, "_at")
    files = rows.groupBy("_at.length", "_at.file").agg(F.count("*").alias("_rows"))
    # One row per file.
    before = Window.orderBy("length", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(F.col("file").alias("_file"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return rows.join(offsets, F.col("_at.file") == F.col("_file")).withColumn(name, F.col("_before") + F.col("_at.row")).drop("_at", "_file", "_before")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the ``documents`` table, the words that the training mix takes from it.

    The mix is put in order of training; ``positions`` says where in it the
    document's copies stand.
    """
    documents = read_columns(spark, tables_dir, "documents", "doc_id", "source", "text")
    mixed = add_stored_place(store(mix_sources(documents).drop("text"), "source-mix"), "_row")
    ordered = store(order_by_time(mixed.select("doc_id", "size", "times", "_row")), "training-order")
    trained = number_stored(ordered, "position").groupBy("_row").agg(
        F.sum("size").alias("_words"), F.sort_array(F.collect_list("position")).alias("positions"))
    return mixed.drop("taken").join(trained, "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("_words", F.lit(0)).cast("long").alias("taken"), "copies", "times",
        F.coalesce("positions", F.array().cast("array<bigint>")).alias("positions"))
