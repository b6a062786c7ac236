"""Frequency dictionaries: numbering labels 0..n-1, most frequent first.

This is what a string indexer does, built as a distributed job so no label
set is ever collected on one machine: labels are counted with a partial
aggregation, range-partitioned by (count descending, label ascending), sorted
within each partition and numbered there; each partition then adds the
number of rows in the partitions before it. The dictionary is kept as a table
and applied with a join, so results can be mapped back to labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import scratch_root
from shelfwise.sources.publish import add_version, committed_versions

EXTENDED_SCHEMA = "label string, idx int, added date"


def number_in_order(df: DataFrame, order: list[Column], idx_col: str = "idx",
                    partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based ``idx_col`` following a total order of the rows.

    ``order`` must be a total order (end with a unique key) for the numbering
    to be repeatable. The ranged and numbered rows are checkpointed once, so a
    lost executor cannot renumber them.
    """
    spark = df.sparkSession
    scratch_root(spark)
    # Without an explicit count, adaptive execution merges adjacent ranges
    # into partitions of a sensible size; merging keeps the order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: the table below is bounded by the partition count.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(idx_col, (F.col("_offset") + local).cast("int"))
            .drop("_pid", "_mid", "_offset"))


def frequency_dictionary(df: DataFrame, col: str | Column, label: str = "label",
                         count_col: str = "n", idx_col: str = "idx") -> DataFrame:
    """One row per distinct non-null value: ``label``, ``count_col``, ``idx_col``.

    ``idx`` 0 goes to the most frequent value; ties go by ascending binary
    (UTF-8 byte) order of the label, so the text '10' precedes '2'.
    """
    value = F.col(col) if isinstance(col, str) else col
    counts = (df.select(value.alias(label)).filter(F.col(label).isNotNull())
              .groupBy(label).agg(F.count(F.lit(1)).alias(count_col)))
    return number_in_order(counts, [F.col(count_col).desc(), F.col(label).asc()], idx_col)


def read_extended(spark: SparkSession, target: str) -> DataFrame:
    """A dictionary kept by :func:`extend_dictionary`; empty before the first extension."""
    parts = [f"{target.rstrip('/')}/{version}" for version in committed_versions(spark, target)]
    if not parts:
        return spark.createDataFrame([], EXTENDED_SCHEMA)
    return spark.read.schema(EXTENDED_SCHEMA).parquet(*parts)


def extend_dictionary(counts: DataFrame, target: str, added: date) -> DataFrame:
    """Append the labels of ``counts`` that a kept dictionary lacks; known ones keep their number.

    ``counts`` has ``label`` and ``n``. New labels get the next free numbers, the
    most frequent first and ties by ascending binary order, and the date
    ``added``. Each extension is a folder of its own that counts once it is
    complete: a run that breaks off leaves no trace, and running it again adds
    nothing twice. One job may extend a dictionary at a time. Returns the whole
    dictionary: ``label``, ``idx``, ``added``.
    """
    spark = counts.sparkSession
    kept = read_extended(spark, target)
    new = counts.where("label is not null").join(kept.select("label"), "label", "left_anti")
    numbered = number_in_order(new, [F.col("n").desc(), F.col("label").asc()])
    idx = (F.col("idx") + F.lit(kept.count())).cast("int").alias("idx")
    add_version(numbered.select("label", idx, F.lit(added).alias("added")), target)
    return read_extended(spark, target)


def save_dictionary(dictionary: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Keep a dictionary as a table and return the stored copy."""
    dictionary.write.mode(mode).parquet(path)
    return dictionary.sparkSession.read.parquet(path)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, col: str | Column, out: str,
                     label: str = "label", idx_col: str = "idx",
                     handle_unseen: str = "null") -> DataFrame:
    """Add ``out``, the index of ``col``'s value, by a join with the dictionary.

    ``handle_unseen``: "null" leaves unseen values NULL, "keep" gives them
    the shared extra index n (the dictionary size), "skip" drops their rows.
    NULL inputs always stay NULL. Adaptive execution broadcasts the
    dictionary when its measured size is small and splits skewed keys
    otherwise.
    """
    value = F.col(col) if isinstance(col, str) else col
    key = f"_{out}_key"
    lookup = dictionary.select(F.col(label).alias(key), F.col(idx_col).alias(out))
    how = "inner" if handle_unseen == "skip" else "left"
    joined = df.withColumn(key, value)
    joined = joined.join(lookup, on=key, how=how).drop(key)
    if handle_unseen == "keep":
        size = dictionary.agg(F.count(F.lit(1)).alias("n")).first()["n"]
        joined = joined.withColumn(
            out, F.when(value.isNull(), F.lit(None).cast("int"))
            .otherwise(F.coalesce(F.col(out), F.lit(int(size)))))
    return joined


def fit_dictionaries(df: DataFrame, cols: list[str], path: str | None = None) -> dict[str, DataFrame]:
    """Fit one frequency dictionary per column (labels are the values as text).

    With ``path`` each dictionary is saved under ``<path>/<column>`` so the
    fitted encoding can be reused by later jobs.
    """
    fitted = {}
    for c in cols:
        dictionary = frequency_dictionary(df, F.col(c).cast("string"))
        if path is not None:
            dictionary = save_dictionary(dictionary, f"{path.rstrip('/')}/{c}")
        fitted[c] = dictionary
    return fitted


def apply_dictionaries(df: DataFrame, dictionaries: dict[str, DataFrame],
                       suffix: str = "_idx", handle_unseen: str = "null") -> DataFrame:
    """Apply several fitted dictionaries, adding ``<column><suffix>`` each."""
    for c, dictionary in dictionaries.items():
        df = apply_dictionary(df, dictionary, F.col(c).cast("string"), f"{c}{suffix}",
                              handle_unseen=handle_unseen)
    return df
