"""Named Parquet tables in a folder, and lake snapshots of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import new_scratch_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``; only the named columns, if any are named."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a DataFrame unchanged as a folder of Parquet files, in parallel."""
    df.write.mode(mode).parquet(path)
    return path


def snapshot(df: DataFrame, path: str | None = None) -> DataFrame:
    """Freeze a source into a lake snapshot and read the snapshot back.

    Every later stage of a run reads the snapshot only, so all of them see
    one consistent state of the source even while it keeps changing.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "snapshot")
    write_snapshot(df, path)
    return spark.read.schema(df.schema).parquet(path)
