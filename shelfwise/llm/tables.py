"""Reading of the text tables, and tables kept in the shared folder between steps."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_scratch_path


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no rerun of what led there.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_stored_place(df: DataFrame, name: str) -> DataFrame:
    """Add a column that sorts the rows of a stored table as they were written.

    A table that doesn't come from files is stored first.
    """
    # File numbers have five digits or more, so shorter names come first.
    file = F.col("_metadata.file_name")
    place = F.struct(F.length(file).alias("length"), file.alias("file"), F.col("_metadata.row_index").alias("row")).alias(name)
    try:
        return df.select("*", place)
    except AnalysisException:
        return store(df, "ordered").select("*", place)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id as text leaves 2 when divided by 4."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
