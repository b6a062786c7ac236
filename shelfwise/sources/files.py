"""CSV and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema: StructType | str | None = None) -> DataFrame:
    """Read CSV. Without a schema every column is text: no type inference."""
    reader = spark.read.option("header", str(header).lower()).option("inferSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> str:
    """Write CSV part files in parallel; with ``header`` each starts with one."""
    df.write.mode(mode).option("header", str(header).lower()).csv(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines; give ``schema`` to skip inference and keep exact types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists",
               files: int | None = None) -> str:
    """Write JSON Lines part files.

    By default each partition writes its own part file in parallel and an
    existing folder is an error. ``files`` fixes the number of output files
    with a shuffle, so the work before the write stays parallel (unlike
    ``coalesce``, which would pull it into the writer tasks).
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode(mode).json(path)
    return path
