"""File exports of typed ratings and creation of new output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.validate import TYPED_COLUMNS, ingest
from shelfwise.plans.reference_sql import VALID_RATINGS_CTE
from shelfwise.session import new_scratch_path
from shelfwise.sources.files import read_csv, read_json, write_csv, write_json
from shelfwise.sources.publish import create_table
from shelfwise.sources.tables import read_table

RATINGS_SCHEMA = "user_id INT, isbn STRING, rating INT"


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(read_table(spark, tables_dir, "rates", *TYPED_COLUMNS)).select("user_id", "isbn", "rating")


def export_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings written as CSV part files with headers, read back as text."""
    path = write_csv(_ratings(spark, tables_dir), new_scratch_path(spark, "ratings-csv"))
    return read_csv(spark, path, header=True)


def export_ratings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings written as JSON Lines part files, read back with the schema."""
    path = write_json(_ratings(spark, tables_dir), new_scratch_path(spark, "ratings-json"))
    return read_json(spark, path, schema=RATINGS_SCHEMA)


def publish_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings written to a new table, which refuses to be overwritten."""
    return create_table(_ratings(spark, tables_dir), new_scratch_path(spark, "ratings-table"))


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)

EXPORT_RATINGS_JSON_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT user_id, isbn, rating FROM valid"""

EXPORT_RATINGS_CSV_SQL = "WITH " + VALID_RATINGS_CTE + """
SELECT CAST(user_id AS VARCHAR) AS user_id, isbn, CAST(rating AS VARCHAR) AS rating FROM valid"""
