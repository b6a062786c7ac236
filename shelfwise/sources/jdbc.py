"""JDBC tables: partitioned reads, batched writes and atomic replacement.

These functions connect to an existing database server; the caller passes the
URL and connection properties (user, password, driver).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.tokens import row_text


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict) -> tuple[int, int] | None:
    """Minimum and maximum of a numeric column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, num_partitions: int = 64,
              fetch_size: int = 10000) -> DataFrame:
    """Read a table in parallel ranges of a numeric column.

    Without ``partition_column`` the whole table comes through one
    connection. With it, the column's bounds are asked from the database and
    the range is cut into ``num_partitions`` strides, one query each.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = column_bounds(spark, url, table, partition_column, props)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo,
                           upperBound=hi + 1, numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               mode: str = "errorifexists", batch_size: int = 10000) -> None:
    """Insert rows in batches from every partition; by default a new table."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def _execute_in_transaction(spark: SparkSession, url: str, properties: dict,
                            statements: list[str]) -> None:
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for key, value in properties.items():
        jprops.setProperty(key, str(value))
    driver = properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe",
                        properties=properties).schema
        return True
    except Exception:
        return False


def replace_table(df: DataFrame, url: str, table: str, properties: dict,
                  batch_size: int = 10000) -> None:
    """Replace a table so readers never see it missing or partial.

    Rows go to a fresh staging table first; only then is the old table
    dropped and the staging table renamed, in one transaction. MySQL and
    MariaDB commit each such statement at once, so there one RENAME swaps both
    tables. A failed write leaves the old table in place.
    """
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    write_jdbc(df, url, staging, properties, mode="errorifexists", batch_size=batch_size)
    exists = table_exists(spark, url, table, properties)
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        if exists:
            retired = f"{table}_retired_{uuid.uuid4().hex[:8]}"
            statements = [f"RENAME TABLE {table} TO {retired}, {staging} TO {table}",
                          f"DROP TABLE {retired}"]
        else:
            statements = [f"RENAME TABLE {staging} TO {table}"]
    else:
        statements = ([f"DROP TABLE {table}"] if exists else []) + \
                     [f"RENAME TABLE {staging} TO {table}"]
    _execute_in_transaction(spark, url, properties, statements)


def append_serialized(df: DataFrame, url: str, table: str, properties: dict,
                      column: str = "value", batch_size: int = 10000) -> None:
    """Append each row, rendered as one '[a,b,...]' text, to a one-column table.

    Existing rows are kept; every partition inserts its rows in batches.
    """
    text = df.select(row_text(*df.columns).alias(column))
    write_jdbc(text, url, table, properties, mode="append", batch_size=batch_size)
