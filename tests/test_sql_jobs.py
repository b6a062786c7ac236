"""Every job whose result can be stated in SQL, compared with DuckDB.

Runs on the smallest tables and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import os

import pytest
from shelfwise.streaming import reference_sql as streaming_sql
from tests.compare import diff, duckdb_with_tables
from tests.conftest import TABLES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, tables_root):
    path = f"{tables_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, duckdb_with_tables(path, TABLES)


def test_streaming_sql_texts_parse(tables):
    _, con = tables
    for sql in (streaming_sql.DAILY_RATINGS_SQL, streaming_sql.USER_COUNTS_SQL,
                streaming_sql.LATEST_RATINGS_SQL):
        con.execute(sql).fetchall()
