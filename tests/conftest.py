import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["rates", "users", "books", "rating_files", "score_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from shelfwise.session import build_session

    session = build_session("local[4]", app="shelfwise-tests", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shelfwise-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_root()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="run-")
