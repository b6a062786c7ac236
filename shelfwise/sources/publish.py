"""Atomic publication of tables as versioned folders.

A published table is a folder holding one sub-folder per version. A publish
writes a complete new version next to the current one; Spark writes the
``_SUCCESS`` marker only after every data file is committed, and readers pick
the newest version that has it. Readers therefore switch from the old table to
the new one in one step, and a publish that fails part way leaves the old
version current. A replaced version stays for a while, so that readers who opened
it can finish; the first publish after that removes it. This only concerns
versions that the same process published; what others wrote is left alone.

Tables that are updated by key (:func:`replace_by_key`) deal their rows to a
fixed number of buckets. A version then holds only the buckets that changed,
and readers take each bucket from the newest version that has it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v-"
SUCCESS_MARKER = "_SUCCESS"
KEY_BUCKETS = 64

#: How long a replaced version can still be read.
GRACE_SECONDS = 600.0

# Folders that this process has published; only these are ever removed.
_published_here: set[str] = set()
# Those among them that have been replaced, and when.
_replaced_at: dict[str, float] = {}


def _filesystem(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Names of the committed versions of a published table, oldest first."""
    fs, jpath = _filesystem(spark, target)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version_path(spark: SparkSession, target: str) -> str | None:
    versions = committed_versions(spark, target)
    return f"{target.rstrip('/')}/{versions[-1]}" if versions else None


def _next_version_name(spark: SparkSession, target: str) -> str:
    fs, jpath = _filesystem(spark, target)
    seq = 0
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX):
                try:
                    seq = max(seq, int(name[len(VERSION_PREFIX):].split("-")[0]) + 1)
                except ValueError:
                    continue
    return f"{VERSION_PREFIX}{seq:012d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, target: str, fmt: str = "parquet", grace_seconds: float = GRACE_SECONDS) -> str:
    """Publish ``df`` as the new current version of ``target``.

    The first publish creates the table. Versions that this process published and
    replaced at least ``grace_seconds`` ago are removed. Returns the new version's
    path.
    """
    spark = df.sparkSession
    replaced = current_version_path(spark, target)
    path = f"{target.rstrip('/')}/{_next_version_name(spark, target)}"
    df.write.mode("errorifexists").format(fmt).save(path)
    _published_here.add(path)
    _retire(spark, target, [replaced], grace_seconds)
    return path


def add_version(df: DataFrame, target: str) -> str:
    """Write ``df`` next to the versions of ``target``, which all stay; for tables that are the sum of their versions."""
    path = f"{target.rstrip('/')}/{_next_version_name(df.sparkSession, target)}"
    df.write.parquet(path)
    return path


def _retire(spark: SparkSession, target: str, replaced: list[str | None], grace_seconds: float) -> None:
    """Note what was replaced now, and remove what was replaced long enough ago."""
    now = time.monotonic()
    for path in _published_here.intersection(replaced):
        _replaced_at.setdefault(path, now)
    root = f"{target.rstrip('/')}/"
    for path in [path for path, at in _replaced_at.items() if path.startswith(root) and now - at >= grace_seconds]:
        fs, jpath = _filesystem(spark, path)
        fs.delete(jpath, True)
        _published_here.discard(path)
        del _replaced_at[path]


def drop_replaced(spark: SparkSession, target: str) -> None:
    """Remove the replaced versions of ``target`` that this process published, whoever may still read them."""
    _retire(spark, target, [], 0.0)


def _buckets(spark: SparkSession, target: str) -> dict[int, str]:
    """The current folder of each bucket of a keyed table."""
    found = {}
    for version in committed_versions(spark, target):
        fs, jpath = _filesystem(spark, f"{target.rstrip('/')}/{version}")
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                found[int(name.removeprefix("bucket="))] = f"{target.rstrip('/')}/{version}/{name}"
    return found


def replace_by_key(rows: DataFrame, target: str, keys: list[str], replaced: DataFrame | None = None,
                   buckets: int = KEY_BUCKETS, grace_seconds: float = GRACE_SECONDS,
                   merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Put ``rows`` in place of a keyed table's rows with the same keys.

    ``replaced`` names the keys whose stored rows go, if they aren't those of
    ``rows``. Only buckets with such keys are read and written again. The number
    of buckets must stay the same for a table. Replaced buckets can be read for
    ``grace_seconds`` more. With ``merge``, stored rows aren't replaced but handed to it
    together with the new ones, dealt by their ``bucket``; it returns those that stay.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    gone = (rows if replaced is None else replaced).select(*keys)
    touched = [row["bucket"] for row in gone.select(bucket).distinct().collect()]
    if not touched:
        return
    current = _buckets(spark, target)
    stored = [current[number] for number in touched if number in current]
    if stored:
        kept = spark.read.schema(rows.schema).parquet(*stored)
        rows = (kept if merge else kept.join(gone, keys, "left_anti").select(*rows.columns)).union(rows)
    path = f"{target.rstrip('/')}/{_next_version_name(spark, target)}"
    dealt = rows.select("*", bucket).repartition("bucket")
    dealt = merge(dealt) if merge else dealt
    # A bucket whose last row goes still needs a folder, or readers would fall back on the old one.
    dealt.write.partitionBy("bucket").parquet(path)
    written = _buckets(spark, target)
    for number in touched:
        if number in written and not written[number].startswith(path):
            spark.createDataFrame([], rows.schema).write.parquet(f"{path}/bucket={number}")
    _published_here.update(f"{path}/bucket={number}" for number in touched)
    _retire(spark, target, stored, grace_seconds)


def read_keyed(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """All rows of a table written by :func:`replace_by_key`, without columns named ``_...``, which only serve its merges."""
    paths = sorted(_buckets(spark, target).values())
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"nothing published at {target}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(*paths)
    return rows.drop(*[name for name in rows.columns if name.startswith("_")])


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a published table."""
    path = current_version_path(spark, target)
    if path is None:
        raise FileNotFoundError(f"nothing published at {target}")
    return spark.read.format(fmt).load(path)


def create_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Create a new table at ``path``; fails, changing nothing, if it exists.

    Spark writes the partitions in parallel, each task inserting its rows in
    one batch per file.
    """
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Append rows to a table folder, keeping the rows already there.

    Each task writes its rows as new files in one batch; the table is created
    by the first append.
    """
    df.write.mode("append").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_serialized(df: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Append each row, rendered as one '[a,b,...]' text, to a one-column table."""
    from shelfwise.functions.tokens import row_text

    return append_rows(df.select(row_text(*df.columns).alias(column)), path)
