"""Atomic publication, table creation, appends and file round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import files as io
from shelfwise.sources.publish import (
    append_serialized,
    committed_versions,
    create_table,
    publish,
    read_keyed,
    read_published,
    replace_by_key,
)

WIDE = "user_id int, recommendation1 string, recommendation2 string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_publish_creates_then_replaces(spark, tmp_dir):
    target = f"{tmp_dir}/published"
    old = spark.createDataFrame([(1, "a", "b"), (-1, None, None)], WIDE)
    new = spark.createDataFrame([(1, "c", None), (2, "d", "e")], WIDE)
    publish(old, target)
    assert _rows(read_published(spark, target)) == _rows(old)
    opened = read_published(spark, target)
    publish(new, target)
    assert _rows(read_published(spark, target)) == _rows(new)
    assert _rows(opened) == _rows(old)  # a reader at work can finish
    publish(new, target, grace_seconds=0)
    assert _rows(read_published(spark, target)) == _rows(new)
    assert len(committed_versions(spark, target)) == 1


def test_versions_of_others_are_left_alone(spark, tmp_dir):
    target = f"{tmp_dir}/published"
    rows = spark.createDataFrame([(1, "a", "b")], WIDE)
    rows.write.parquet(f"{target}/v-000000000007-other")
    publish(rows, target)
    assert len(committed_versions(spark, target)) == 2


def _files(folder):
    return {path for path in glob.glob(f"{folder}/**/part-*", recursive=True)}


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_dir):
    target, schema = f"{tmp_dir}/keyed", "k int, v string"
    replace_by_key(spark.createDataFrame([(k, "old") for k in range(200)], schema), target, ["k"], buckets=16)
    before = _files(target)
    replace_by_key(spark.createDataFrame([(3, "new"), (3, "two"), (500, "new")], schema), target, ["k"], buckets=16)
    expected = [(k, "old") for k in range(200) if k != 3] + [(3, "new"), (3, "two"), (500, "new")]
    assert _rows(read_keyed(spark, target)) == sorted(expected)
    assert len(before & _files(target)) >= 14
    # Keys can go without a new row, even the last ones of a bucket.
    everything = spark.createDataFrame([(k,) for k in range(501)], "k int")
    replace_by_key(spark.createDataFrame([(7, "left")], schema), target, ["k"], everything, buckets=16)
    assert _rows(read_keyed(spark, target)) == [(7, "left")]
    replace_by_key(spark.createDataFrame([], schema), target, ["k"], buckets=16)
    assert _rows(read_keyed(spark, target)) == [(7, "left")]


def test_failed_publish_keeps_previous_table(spark, tmp_dir):
    target = f"{tmp_dir}/published"
    old = spark.createDataFrame([(1, "a", "b")], WIDE)
    publish(old, target)
    failing = spark.createDataFrame([(1, "x", "y"), (2, "boom", "z")], WIDE).withColumn(
        "recommendation1",
        F.when(F.col("user_id") == 2, F.raise_error(F.lit("made-up failure for the test")))
        .otherwise(F.col("recommendation1")))
    with pytest.raises(Exception):
        publish(failing, target)
    assert _rows(read_published(spark, target)) == _rows(old)


def test_create_refuses_existing_table(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    first = spark.createDataFrame([(1, "a", 5), (1, "a", 5)], "user_id int, isbn string, rating int")
    assert _rows(create_table(first, path)) == _rows(first)
    with pytest.raises(Exception):
        create_table(spark.createDataFrame([(2, "b", 1)], "user_id int, isbn string, rating int"), path)
    assert _rows(spark.read.parquet(path)) == _rows(first)


def test_append_serialized_keeps_existing_rows(spark, tmp_dir):
    path = f"{tmp_dir}/log"
    append_serialized(spark.createDataFrame([(1, "a", None)], WIDE), path)
    out = append_serialized(spark.createDataFrame([(2, None, "b")], WIDE), path)
    assert sorted(r[0] for r in out.collect()) == ["[1,a,null]", "[2,null,b]"]


def test_csv_round_trip_has_header_in_every_part(spark, tmp_dir):
    df = spark.createDataFrame([(i, f"{i:09d}X", i % 11) for i in range(50)],
                               "user_id int, isbn string, rating int").repartition(3)
    path = io.write_csv(df, f"{tmp_dir}/csv")
    parts = glob.glob(f"{path}/part-*.csv")
    assert len(parts) >= 2
    for part in parts:
        with open(part) as fh:
            assert fh.readline().strip() == "user_id,isbn,rating"
    back = io.read_csv(spark, path)
    assert dict(back.dtypes) == {"user_id": "string", "isbn": "string", "rating": "string"}
    assert _rows(back) == sorted((str(a), b, str(c)) for a, b, c in _rows(df))


def test_json_round_trip_and_existing_folder(spark, tmp_dir):
    df = spark.createDataFrame([(1, "0195153448", 0), (2, None, 10)],
                               "user_id int, isbn string, rating int").repartition(2)
    path = io.write_json(df, f"{tmp_dir}/json")
    assert _rows(io.read_json(spark, path, "user_id INT, isbn STRING, rating INT")) == _rows(df)
    with pytest.raises(Exception):
        io.write_json(df, path)
    io.write_json(df, path, mode="overwrite")


def test_single_file_json_keeps_nested_lists(spark, tmp_dir):
    schema = "user_id INT, recommendations ARRAY<STRUCT<isbn: STRING, rating: INT>>"
    df = spark.createDataFrame([(1, [("a", 5), ("b", 3)]), (2, [])], schema).repartition(4)
    path = io.write_json(df, f"{tmp_dir}/nested", files=1)
    assert len([p for p in os.listdir(path) if p.startswith("part-")]) == 1
    back = io.read_json(spark, path, schema)
    assert _rows(back) == _rows(df)
