"""Properties of the splits and of the distributed dictionaries."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.indexing import apply_dictionary, extend_dictionary, frequency_dictionary, number_in_order, read_extended
from shelfwise.operators.split import keyed_split, random_split, sample_rows
from shelfwise.operators.validate import ingest
from shelfwise.sources.tables import read_table


def test_keyed_split_is_stable_disjoint_and_complete(spark, tables_root):
    valid = ingest(read_table(spark, f"{tables_root}/sf0.001", "rates"))
    a = keyed_split(valid)
    b = keyed_split(valid.repartition(7))
    rows = lambda df: Counter(tuple(r) for r in df.select("user_id", "isbn", "rating", "split").collect())
    assert rows(a) == rows(b)
    sides = {}
    for r in a.select("user_id", "isbn", "split").collect():
        sides.setdefault((r[0], r[1]), set()).add(r[2])
    assert all(len(s) == 1 for s in sides.values())
    assert a.count() == valid.count()


def test_random_split_and_sample_sizes(spark):
    df = spark.range(20000).withColumnRenamed("id", "x")
    labelled = random_split(df, 0.8, seed=7)
    n_train = labelled.filter(F.col("split") == "train").count()
    assert abs(n_train - 16000) <= 4 * (0.16 * 20000) ** 0.5 + 1
    assert labelled.count() == 20000
    assert random_split(df, 0.8, 7).filter("split = 'train'").count() == n_train
    sampled = sample_rows(df, 0.01, seed=3).count()
    assert abs(sampled - 200) <= 4 * (0.0099 * 20000) ** 0.5 + 1


def test_dictionary_orders_by_count_then_binary_label(spark):
    labels = ["b", "a", "c", "c", "c", "a", "b", "d", "10", "2", "ab", "AB", "é"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r["label"]: (r["n"], r["idx"]) for r in frequency_dictionary(df, "label").collect()}
    order = sorted(Counter(labels).items(), key=lambda kv: (-kv[1], kv[0].encode()))
    assert got == {k: (n, i) for i, (k, n) in enumerate(order)}


def test_numbering_is_dense_across_many_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered = number_in_order(df, [F.col("v").desc()], partitions=9).collect()
    assert sorted(r["idx"] for r in numbered) == list(range(5000))
    assert all(r["idx"] == 4999 - r["v"] for r in numbered)


def test_unseen_labels_share_the_extra_index(spark):
    data = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("c",), ("a",), ("b",), ("d",)], "label string")
    dictionary = frequency_dictionary(data, "label")
    probe = spark.createDataFrame([("c",), ("z",), (None,)], "x string")
    got = {r["x"]: r["i"] for r in apply_dictionary(probe, dictionary, "x", "i", handle_unseen="keep").collect()}
    assert got == {"c": 0, "z": 4, None: None}


def test_extended_dictionary_keeps_its_numbers(spark, tmp_dir):
    target, first, second = f"{tmp_dir}/index", dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    counts = lambda rows: spark.createDataFrame(rows, "label string, n long")
    numbers = lambda df: {r["label"]: (r["idx"], r["added"]) for r in df.collect()}
    january = {"b": (0, first), "a": (1, first), "c": (2, first)}
    assert numbers(extend_dictionary(counts([("a", 2), ("b", 5), ("c", 2), (None, 9)]), target, first)) == january
    february = counts([("c", 90), ("z", 1), ("d", 1)])
    grown = january | {"d": (3, second), "z": (4, second)}
    assert numbers(extend_dictionary(february, target, second)) == grown
    assert numbers(extend_dictionary(february, target, second)) == grown
    # A run that broke off has no mark of success and doesn't count.
    february.select("label", F.lit(7).alias("idx"), F.lit(second).alias("added")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/v-000000000099-cut")
    assert numbers(read_extended(spark, target)) == grown
