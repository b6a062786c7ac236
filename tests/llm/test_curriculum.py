"""The mix against a step-by-step share-out in plain Python."""

import re

import pytest

from shelfwise.llm.curriculum import Plan, mix_sources, order_by_time, source_mix, training_time
from tests.llm.documents import frame, words


def targets(sizes, weights, share=1.5):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    result, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return result | {s: level * weight[s] for s in free}
        for s in over:
            result[s] = 2 * sizes[s]
            left -= result[s]
        free -= over
    return result


def documents(spark):
    counts = [(5, "b"), (300, "a"), (40, "a"), (0, "a"), (900, "c"), (100, None), (60, "Z"), (10, "é"), (700, "c")]
    texts, sources = [], []
    for k in range(20):
        for n, source in counts:
            texts.append("\x0b ".join(words(k, n + k % 3)) if n else None)
            sources.append(source)
    return frame(spark, texts, sources=sources)


def test_targets_and_taken_words(spark):
    df = documents(spark)
    rows = mix_sources(df).collect()
    assert len(rows) == df.count()
    sizes, taken, longest = {}, {}, {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.taken <= 2 * r.size and len(r.times) == r.copies
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r.size)
    expected = targets(sizes, (5, 2, 1))
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source, words_taken in taken.items():
        assert abs(words_taken - expected[source]) <= longest[source] / 2 + 1
    again = mix_sources(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_times_invert_the_integrated_weight(spark):
    rows = spark.createDataFrame([(a, k / 10) for a in (0.5, 1.0, 1.5) for k in range(11)], "a double, share double")
    from pyspark.sql import functions as F

    for r in rows.withColumn("t", training_time(F.col("share"), F.col("a"))).collect():
        assert r.a * r.t + (1 - r.a) * r.t**2 == pytest.approx(r.share)


def test_order_follows_time(spark):
    ordered = order_by_time(mix_sources(documents(spark), Plan(start_weights=(1.9, 0.1))))
    times = [r.time for r in ordered.collect()]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1


def test_odd_tables(spark):
    assert mix_sources(frame(spark, [])).count() == 0
    rows = mix_sources(frame(spark, [None, "", " "])).collect()
    assert [(r.size, r.taken, r.target) for r in rows] == [(0, 0, 0)] * 3


def test_positions_follow_the_order_of_training(spark, tmp_dir):
    df = documents(spark)
    # Rows without an id, and one that is there twice, keep their own places.
    df = df.union(df.limit(1)).union(df.limit(2).selectExpr("cast(null as long) as doc_id", *df.columns[1:]))
    df.write.parquet(f"{tmp_dir}/documents.parquet")
    rows = source_mix(spark, tmp_dir).collect()
    assert len(rows) == df.count()
    assert all(r.taken == r.size * r.copies and len(r.positions) == r.copies for r in rows)
    copies = sorted((position, time) for r in rows for position, time in zip(r.positions, sorted(r.times)))
    assert [position for position, _ in copies] == list(range(len(copies)))
    assert [time for _, time in copies] == sorted(time for _, time in copies)
