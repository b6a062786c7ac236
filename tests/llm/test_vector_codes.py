"""Vector codes against a plain loop over all rounds."""

import numpy as np
import pytest

from shelfwise.llm.vector_codes import encode_vectors, learn_codebooks, nearest, vector_codes


def plain_codebooks(vectors, parts, entries, rounds):
    """The same rounds with Python's whole numbers, one part at a time."""
    books = [[list(v[p]) for v in vectors[:entries]] for p in range(parts)]
    find = lambda p, x: min(range(len(books[p])), key=lambda e: (sum((a - b) ** 2 for a, b in zip(x, books[p][e])), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in vectors:
                members.setdefault(find(p, v[p]), []).append(v[p])
            for e, xs in members.items():
                books[p][e] = [sum(column) // len(xs) for column in zip(*xs)]
    return books, [[find(p, v[p]) for p in range(parts)] for v in vectors]


@pytest.mark.parametrize("copies", [0, 60])
def test_codes_equal_a_plain_loop(spark, copies):
    rng = np.random.default_rng(copies)
    values = rng.normal(size=(90, 12)).round(2)
    values[30 : 30 + copies] = values[30]  # a vector that most rows share
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    odd = spark.createDataFrame(
        [(-1, None, 1), (-2, [float("nan")] * 12, 1), (-3, [None] + [0.0] * 11, 1), (-4, [float("-inf")] * 12, 1), (95, [1.0] * 4, 1), (-5, [], 1)], frame.schema
    )
    frame = frame.union(odd)
    whole = np.floor(values * 4096).astype(int).reshape(90, 4, 3).tolist()
    books, codes = plain_codebooks(whole, 4, 5, 6)
    found = learn_codebooks(frame, parts=4, entries=5)
    assert found.entries.tolist() == books
    coded = {row["vec_id"]: row for row in encode_vectors(frame, found).collect()}
    assert {i: row["code"] for i, row in coded.items()} == {i: bytes(code).hex() for i, code in enumerate(codes)}
    for i, code in enumerate(codes):
        assert coded[i]["error"] == sum((a - b) ** 2 for p in range(4) for a, b in zip(whole[i][p], books[p][code[p]]))
        assert coded[i]["label"] == (i % 3 or None)


def test_large_components_stay_exact():
    members = np.array([[2**27, -(2**27)], [2**27 - 1, 3]])
    found, distances = nearest(members, np.array([[2**27, 5], [-(2**27), 5], [2**27, 5]]))
    assert found.tolist() == [0, 0]
    assert distances.tolist() == [(2**27 + 5) ** 2, 5]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, note string"
    assert learn_codebooks(spark.createDataFrame([(1, None, "")], schema)) is None
    two = spark.createDataFrame([(1, [0.5] * 8, "a"), (2, [-0.5] * 8, None), (2, [-0.5] * 8, None)], schema)
    codebooks = learn_codebooks(two)
    assert codebooks.entries.shape == (8, 3, 1)
    rows = encode_vectors(two.withColumn("error", two["vec_id"]), codebooks).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["note"], r["code"], r["error"]) for r in rows] == [(1, "a", "00" * 8, 0), (2, None, "01" * 8, 0), (2, None, "01" * 8, 0)]


def test_label_errors_add_up(spark, tables_root):
    rows = vector_codes(spark, f"{tables_root}/odd").collect()
    vectors = spark.read.parquet(f"{tables_root}/odd/embeddings.parquet").select("vec_id", "label").collect()
    label = dict(map(tuple, vectors))
    totals = {}
    for row in rows:
        totals[label[row["vec_id"]]] = totals.get(label[row["vec_id"]], 0) + row["error"]
    assert rows and all(row["label_error"] == totals[label[row["vec_id"]]] for row in rows)
