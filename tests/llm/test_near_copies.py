"""Near copies against comparing every pair of documents."""

import random
import re

import numpy as np
import pytest

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_copies import REGISTERS, candidate_pairs, group_near_copies, likely_similarity, near_rows, sketch_sets
from shelfwise.llm.words import mix
from tests.llm.documents import frame, words


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[:x]:
            if group[a] != group[b] and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    old, new = max(group[a], group[b]), min(group[a], group[b])
                    group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in ids)


def edited(seed, base, changes):
    rng, copy = random.Random(seed), list(base)
    for _ in range(changes):
        copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
    return copy


def run(df, **options):
    return sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in group_near_copies(df, **options).collect())


@pytest.mark.parametrize("size", [4, 5])
def test_equals_comparing_all_pairs(spark, size):
    passage = words(99, 60)
    texts = [" ".join(words(k, 80) + passage) for k in range(40)]
    for k in range(12):
        base = words(1000 + k, 200)
        texts += [" ".join(edited(10 * k + c, base, c)) for c in range(8)]
    texts += ["A b C", "a  B c", "a b", "a", None, "", " ", "x y z w", "X y z w", "a b c d e", texts[0], texts[0].upper()]
    ids = list(range(len(texts)))
    random.Random(3).shuffle(ids)
    assert run(frame(spark, texts, ids), shingle_words=size) == brute_force(list(zip(ids, texts)), size)


def test_large_group_with_stragglers(spark):
    base = words(5, 150, 5000)
    texts = [" ".join(edited(k, base, 2 + k % 7)) for k in range(700)]
    assert run(frame(spark, texts), shingle_words=4) == brute_force(list(enumerate(texts)), 4)


def test_likelihood_is_near_the_true_similarity():
    values = mix(np.arange(1, 3001, dtype=np.uint64))
    for similarity in (0.2, 0.5, 0.8, 1.0):
        shared = int(2000 * similarity / (1 + similarity))
        left, right = values[:1000], values[1000 - shared : 2000 - shared]
        sketches = sketch_sets(np.concatenate([left, right]), np.array([0, 1000]))
        found = likely_similarity(sketches[:1], sketches[1:], np.array([1000]), np.array([1000]))
        assert abs(found[0] - similarity) < 0.15


def test_sketches_merge_by_maximum():
    values = mix(np.arange(1, 501, dtype=np.uint64))
    parts = sketch_sets(values, np.array([0, 200]))
    assert (parts.max(axis=0) == sketch_sets(values, np.array([0]))[0]).all()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(130, 129), (7, 7), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 131)}
    assert sorted((r.node, r.component) for r in found) == sorted(expected.items())


def test_odd_ids_and_empty_table(spark):
    assert run(frame(spark, [])) == []
    rows = group_near_copies(frame(spark, ["a b", "a b", "c", "c"], [3, None, 3, 5])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 3), (3, 3), (3, 3), (5, 3)]


def test_neighbours_do_not_depend_on_tasks(spark):
    rng = random.Random(8)
    rows = [(rng.choice([-7, 0, 0, 0, *range(40)]), rng.randrange(9), i) for i in range(600)]
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    ordered = sorted(rows)
    expected = sorted({tuple(sorted((a[2], b[2]))) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0]})
    try:
        for tasks in ("1", "100"):
            for name, value in (settings | {"spark.sql.shuffle.partitions": tasks}).items():
                spark.conf.set(name, value)
            assert sorted(map(tuple, near_rows(spark.createDataFrame(rows, "band long, order long, id long")).collect())) == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_pairs_at_the_threshold_are_found_among_strangers(spark):
    """600 pairs that overlap by exactly 80%, in texts that all share most of their shingles."""
    pairs, passage = 600, 700
    values = mix(np.arange(1, passage + pairs * (888 - passage + 222) + 1, dtype=np.uint64))
    shared, own = values[:passage], values[passage:].reshape(pairs, -1)
    sets = [np.concatenate([shared, row[: 888 - passage], row[888 - passage + side : 999 - passage + side]]) for row in own for side in (0, 111)]
    registers = np.concatenate([sketch_sets(np.concatenate(sets[k : k + 100]), np.arange(0, 99900, 999)) for k in range(0, len(sets), 100)])
    assert registers.shape == (2 * pairs, REGISTERS)
    sketches = spark.createDataFrame([(i, 999, row.tobytes()) for i, row in enumerate(registers)], "id long, n_shingles long, registers binary")
    found = {(row["a"], row["b"]) for row in candidate_pairs(sketches, 0.8).collect()}
    assert sum((2 * k, 2 * k + 1) in found for k in range(pairs)) == pairs
