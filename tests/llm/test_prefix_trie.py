"""The conversation trie against a plain dictionary of beginnings."""

import random
from hashlib import sha256

import numpy as np
import pytest

from shelfwise.llm.prefix_trie import SpillingQueue, build_trie


def plain_trie(conversations):
    """Nodes by their turns, from whole conversations as ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for turns, ids in members.items():
        below = [other for other in members if other[: len(turns)] == turns]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(turns))
        rows[min(ids), len(turns)] = (
            min(members[turns[:-1]]) if turns else None,
            len(ids),
            sum(len(other) == len(turns) + 1 for other in below),
            sum(not any(len(one) == len(other) + 1 and one[:-1] == other for one in below) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sha256(ends.encode()).hexdigest(),
        )
    return rows


@pytest.mark.parametrize("shard_rows, growth", [(10_000, 1_000), (8, 3)])
def test_trie_equals_plain_dictionary(spark, shard_rows, growth):
    rng = random.Random(shard_rows)
    conversations = {}
    for conv_id in range(0, 240, 2):
        # Two beginnings out of three are the same, and many conversations are equal.
        start = [("user", "hello")] if conv_id % 3 else []
        conversations[conv_id] = start + [(rng.choice(["user", ""]), rng.choice(["a", "bé", ""])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
    rows = [(i, turn, role or None, text or None, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = build_trie(frame, members, shard_rows, growth, queue_rows=3).collect()
    names = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    expected = plain_trie(conversations)
    assert len(found) == len(expected)
    assert {(row["conv_id"], row["depth"]): tuple(row[name] for name in names) for row in found} == expected


def test_queue_hands_out_sums_in_order():
    queue = SpillingQueue(2, rows=5)
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50, 200)
    for part in np.split(ids, 50):
        queue.push(part, np.stack([part, np.ones_like(part)], axis=1))
    seen = []
    for last in (10, 10, 30, 49):
        found, totals = queue.pop(last)
        seen += found.tolist()
        assert (totals[:, 0] == found * totals[:, 1]).all()
        assert (totals[:, 1] == [(ids == i).sum() for i in found]).all()
    assert seen == sorted(set(ids.tolist()))


def test_odd_turns_and_empty_tables(spark):
    schema = "conv_id int, turn int, role string, text string"
    assert build_trie(spark.createDataFrame([], schema)).count() == 0
    # The first turn has no number; the last two rows are equal; one row has no conversation.
    rows = [(4, 1, "user", "b"), (4, None, "user", "a"), (None, 0, "user", "a"), (9, 0, "user", "a"), (9, 1, "user", "a"), (9, 1, "user", "a")]
    found = {(row["conv_id"], row["depth"]): row for row in build_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {(4, 0), (4, 1), (4, 2), (9, 2), (9, 3)}
    assert (found[4, 1]["n_convs"], found[4, 0]["n_leaves"], found[9, 2]["parent_conv_id"]) == (2, 2, 4)
