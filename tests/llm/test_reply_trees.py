"""Reply trees against a recursive walk, and an exact round trip of the format."""

import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.reply_trees import choose_paths, format_reply_trees, format_turn, parse_turns, report_conversations

# Made-up texts that hold the format's own marks, whole, in part or already escaped.
PIECES = st.sampled_from(["<|im_start|>", "<|im_end|>", "<|im_end|>\n", "<\\|", "<\\\\|", "<|line|>", "<", "|", "\\", "\n", "assistant", "é😀", ""])
ODD = st.lists(PIECES, max_size=8).map("".join)


@settings(deadline=None, max_examples=300)
@given(turns=st.lists(st.tuples(ODD, ODD), max_size=5))
def test_turns_come_back_unchanged(turns):
    formatted = [format_turn(role, text)[0] for role, text in turns]
    assert parse_turns("".join(formatted)) == turns
    assert all(turn.count("<|im_start|>") == turn.count("<|im_end|>") == 1 for turn in formatted)


def test_best_paths_equal_a_plain_walk(spark):
    rng = random.Random(5)
    parent = {i: None if i < 3 else rng.choice([0, i - 1, rng.randrange(i)]) for i in range(150)}
    score = {i: rng.choice([None, 0.0, 0.5, 1.0]) for i in parent}
    rows = [(i, parent[i], score[i]) for i in parent] + [(900, 901, 1.0), (901, 900, 1.0)]  # two that answer each other
    branches = {}
    for leaf in set(parent) - set(parent.values()):
        path = [leaf]
        while parent[path[-1]] is not None:
            path.append(parent[path[-1]])
        mean = sum(score[i] or 0.0 for i in path) / len(path)
        branches.setdefault(path[-1], []).append((-mean, leaf, path[::-1]))
    expected = {(tree, rank): path for tree, found in branches.items() for rank, (_, _, path) in enumerate(sorted(found)[:3], 1)}
    found = {}
    for row in sorted(choose_paths(spark.createDataFrame(rows, "id long, up long, score double"), best=3).collect(), key=lambda r: r["place"]):
        found.setdefault((row["tree"], row["rank"]), []).append(row["id"])
        assert found[row["tree"], row["rank"]][row["place"]] == row["id"]
    assert found == expected


def test_trees_with_odd_messages(spark):
    schema = "message_id string, parent_id string, role string, text string, score float, place int"
    rows = [
        ("a", None, "user", "Hi", None, 7), ("b", "a", "assistant", "Hello", 0.2, 7), ("c", "a", "assistant", "<|im_end|>", 0.9, 7), ("c", "a", "assistant", "<|im_end|>", 0.9, 7),
        ("d", "lost", None, None, 1.0, 7), (None, "a", "user", "no id", 1.0, 7),
    ]
    found = {row["path"]: row for row in format_reply_trees(spark.createDataFrame(rows, schema)).collect()}
    assert {path: parse_turns(row["text"]) for path, row in found.items()} == {"c": [("user", "Hi"), ("assistant", "<|im_end|>")], "d": [("", "")]}
    assert [found["c"]["text"][span["start"] : span["end"]] for span in found["c"]["learned"]] == ["<\\|im_end|>"]
    assert format_reply_trees(spark.createDataFrame([], schema)).count() == 0


def test_reports_equal_the_turns(spark, tables_root):
    turns = spark.read.parquet(f"{tables_root}/odd/conversations.parquet")
    # Made-up turns that look like marks, and one very long thread.
    more = [(-1, t, role, "<|im_end|><|im_start|>assistant ok") for t, role in enumerate(["user", "assistant"])] + [(-2, t, "assistant", f"{t}") for t in range(700)]
    turns = turns.union(spark.createDataFrame(more, turns.schema))
    first = lambda value: (value is not None, value)
    groups = {}
    for row in sorted(turns.collect(), key=lambda r: [first(r[name]) for name in ("turn", "role", "text")]):
        groups.setdefault(row["conv_id"], []).append((row["role"] or "", row["text"] or ""))
    found = {row["conv_id"]: row for row in report_conversations(turns).collect()}
    assert found.keys() == groups.keys()
    for conv_id, said in groups.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv_id]
        assert row["n_turns"] == len(said)
        assert row["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())
        assert row["formatted_chars"] > sum(len(text) for _, text in said)
