"""Groups of equal texts against grouping in plain Python."""

import re
from hashlib import sha256

from shelfwise.llm.exact_copies import group_exact_copies
from tests.llm.documents import frame, words


def brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return sorted(
        (i, min(members)[1], len(members), i == min(members)[1], sha256(normal.encode()).hexdigest())
        for normal, members in groups.items() for _, i in members)


def run(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in group_exact_copies(df).collect())


def test_equals_plain_grouping(spark):
    long = " ".join(words(1, 4000))
    texts = [
        "a b", "ab", " a\tb\x0b\x0c\r\n", "a b", None, "", " \n", long, long.replace(" ", "  "), long[:-1] + "x",
        "x" + long[1:], long[:64], long[:64], long[:70], "é" * 64, "é" * 63 + "è", "é" * 32, "é " * 32, "A b",
    ]
    ids = [5, 3, 9, 1, 2, 4, 8, 20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 10, 7]
    assert run(frame(spark, texts, ids)) == brute_force(list(zip(ids, texts)))


def test_repeated_and_missing_ids(spark):
    rows = group_exact_copies(frame(spark, ["same", "same", "same", "other"], [4, 4, None, 4])).collect()
    assert sorted((r.doc_id or -1, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (-1, 4, 3, False), (4, 4, 1, True), (4, 4, 3, True), (4, 4, 3, True)]


def test_empty_table(spark):
    assert run(frame(spark, [])) == []
