"""Column expressions on small hand-made rows, including odd ones."""

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import (
    canonical_isbn,
    decimal_number,
    row_text,
    split_bucket,
    strict_int,
    utc_date,
)


def _isbn10_check(body: str) -> str:
    c = (11 - sum((10 - i) * int(d) for i, d in enumerate(body)) % 11) % 11
    return "X" if c == 10 else str(c)


def test_canonical_isbn_spellings(spark):
    cases = [
        ("0195153448", "0195153448"),
        ("0-19-515344-8", "0195153448"),
        ("  0195153448 ", "0195153448"),
        ("034545104x", "034545104X"),
        ("978-0-19-515344-6", "0195153448"),
        ("9780195153446", "0195153448"),
        ("9780345451040", "034545104X"),
        ("9790345451040", None),        # 979 prefix has no ISBN-10
        ("ISBN 0195153448", None),       # the prefix is not deleted
        ("019515344", None),
        ("01951534488", None),
        ("N/A", None),
        ("", None),
        ("0", None),
        (None, None),
        ("12345678X9", None),            # X only as the check character
        ("123456789Y", None),
        ("0195153448\u2028", None),       # a line separator is not deleted
        ("\u0660195153448", None),        # only ASCII digits count
        ("978019515344\u0666", None),
        ("97801951534467", None),
        ("978-0-19-515344", None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected string")
    got = df.select("expected", canonical_isbn("raw").alias("c")).collect()
    assert all(r["c"] == r["expected"] for r in got), got


def test_isbn13_check_character_matches_rule(spark):
    bodies = ["000000000", "123456789", "999999999", "034545104", "100000038"]
    df = spark.createDataFrame([("978" + b + "0",) for b in bodies], "raw string")
    got = [r[0] for r in df.select(canonical_isbn("raw")).collect()]
    assert got == [b + _isbn10_check(b) for b in bodies]


def test_strict_int_tokens(spark):
    cases = [("5", 5), ("+5", 5), ("-5", -5), (" 5", None), ("5 ", None), ("4.0", None),
             ("4.5", None), ("1e2", None), ("", None), (None, None), ("0195153448", 195153448),
             ("034545104X", None), ("3404148665", None), ("2147483647", 2147483647),
             ("-2147483648", -2147483648), ("2147483648", None), ("5\n", None), ("5\r", None)]
    df = spark.createDataFrame(cases, "t string, expected int")
    got = df.select("expected", strict_int("t").alias("v")).collect()
    assert all(r["v"] == r["expected"] for r in got), got


def test_decimal_number(spark):
    cases = [("0195153448", Decimal(195153448)), (" 0195153448 ", Decimal(195153448)),
             ("9780195153446", Decimal(9780195153446)), ("034545104X", None),
             ("0-19-515344-8", None), ("", None), (None, None), ("-12", Decimal(-12)),
             ("9" * 38, Decimal("9" * 38)), ("9" * 39, None)]
    df = spark.createDataFrame(cases, "t string, expected decimal(38,0)")
    got = df.select("expected", decimal_number("t").alias("v")).collect()
    assert all(r["v"] == r["expected"] for r in got), got


def test_row_text_renders_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (None, "b", 3)], "x int, y string, z int")
    assert [r[0] for r in df.select(row_text("x", "y", "z")).collect()] == ["[1,a,null]", "[null,b,3]"]


def test_split_bucket_is_md5_prefix_mod_100(spark):
    pairs = [(1, "0195153448"), (1000123, "034545104X"), (-7, "0000000000")]
    df = spark.createDataFrame(pairs, "u int, i string")
    got = [r[0] for r in df.select(split_bucket("u", "i")).collect()]
    want = [int(hashlib.md5(f"42:{u}:{i}".encode()).hexdigest()[:8], 16) % 100 for u, i in pairs]
    assert got == want


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-01 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    before = df.select(utc_date("ts")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = spark.createDataFrame([(1,)], "x int").select(
            utc_date(F.timestamp_seconds(F.lit(1709335800))).alias("d")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(before) == "2024-03-01"
    assert str(after) == "2024-03-01"


def test_parse_ratings_columns_fail_and_drop(spark):
    import pytest
    from pyspark.errors import PySparkException

    from shelfwise.operators.parse import parse_ratings

    good = spark.createDataFrame([("1", "195153448", "5", "extra"), ("-2", "+7", "0", None)],
                                 "u string, i string, r string, x string")
    assert [tuple(r) for r in parse_ratings(good).orderBy("user_id").collect()] == [(-2, 7, 0), (1, 195153448, 5)]
    bad = spark.createDataFrame([("1", "034545104X", "5"), ("2", "195153448", " 5"),
                                 ("3", "195153448", None), ("4", "195153448", "4.0"),
                                 ("5", "195153448", "7")], "u string, i string, r string")
    with pytest.raises(PySparkException, match="cannot parse"):
        parse_ratings(bad).collect()
    one_bad = spark.createDataFrame([("1", "034545104X", "5")], "u string, i string, r string")
    with pytest.raises(PySparkException, match="item_id as a 32-bit integer: 034545104X"):
        parse_ratings(one_bad).collect()
    assert [tuple(r) for r in parse_ratings(bad, on_error="drop").collect()] == [(5, 195153448, 7)]


def test_parse_ratings_from_rendered_rows(spark):
    from shelfwise.operators.parse import parse_ratings

    rows = spark.createDataFrame([("[1,195153448,5]",), ("[2,3,4,99]",), ("[x,1,2]",), ("[3,4]",)], "line string")
    got = parse_ratings(rows, text_col="line", on_error="drop").orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, 195153448, 5), (2, 3, 4)]
