"""Typing of integer rating triples, strictly.

A source that stores ratings as text, or as one rendered row such as
``[12,195153448,5]``, is typed field by field: the first three fields become
signed 32-bit integers (user, item, rating) and later fields are ignored.
A field that is not an optional sign followed by digits is an error. By
default the job stops on the first one, naming the value; ``on_error="drop"``
keeps only the rows whose three fields all parse.

Everything is a column expression, so the work runs inside the scan's tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.tokens import field_at, split_fields, strict_int, strip_chars

RATING_FIELDS = ("user_id", "item_id", "rating")
# Characters deleted from a rendered row before it is split on commas.
ROW_BRACKETS = r"[\[\]]"


def _checked(text: Column, name: str) -> Column:
    value = strict_int(text)
    message = F.concat(F.lit(f"cannot parse {name} as a 32-bit integer: "),
                       F.coalesce(text, F.lit("NULL")))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def parse_ratings(df: DataFrame, cols: list[str] | None = None, text_col: str | None = None,
                  on_error: str = "fail", names: tuple[str, str, str] = RATING_FIELDS) -> DataFrame:
    """Three integer columns ``names`` from the first three fields of each row.

    Fields come from ``text_col`` (a rendered row: brackets deleted, split
    on commas) or from the columns ``cols`` (default: the first three), read
    as text. ``on_error`` is "fail" (raise on the first bad field) or "drop"
    (skip rows with any bad field).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    if text_col is not None:
        fields = split_fields(strip_chars(F.col(text_col), ROW_BRACKETS))
        texts = [field_at(fields, i) for i in range(3)]
    else:
        chosen = list(cols) if cols is not None else df.columns[:3]
        if len(chosen) < 3:
            raise ValueError("parse_ratings needs three fields")
        texts = [F.col(c).cast("string") for c in chosen[:3]]
    if on_error == "fail":
        return df.select(*[_checked(t, n).alias(n) for t, n in zip(texts, names)])
    typed = df.select(*[strict_int(t).alias(n) for t, n in zip(texts, names)])
    return typed.dropna(how="any", subset=list(names))
