"""Text and number helpers used when typing raw rows and rendering output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# An optional sign and one or more digits, nothing else. \z (not $) so that a
# trailing line break is not accepted.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Parse text as a signed 32-bit integer, strictly.

    Only an optional '+' or '-' followed by digits is accepted: no blanks,
    decimal point or exponent. Out-of-range values and everything else give
    NULL, which marks a reject.
    """
    text = _col(text)
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split on a separator with no quoting rules, keeping empty fields."""
    return F.split(_col(text), sep, -1)


def field_at(fields: Column | str, index: int) -> Column:
    """The field at a 0-based position, NULL past the end."""
    return F.get(_col(fields), index)


def strip_chars(text: Column | str, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_col(text), pattern, "")



def row_text(*cols: Column | str) -> Column:
    """Render values as '[a,b,c]' with no blanks and NULL written as null."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def decimal_number(text: Column | str, precision: int = 38) -> Column:
    """Whole-number DECIMAL(precision, 0) of a text, NULL when it is not one.

    Leading and trailing blanks are ignored; an optional sign and 1 to
    ``precision`` digits are required. Leading zeros vanish.
    """
    text = F.trim(_col(text))
    pattern = r"^[+-]?[0-9]{1,%d}\z" % precision
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},0)"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
