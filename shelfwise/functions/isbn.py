"""Canonical ISBN-10 keys.

Clients send ISBNs hyphenated, padded, lower-cased or as ISBN-13. The
canonical key deletes all blanks and hyphens and upper-cases; a 13-digit form
starting 978 becomes the ISBN-10 made of its digits 4 to 12 plus a recomputed
check character. Anything that then is not nine digits followed by a digit or
``X`` has no canonical form (NULL). The check character of a 10-character
form is not verified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the nine ISBN-10 body digits, first to ninth.
ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2)
ISBN13_BOOKLAND_PREFIX = "978"

# Characters deleted before matching: blanks (space, tab, line breaks, form
# feed) and hyphens.
DELETED_CHARS = " \t\n\f\r-"
DIGITS = "0123456789"
CHECK_CHARS = "0123456789X"


def _digit(text: Column, pos: int) -> Column:
    # The code point minus that of '0'; only called on all-digit text.
    return F.ascii(F.substring(text, pos, 1)) - F.lit(48)


def all_digits(text: Column) -> Column:
    """True when ``text`` is non-empty and every character is an ASCII digit.

    Deleting the digits and measuring what is left is a plain character scan;
    no regular expression is compiled or run per row.
    """
    return (F.length(text) > 0) & (F.length(F.translate(text, DIGITS, "")) == 0)


def isbn10_check_char(body: Column) -> Column:
    """Check character of a nine-digit ISBN-10 body: '0'-'9' or 'X'."""
    weighted = reduce(lambda a, b: a + b,
                      [_digit(body, i + 1) * w for i, w in enumerate(ISBN10_WEIGHTS)])
    check = (F.lit(11) - weighted % 11) % 11
    return F.substring(F.lit(CHECK_CHARS), check + 1, F.lit(1))


def squeeze_isbn(raw: Column | str) -> Column:
    """Blanks and hyphens deleted, letters upper-cased."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.upper(F.translate(raw, DELETED_CHARS, ""))


def canonical_from_squeezed(squeezed: Column) -> Column:
    """Canonical ISBN-10 of an already squeezed spelling, or NULL.

    Ten characters pass as they are when the first nine are digits and the
    last is a digit or X; thirteen digits starting 978 become the ISBN-10 of
    digits 4 to 12 and a recomputed check character. Everything else,
    NULL included, has no canonical form.
    """
    length = F.length(squeezed)
    is_isbn10 = ((length == 10) & all_digits(F.substring(squeezed, 1, 9))
                 & F.substring(squeezed, 10, 1).isin(*CHECK_CHARS))
    is_isbn13 = ((length == 13) & squeezed.startswith(ISBN13_BOOKLAND_PREFIX)
                 & all_digits(squeezed))
    body = F.substring(squeezed, 4, 9)
    return (F.when(is_isbn10, squeezed)
            .when(is_isbn13, F.concat(body, isbn10_check_char(body))))


def with_canonical_isbn(df, raw: str, out: str):
    """Add column ``out``, the canonical ISBN of column ``raw``."""
    return df.withColumn(out, canonical_isbn(F.col(raw)))


def canonical_isbn(raw: Column | str) -> Column:
    """The canonical ISBN-10 of a raw spelling, or NULL when there is none."""
    return canonical_from_squeezed(squeeze_isbn(raw))
