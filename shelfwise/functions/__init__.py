"""Column expressions used by the operators; each maps Columns to a Column."""

from shelfwise.functions.isbn import canonical_isbn, isbn10_check_char
from shelfwise.functions.tokens import (
    decimal_number,
    field_at,
    row_text,
    split_fields,
    strict_int,
    strip_chars,
    utc_date,
)
from shelfwise.functions.hashing import split_bucket

__all__ = [
    "canonical_isbn", "isbn10_check_char", "decimal_number", "field_at", "row_text",
    "split_fields", "strict_int", "strip_chars", "utc_date", "split_bucket",
]
