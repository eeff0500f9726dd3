"""Helpers for cleaning, splitting and concatenating string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    translate,
    trim,
    when,
)

from parcelyard.functions.values import ColumnOrName, as_column

# Characters allowed in spreadsheet headers but not in table column names.
UNSAFE_NAME_CHARS = "(),."

_WHITESPACE = " \t\n\r\f\v\N{NO-BREAK SPACE}"


def trim_white_space(text: ColumnOrName) -> Column:
    """Trim whitespace, including tabs, line breaks and non-breaking spaces. Spark's `trim` only removes spaces."""
    return btrim(text, lit(_WHITESPACE))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def remove(text: ColumnOrName, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    text = as_column(text)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def piece(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at the 0-based `index`, or null if it is out of range."""
    return get(split(text, rf"\Q{separator}\E"), index)


def bracketed(text: ColumnOrName) -> Column:
    """Extract the trimmed text after the first `(`, up to the next `)` or end of string. Null if missing or blank."""
    return nullif(trim_white_space(regexp_extract(text, r"\(([^)]*)", 1)), lit(""))


def compose_id(separator: str, first: ColumnOrName, *rest: ColumnOrName) -> Column:
    """Concatenate the parts of a composite id. Unlike `concat_ws`, the result is null if any part is null."""
    return concat(first, *(item for part in rest for item in (lit(separator), part)))


def flag_text(flag: ColumnOrName) -> Column:
    """Format a boolean as `TRUE` or `FALSE` for reports, preserving nulls."""
    flag = as_column(flag)
    return when(flag, "TRUE").when(~flag, "FALSE")


def sanitize_name(header: ColumnOrName) -> Column:
    """Replace header characters that are invalid in column names with `_`."""
    return translate(header, UNSAFE_NAME_CHARS, "_" * len(UNSAFE_NAME_CHARS))
