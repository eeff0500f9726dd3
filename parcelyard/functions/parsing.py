"""Parsers for numbers and dates stored as strings. Malformed values parse to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim, when

from parcelyard.functions.text import remove
from parcelyard.functions.values import ColumnOrName, as_column

# Validate the format before casting, because a cast also accepts "1e5", "NaN" and "+3".
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer, ignoring surrounding spaces, e.g. ` -42 `."""
    return _cast_if_matches(trim(text), _INTEGER_PATTERN, "long")


def dot_number(text: ColumnOrName) -> Column:
    """Parse a number with a decimal point, e.g. `$1234.50`."""
    return _cast_if_matches(remove(text, "$", " "), _DECIMAL_PATTERN, "double")


def comma_number(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma and dots as thousands separators, e.g. `$ 1.234,50`."""
    return _cast_if_matches(translate(text, ",.$ ", "."), _DECIMAL_PATTERN, "double")


def fraction(text: ColumnOrName) -> Column:
    """Parse a fraction such as `0.92`. Values above 1, such as `92`, are treated as percentages."""
    number = dot_number(text)
    return number / when(number > 1, 100).otherwise(1)


def day_text(text: ColumnOrName) -> Column:
    """Parse a `day/month/year` date, ignoring an optional trailing `HH:mm:ss` time."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN),
        regexp_replace(text, _DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.cast(data_type))
