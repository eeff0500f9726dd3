"""Null-aware helpers for numbers, flags and lists of codes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(*columns: ColumnOrName) -> Column:
    """Sum the columns from left to right, treating null as 0."""
    return reduce(add, map(or_zero, columns))


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp a number to `[lower, upper]`. Unlike Spark's `least` and `greatest`, this preserves nulls."""
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)


def round_half_even(number: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even. A plain cast would truncate."""
    return rint(number).try_cast("long")


def is_in_codes(value: ColumnOrName, codes: Iterable) -> Column:
    """Check whether the value is in `codes`. Never returns null, so a negated filter keeps null values."""
    return coalesce(as_column(value).isin(list(codes)), lit(False))


def bucket_by_upper_bounds(
    number: ColumnOrName, upper_bounds: Sequence[float]
) -> Column:
    """Return the 1-based bucket index given ascending, inclusive upper bounds. Nulls are preserved."""
    number = as_column(number)
    return _bucket_index(number, [number > bound for bound in upper_bounds])


def bucket_by_lower_bounds(
    number: ColumnOrName, lower_bounds: Sequence[float]
) -> Column:
    """Return the 1-based bucket index given ascending, inclusive lower bounds of buckets 2+. Nulls are preserved."""
    number = as_column(number)
    return _bucket_index(number, [number >= bound for bound in lower_bounds])


def _bucket_index(number: Column, conditions: Sequence[Column]) -> Column:
    return reduce(
        add,
        (condition.cast("int") for condition in conditions),
        when(number.isNotNull(), 1),
    )
