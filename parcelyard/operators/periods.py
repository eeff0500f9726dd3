"""Operators for building validity periods from observations and for point-in-time lookups.

Both period bounds are inclusive. A null end date means that the period is open-ended.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from parcelyard.functions.dates import END_OF_TIME
from parcelyard.functions.values import ColumnOrName, as_column
from parcelyard.operators.joins import lookup_join


def period_contains(
    day: ColumnOrName, start: ColumnOrName = "desde", end: ColumnOrName = "hasta"
) -> Column:
    """Check whether `day` falls within the period. A null `day` or `start` never matches."""
    day = as_column(day)
    return day.between(as_column(start), coalesce(end, lit(END_OF_TIME)))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from `start` to `end`, or no rows if either is null or `start` is after `end`."""
    return explode(when(as_column(start) <= as_column(end), sequence(start, end)))


def count_active_by_day(
    df: DataFrame,
    key: str,
    periods: Mapping[str, tuple[Column, Column]],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count active rows per key and `day` from `start_date` to `end_date`, including zero counts.

    `periods` maps each output column to the `(start, end)` during which a row is active. To avoid exploding rows by day,
    each row emits +1 on its first day and -1 on the day after its last. A running sum over each key's small set of
    dates then gives the active count.
    """

    def build_delta(
        day: Column, name: str | None = None, delta: Column | None = None
    ) -> Column:
        delta_cols = (
            (delta if period_name == name else lit(0)).alias(period_name)
            for period_name in periods
        )
        return struct(greatest(day, lit(start_date)).alias("day"), *delta_cols)

    # Seed with a zero delta so that every key's series begins on `start_date`.
    deltas = [build_delta(lit(start_date))]
    for name, (start, end) in periods.items():
        increment = when(period_contains(start, start, end), 1).otherwise(0)
        deltas += [
            build_delta(start, name, increment),
            build_delta(date_add(least(end, lit(end_date)), 1), name, -increment),
        ]
    by_day = df.select(key, inline(array(*deltas))).groupBy(key, "day")
    daily_deltas = by_day.agg(*(F.sum(name).alias(name) for name in periods))

    window = Window.partitionBy(key).orderBy("day")
    valid_to = least(date_sub(lead("day").over(window), 1), lit(end_date))
    counts = daily_deltas.withColumns(
        {**{name: F.sum(name).over(window) for name in periods}, "_until": valid_to}
    )
    return counts.select(
        key, explode_date_range("day", "_until").alias("day"), *periods
    )


def split_overlapping_periods(periods: DataFrame, key: str) -> DataFrame:
    """Split each key's overlapping periods (`desde`, `hasta`) at every period boundary.

    Each row is repeated for every segment (`valid_from`, `valid_to`) that it covers. A key's segments do not overlap.
    """
    boundaries = periods.select(
        key, explode(array("desde", date_add("hasta", 1))).alias("valid_from")
    ).dropna()
    next_boundary = lead("valid_from").over(
        Window.partitionBy(key).orderBy("valid_from")
    )
    segments = (
        boundaries.repartition(key)
        .distinct()
        .withColumn("valid_to", date_sub(next_boundary, 1))
    )
    return lookup_join(
        segments, periods, key, "inner", where=period_contains("valid_from")
    )


def merge_overlapping_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint periods (`desde`, `hasta`) covering the same days per key, so a join matches at most one."""
    valid = periods.where(period_contains("desde")).withColumn(
        "hasta", coalesce("hasta", lit(END_OF_TIME))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("desde", "hasta")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = greatest("desde", date_add(F.max("hasta").over(preceding_window), 1))
    return valid.select(*keys, start.alias("desde"), "hasta").where(
        period_contains("desde")
    )


def build_validity_periods(
    daily: DataFrame, date_col: str, value_col: str
) -> DataFrame:
    """Collapse daily values into contiguous periods (`valid_from`, `valid_to`), starting a new one at each change.

    The window is not partitioned, which is safe because the input has at most one row per calendar day.
    """
    window = Window.orderBy(date_col)
    changes = daily.withColumn(
        "_changed", ~lag(value_col).over(window).eqNullSafe(col(value_col))
    ).where("_changed")
    valid_to = coalesce(date_sub(lead(date_col).over(window), 1), lit(END_OF_TIME))
    return changes.select(
        col(date_col).alias("valid_from"), valid_to.alias("valid_to"), value_col
    )


def join_period(facts: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Left join each fact to the period (`valid_from`, `valid_to`) that contains its `date_col`.

    Periods are exploded by year, which turns the range join into a hash join on the year. Periods must not overlap, so
    there are never more of them than calendar days and they are safe to broadcast.
    """
    by_year = periods.withColumn(
        "_year", explode(sequence(year("valid_from"), year("valid_to")))
    )
    with_year = facts.withColumn("_year", year(date_col))
    return lookup_join(
        with_year,
        broadcast(by_year),
        "_year",
        where=period_contains(date_col, "valid_from", "valid_to"),
    ).drop("_year")
