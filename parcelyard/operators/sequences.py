"""Next-value lookups over each key's time-ordered events, with handling for heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    floor,
    lag,
    last,
    lit,
    min_by,
    size,
    struct,
    when,
)

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 1_000
SLICE_SECONDS = 600

_SAMPLED_ROWS_PER_HOT_KEY = 50


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the keys with approximately `min_rows` rows or more, estimated from a sample.

    The estimate only affects how rows are distributed across tasks, never query results. Any key outside the
    `MAX_HOT_KEYS` largest is omitted, but accounts for less than 0.1% of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = counts.where(col("count") >= min_rows * fraction).orderBy(desc("count"))
    return [row[key] for row in hot_keys.take(MAX_HOT_KEYS)]


def with_next_value(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, hot: Sequence = ()
) -> DataFrame:
    """Add a `next` column holding the first non-null `value` among the subsequent rows with the same key.

    Equivalent to `lead` if the value is never null, and to a forward as-of join otherwise. `order` is a timestamp
    followed by tie-breakers, the last of which is a sequence number. Key and order columns must be non-null; rows that
    match on both are treated as duplicates and kept once.

    Rows of the `hot` keys are partitioned into time slices to distribute them across tasks.
    """
    rows = rows.withColumn("_value", value)
    if not hot:
        return _next_value_by_key(rows, key, order).drop("_value")
    is_hot = col(key).isin(list(hot))
    non_skewed = _next_value_by_key(rows.where(~is_hot), key, order)
    return non_skewed.unionByName(
        _next_value_by_slice(rows.where(is_hot), key, order)
    ).drop("_value")


def _next_value_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    desc_window = _descending_window([key], order)
    sort_key = struct(*order)
    with_next = rows.withColumns(
        {
            "next": _last_non_null("_value", desc_window),
            "_copy": lag(sort_key).over(desc_window).eqNullSafe(sort_key),
        }
    )
    return with_next.where(~col("_copy")).drop("_copy")


def _next_value_by_slice(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Find the next value within each row's time slice, falling back to the first non-null value in later slices."""
    sliced = rows.distinct().withColumn("_slice", _slice(rows, order))
    first_value = min_by("_value", when(col("_value").isNotNull(), struct(*order)))
    first_values = sliced.groupBy(key, "_slice").agg(first_value.alias("_head"))
    fallbacks = first_values.select(
        key,
        "_slice",
        _last_non_null("_head", _descending_window([key], ["_slice"])).alias("_beyond"),
    )
    next_in_slice = sliced.withColumn(
        "next", _last_non_null("_value", _descending_window([key, "_slice"], order))
    )
    with_next = next_in_slice.join(fallbacks, [key, "_slice"]).withColumn(
        "next", coalesce("next", "_beyond")
    )
    return with_next.drop("_slice", "_beyond")


def _slice(rows: DataFrame, order: Sequence[str]) -> Column:
    """Build a sortable time slice key. Hot timestamps, e.g. from a stuck clock, are subdivided by sequence number."""
    since_epoch = col(order[0]) - lit("1970-01-01").cast("timestamp_ntz")
    micros = (since_epoch.cast("decimal(19, 6)") * 1_000_000).cast("long")
    hot_timestamps = find_hot_keys(
        rows.select(micros.alias("instant")), "instant", HOT_KEY_ROWS
    )
    time_slice = call_function("div", micros, lit(SLICE_SECONDS * 1_000_000))
    if not hot_timestamps:
        return time_slice
    preceding_hot_count = size(F.filter(lit(hot_timestamps), lambda ts: ts < micros))
    sub_slice = when(
        micros.isin(hot_timestamps),
        struct(*order[1:-1], floor(col(order[-1]) / HOT_KEY_ROWS)),
    )
    return struct(time_slice, preceding_hot_count, sub_slice)


def _descending_window(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*map(desc, order))


def _last_non_null(value: str, backwards: WindowSpec) -> Column:
    # Descending order gives an expanding frame, which Spark evaluates in one pass; a shrinking frame is quadratic.
    return last(value, ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, -1)
    )
