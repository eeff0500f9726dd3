"""Joins between fact tables and lookup tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit

MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a lookup table on identically named columns, tolerating key skew on the fact side.

    Spark broadcasts the lookup table if it is small at runtime. Otherwise, adaptive query execution (AQE) splits skewed
    fact partitions, but only when each side reads directly from its own shuffle. A table that was just grouped by the
    join key is already partitioned by it and skips that shuffle, which silently disables skew join optimization.
    Null-safe equality requires a different partitioning from any grouping, so the optimization always applies.

    Null keys never match unless `match_nulls` is set. `where` is an additional join condition.
    """
    key_aliases = {
        key: f"_table_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    if not match_nulls:
        lookup = lookup.where(reduce(and_, map(isnotnull, key_aliases)))
    conditions = [
        col(fact_key).eqNullSafe(col(lookup_key))
        for fact_key, lookup_key in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_few(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *, skip_if_none: bool = False
) -> DataFrame:
    """Count `keys` and add a broadcast hint if it has at most `max_rows` rows. Assumes narrow, fixed-width rows.

    AQE would also switch to a broadcast join, but only after shuffling the other side. With `skip_if_none`, empty input
    is returned as `limit(0)`, so the optimizer eliminates the join instead of recomputing the input.
    """
    row_count = keys.count()
    if skip_if_none and not row_count:
        return keys.limit(0)
    return broadcast(keys) if row_count <= max_rows else keys


def with_match_flag(
    facts: DataFrame, lookup: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether the join key exists in `lookup`, whose keys must be unique."""
    joined = lookup_join(facts, lookup.select(on, lit(True).alias(flag_col)), on)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())
