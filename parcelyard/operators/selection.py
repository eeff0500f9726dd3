"""Deduplication and per-group row selection. Null keys form a group like any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from parcelyard.functions.values import ColumnOrName
from parcelyard.operators.joins import lookup_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. `order` must break all ties between distinct rows.

    Spark applies a `row_number() = 1` filter within every task before the shuffle, so a hot key sends one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ordered by `prefer`, then by the other columns left to right (ascending, nulls last).

    The result depends only on column values, so it is deterministic regardless of task retries or input order.
    """
    tie_breakers = [asc_nulls_last(name) for name in df.columns if name not in keys]
    return first_per_key(df, keys, [*prefer, *tie_breakers])


def top_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Return all rows with their group's highest score. A group with only null scores is returned in full.

    The maximum is aggregated and joined back, because a window would shuffle an entire group into a single task.
    """
    max_scores = df.groupBy(*keys).agg(F.max(score).alias("_best"))
    return lookup_join(
        df,
        max_scores,
        keys,
        "left_semi",
        where=score.eqNullSafe(col("_best")),
        match_nulls=True,
    )


def select_preferred_or_first(
    df: DataFrame, keys: Sequence[str], is_preferred: Column
) -> DataFrame:
    """Return each group's preferred rows, falling back to its first row in ascending order if it has none."""
    is_preferred = coalesce(is_preferred, lit(False))
    fallback = deduplicate_by_key(df, keys, prefer=[is_preferred.desc()]).where(
        ~is_preferred
    )
    return df.where(is_preferred).unionByName(fallback)
