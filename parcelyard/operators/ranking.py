"""Rank, median and row index operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from parcelyard.operators.joins import lookup_join
from parcelyard.sources.scratch import checkpoint


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, defined as 1 plus the number of rows in the group with a higher score. Null scores rank last.

    The window runs over a group's distinct scores rather than over its rows.
    """
    score_counts = df.groupBy(*keys, score_col).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc(score_col))
    )
    ranks = score_counts.select(
        *keys,
        score_col,
        (cumulative_count - col("count") + 1).cast("int").alias(rank_col),
    )
    return lookup_join(df, ranks, [*keys, score_col], match_nulls=True)


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact lower median of the non-null values per key, with their count as `observations`.

    The window runs over a group's distinct values and, unlike `percentile_disc`, can spill to disk.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    window = Window.partitionBy(*keys)
    cumulative_counts = value_counts.withColumns(
        {
            "_up_to_here": F.sum("count").over(window.orderBy(value_col)),
            "observations": F.sum("count").over(window),
        }
    )
    upper_half = cumulative_counts.where(col("_up_to_here") * 2 >= col("observations"))
    return upper_half.groupBy(*keys, "observations").agg(
        F.min(value_col).alias(value_col)
    )


def with_row_index(
    df: DataFrame,
    order: Sequence[Column],
    index_col: str,
    max_partitions: int | None = None,
) -> DataFrame:
    """Sort by `order`, which must be a total order, and add a zero-based `index_col`. Partitions keep that order.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the preceding partitions.
    The checkpoint fixes the sampled range bounds, so both passes and any retried task see the same partitioning.
    The partition count is the session's number of shuffle partitions, capped at `max_partitions`.
    """
    exceeds_limit = (
        max_partitions
        and int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > max_partitions
    )
    partitioned = (
        df.repartitionByRange(max_partitions, *order)
        if exceeds_limit
        else df.repartitionByRange(*order)
    )
    numbered = checkpoint(partitioned.sortWithinPartitions(*order)).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    partition_stats = numbered.groupBy("_range").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first_serial")
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_range")) - col("_rows")
    offsets = partition_stats.select(
        "_range", (preceding_rows - col("_first_serial")).alias("_shift")
    )
    # `offsets` has one row per partition; broadcast it to avoid shuffling the sorted rows.
    joined = numbered.join(broadcast(offsets), "_range")
    return joined.select(*df.columns, (col("_serial") + col("_shift")).alias(index_col))
