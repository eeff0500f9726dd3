"""Shared near-duplicate helpers: bounded comparison tiles, connected components and duplicate filtering."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from parcelyard.llm.sieve import split_by_bloom_filter
from parcelyard.operators.graphs import connected_components
from parcelyard.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_few, lookup_join
from parcelyard.sources.scratch import materialize

# Up to this many partitions per key, comparing all tiles is cheaper than working out which ones can be pruned.
_MAX_SINGLE_PASS_PARTITIONS = 16


def group_into_tiles(
    df: DataFrame, keys: Sequence[str], part_rows: int | Column
) -> GroupedData:
    """Group rows by `keys` into tiles of at most about `2 * part_rows` rows that cover every pair within a key.

    Skewed keys are salted into partitions by `node`, and each pair of partitions `low <= high` forms a tile. Each pair
    of rows is compared exactly once, provided rows with the same `part` are compared only where `low` equals `high`.
    """
    return _replicate_to_tiles(
        _salt_rows(df, keys, _find_skewed_keys(df, keys, part_rows)),
        keys,
        _partition_ids(col("parts")),
    )


def connect_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    part_rows: int,
    find_edges: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Return edges with the same components as `find_edges` over `group_into_tiles`, pruning pairs for hot keys.

    A heavily skewed key is first compared only within each partition, which connects most of a near-duplicate cluster
    at linear cost. A second pass then skips the pairs within the key's largest component.
    """
    skewed_keys = _find_skewed_keys(df, keys, part_rows)
    needs_two_passes = col("parts") > _MAX_SINGLE_PASS_PARTITIONS
    salted = _salt_rows(df, keys, skewed_keys)
    edges = find_edges(
        _replicate_to_tiles(
            salted,
            keys,
            when(needs_two_passes, array("part")).otherwise(
                _partition_ids(col("parts"))
            ),
        )
    )
    if skewed_keys.where(needs_two_passes).isEmpty():
        return edges
    roots = connected_components(edges)
    with_roots = materialize(
        lookup_join(salted.where(needs_two_passes), roots, "node").withColumn(
            "root", coalesce("root", "node")
        )
    )
    return roots.union(find_edges(_group_non_core_pairs(with_roots, keys, part_rows)))


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find array `roots` in place, mapping each node to its component's minimum node."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` and `kept` to rows with an `id` and a `node`, given the edges between nodes.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that is the row's own id.
    """
    roots = connected_components(edges)
    with_roots = df.withColumn("root", col("node"))
    # Spark eliminates a join with an empty side only after shuffling the other side, and leaves its hot key unsplit.
    if not roots.isEmpty():
        with_roots = lookup_join(df, roots, "node").withColumn(
            "root", coalesce("root", "node")
        )
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return (
        lookup_join(with_roots, component_ids, "root")
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
        .drop("root")
    )


def filter_kept_documents(
    docs: DataFrame,
    dedup_results: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `dedup_results`, which has a `doc_id` for each input row.

    A duplicate id, including null, is retained if any of its rows is kept, with one row per distinct text. Only dropped
    or duplicate ids are joined. Up to `max_broadcast_rows` of them are broadcast; beyond that, a Bloom filter keeps the
    other texts out of the shuffle.
    """
    id_stats = dedup_results.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.where(~col("kept") | (col("rows") > 1)))
    can_broadcast = affected_ids.count() <= max_broadcast_rows
    candidates, unaffected = (
        (docs, docs.limit(0))
        if can_broadcast
        else split_by_bloom_filter(
            docs, affected_ids.select(col("doc_id").alias(id_col))
        )
    )

    def join_candidates(ids: DataFrame, how: str) -> DataFrame:
        return candidates.join(
            broadcast(ids) if can_broadcast else ids,
            docs[id_col].eqNullSafe(ids["doc_id"]),
            how,
        )

    unique_docs = join_candidates(affected_ids, "left_anti").union(unaffected)
    duplicate_ids = affected_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_candidates(duplicate_ids, "left_semi").dropDuplicates([id_col, text_col])
    )


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], part_rows: int | Column
) -> DataFrame:
    """Return the keys that need more than one partition, with the partition count in `parts`."""
    partition_counts = df.groupBy(*keys).agg(
        _partition_count(count("*"), part_rows).alias("parts")
    )
    return materialize(partition_counts.where(col("parts") > 1))


def _salt_rows(df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame) -> DataFrame:
    """Add the key's partition count (`parts`) and the row's salt (`part`). Nodes are hashed differently per key."""
    with_counts = lookup_join(df, broadcast_if_few(skewed_keys), keys).withColumn(
        "parts", coalesce("parts", lit(1))
    )
    return with_counts.withColumn("part", pmod(F.hash("node", *keys), "parts"))


def _replicate_to_tiles(
    salted: DataFrame, keys: Sequence[str], paired_partitions: Column
) -> GroupedData:
    """Replicate each row to the tiles formed by its `part` and each of `paired_partitions`."""
    replicated = salted.withColumn("partner", explode(paired_partitions))
    tiles = replicated.withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )
    return tiles.drop("partner", "parts").groupBy(*keys, "low", "high")


def _group_non_core_pairs(
    with_roots: DataFrame, keys: Sequence[str], part_rows: int
) -> GroupedData:
    """Build tiles covering each key's pairs, except those within its core (the rows with its most common `root`)."""
    component_sizes = with_roots.groupBy(*keys, "root").count()
    layouts = component_sizes.groupBy(*keys).agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        _partition_count(F.max("count"), part_rows).alias("core_parts"),
        _partition_count(F.sum("count") - F.max("count"), part_rows).alias(
            "outer_parts"
        ),
    )
    in_core = col("root") == col("core")
    core_parts = col("core_parts")
    outer_parts = col("outer_parts")
    with_layout = lookup_join(
        with_roots,
        broadcast_if_few(materialize(layouts.where(outer_parts > 0))),
        keys,
        "inner",
    )
    partition_id = when(
        in_core, outer_parts + pmod(F.hash("node"), core_parts)
    ).otherwise(pmod(F.hash("node"), outer_parts))
    return _replicate_to_tiles(
        with_layout.withColumn("part", partition_id),
        keys,
        _partition_ids(when(in_core, outer_parts).otherwise(outer_parts + core_parts)),
    )


def _partition_count(num_rows: Column, part_rows: int | Column) -> Column:
    return ceil(num_rows / part_rows).cast("int")


def _partition_ids(num_partitions: Column) -> Column:
    return sequence(lit(0), num_partitions - 1)
