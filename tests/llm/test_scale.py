"""Tests for the scalability properties required to process a large, skewed corpus."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    repeat,
    size,
    struct,
    when,
    xxhash64,
)

from parcelyard.llm.batches import BATCH_BYTES, with_batch_columns
from parcelyard.llm.exact_dedup import exact_duplicates
from parcelyard.llm.linking import connect_in_tiles, group_into_tiles
from parcelyard.llm.packing import pack
from parcelyard.llm.secret_scan import scan_secrets
from parcelyard.llm.simhash_dedup import simhash_duplicates
from parcelyard.operators.graphs import connected_components
from tests.helpers import create_df, rows_of, settings
from tests.test_query_plans import (
    SKEW_JOIN_CONF,
    NO_BROADCAST,
    get_executed_plan,
    uses_skew_join,
)


def test_tiles_are_bounded_and_cover_each_hot_key_pair_once(spark):
    members_df = spark.range(300).select(
        col("id").alias("node"), (col("id") < 290).alias("key")
    )
    pair_counts = Counter()
    for tile in (
        group_into_tiles(members_df, ["key"], 50)
        .agg(collect_list(struct("node", "part")).alias("rows"))
        .collect()
    ):
        assert len(tile.rows) < 130
        pairs = combinations(sorted(tile.rows), 2)
        pair_counts.update(
            (left.node, right.node)
            for left, right in pairs
            if left.part != right.part or tile.low == tile.high
        )
    assert pair_counts == Counter(
        [*combinations(range(290), 2), *combinations(range(290, 300), 2)]
    )


def test_large_component_has_linear_cost_and_rare_edges_are_found(spark):
    cluster_size = 3_000
    rare_edges = {(17, 3_000), (3_000, 3_001), (3_002, 3_003)}
    tile_sizes = []
    members_df = spark.range(cluster_size + 5).select(
        col("id").alias("node"), explode(lit([1, 2])).alias("key")
    )

    def find_edges(tiles):
        node_lists = [
            sorted(tile.nodes)
            for tile in tiles.agg(collect_list("node").alias("nodes")).collect()
        ]
        tile_sizes.extend(map(len, node_lists))
        edges = {
            pair
            for nodes in node_lists
            for pair in rare_edges
            if set(pair) <= set(nodes)
        }
        edges |= {
            (nodes[0], node)
            for nodes in node_lists
            for node in nodes
            if node < cluster_size
        }
        return create_df(spark, "node bigint, root bigint", sorted(edges))

    components_df = connected_components(
        connect_in_tiles(members_df, ["key"], 50, find_edges)
    )
    assert rows_of(components_df, "node", "root") == [
        *((node, 0) for node in range(1, cluster_size + 2)),
        (3_003, 3_002),
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 3 * members_df.count()


@pytest.mark.parametrize("operator", [exact_duplicates, simhash_duplicates])
def test_dedup_uses_skew_join_for_hot_key(spark, operator):
    text_col = when(col("id") % 3 > 0, col("id").cast("string"))
    docs_df = spark.range(0, 90_000, numPartitions=8).select(
        xxhash64("id").alias("doc_id"), text_col.alias("text")
    )
    with settings(spark, {**SKEW_JOIN_CONF, "spark.sql.shuffle.partitions": "128"}):
        assert uses_skew_join(operator(docs_df))


def test_packing_avoids_single_partition_and_cross_joins(spark):
    with settings(spark, NO_BROADCAST):
        packed_df = pack(
            spark.range(1_000).selectExpr("id AS doc_id", "0 AS piece", "7 AS length"),
            64,
        )
        assert not re.search(
            "SinglePartition|NestedLoop|Cartesian", get_executed_plan(packed_df)
        )


def test_batches_are_bounded_in_bytes(spark):
    docs_df = spark.range(0, 200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes_df = with_batch_columns(
        docs_df, col("text"), lambda texts: [[texts.nbytes] * len(texts)], "size bigint"
    )
    assert sizes_df.agg(F.max("size")).first()[0] < BATCH_BYTES + 200_000


def test_filter_on_udf_result_evaluates_udf_once_and_prunes_columns(spark, sample):
    scanned_df = scan_secrets(spark.read.parquet(f"{sample}/documents.parquet"))
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            scanned_df.where(size("secrets") > 0).select("doc_id", "secrets")
        )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "struct<doc_id:bigint,text:string>" in plan
    )
