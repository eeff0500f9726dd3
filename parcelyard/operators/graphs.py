"""Connected components and shortest paths, implemented as iterative joins.

Each iteration is materialized in the shared scratch directory to truncate lineage, so query plans stay small and
losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from parcelyard.operators.joins import lookup_join
from parcelyard.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Long chains halve in each iteration, the edge count never
    grows, and the neighbours of a high-degree node are only ever aggregated.
    """
    node_cols = edges.columns
    pointers = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    pointers = materialize(pointers.where(col("node") != col("root")).distinct())
    while not _is_star_forest(pointers):
        pointers = materialize(_small_star(_large_star(pointers)))
    return pointers


def _min_root_per_node(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to the smallest node that its target points to."""
    joined = lookup_join(
        pointers, _min_root_per_node(pointers).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(pointers: DataFrame) -> DataFrame:
    """Keep each node's smallest target and point its other targets to that one."""
    joined = lookup_join(pointers, _min_root_per_node(pointers), "node")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Check for convergence: every node points to exactly one root, and no root has an outgoing pointer."""
    endpoints = pointers.select("node", lit(True).alias("points")).union(
        pointers.select("root", lit(False))
    )
    role_count = count_if("points") + bool_or(~col("points")).cast("int")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .where(col("roles") > 1)
        .isEmpty()
    )


def shortest_paths(edges: DataFrame, cost_col: str) -> DataFrame:
    """Compute the minimum total cost from each `origin` to every other reachable `destination`.

    Ties are broken by the lowest hop count, `links`. Costs must be non-negative. Each iteration self-joins the known
    paths, doubling the maximum path length. The result has one row per connected pair, so use this for location
    networks, not for graphs that grow with the fact tables.
    """
    paths = materialize(
        _select_min_cost_paths(
            edges.select("origin", "destination", cost_col, lit(1).alias("links")),
            cost_col,
        )
    )
    max_hops = 1
    # Once no shortest path reaches the hop limit, raising the limit cannot improve any path.
    while not paths.where(col("links") == max_hops).isEmpty():
        joined = paths.alias("a").join(
            paths.alias("b"), col("a.destination") == col("b.origin")
        )
        sums = [
            (col(f"a.{name}") + col(f"b.{name}")).alias(name)
            for name in (cost_col, "links")
        ]
        paths = materialize(
            _select_min_cost_paths(
                paths.unionByName(joined.select("a.origin", "b.destination", *sums)),
                cost_col,
            )
        )
        max_hops *= 2
    return paths


def _select_min_cost_paths(paths: DataFrame, cost_col: str) -> DataFrame:
    by_pair = paths.where(col("origin") != col("destination")).groupBy(
        "origin", "destination"
    )
    return by_pair.agg(F.min(struct(cost_col, "links")).alias("best")).select(
        "origin", "destination", "best.*"
    )
