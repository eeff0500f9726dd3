"""Exact near-duplicate detection for embeddings, using a pigeonhole join over low-dimensional subspaces.

Identical vectors are deduplicated first. Each distinct vector is rotated and replicated to nearby grid cells in every
block (see `subspaces`). Each cell range-joins its block's coordinates and verifies the cosine similarity of the pairs
assigned to it. It emits a count and one edge per vector rather than all pairs, so its output stays linear in the size
of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from parcelyard.llm.batches import map_batches
from parcelyard.llm.linking import group_into_tiles, union_components, with_component_id
from parcelyard.llm.subspaces import Grid, Subspaces
from parcelyard.operators.joins import broadcast_if_few, lookup_join
from parcelyard.sources.scratch import materialize

_STRIP_ROWS = 64
_STRIP_COLUMNS = 2048
_COMPONENTS_PER_PARTITION = 1 << 21
_COMPONENTS_PER_BATCH = 1 << 20


def find_embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    min_cosine: float = 0.98,
    block_width: int = 8,
    part_rows: int = 32_768,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and `kept` for each row.

    Two rows match if their double-precision cosine similarity is at least `min_cosine` and, when `label_col` is given,
    their labels are equal. There are no false negatives. Cells with more than `part_rows` vectors, or more than two
    million vector elements, are compared in tiles. Allowing larger cells replicates each vector to fewer of them.

    A row never matches if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never match. Duplicate rows match each other. Non-null ids take precedence, so
    `component_id` is null only if all ids in the component are null. Empty input returns no rows; other columns are
    ignored.
    """
    prepared = _prepare_vectors(vectors, id_col, vector_col, label_col)
    vector_counts = (
        prepared.dropna(subset="vector")
        .groupBy("label", "vector")
        .agg(count("*").alias("copies"))
    )
    distinct_vectors = materialize(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )
    edges = materialize(
        _find_edges(
            distinct_vectors, _PigeonholeJoin(min_cosine, block_width, part_rows)
        )
    )

    row_nodes = lookup_join(prepared, distinct_vectors, ["label", "vector"]).select(
        "id", "node", "copies"
    )
    with_counts = lookup_join(
        row_nodes, edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    degrees = materialize(with_counts.select("id", "node", n_links.alias("n_links")))
    invalid_rows = degrees.where(isnull("node")).withColumns(
        {"component_id": col("id"), "kept": lit(True)}
    )
    result = with_component_id(
        degrees.dropna(subset="node"), edges.select("node", "root")
    ).unionByName(invalid_rows)
    return result.select(col("id").alias("vec_id"), "n_links", "component_id", "kept")


def _prepare_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Select `id`, `label` and `vector`, setting `vector` to null for rows with a null label or an invalid vector."""
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = label.isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    vector = when(is_valid, col(vector_col))
    return vectors.select(
        col(id_col).alias("id"), label.alias("label"), vector.alias("vector")
    )


def _find_edges(distinct_vectors: DataFrame, join: _PigeonholeJoin) -> DataFrame:
    """For each tile and matched `node`, return its number of matching rows (`links`) and local component `root`."""
    with_dimensions = distinct_vectors.withColumn("dimensions", size("vector"))
    pools = with_dimensions.groupBy("label", "dimensions").agg(
        F.min("node").alias("pool"), count("*").alias("pool_rows")
    )
    pools = broadcast_if_few(materialize(pools.where(col("pool_rows") > 1)))
    with_pool = lookup_join(
        with_dimensions, pools, ["label", "dimensions"], "inner"
    ).drop("label")
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in with_pool.dtypes)
    postings = map_batches(
        with_pool, join.postings, f"{input_schema}, block int, cell bigint"
    )
    part_rows = least(
        lit(join.part_rows), ceil(_COMPONENTS_PER_PARTITION / col("dimensions"))
    )
    tiles = group_into_tiles(
        postings, ["pool", "dimensions", "block", "cell"], part_rows
    )
    return tiles.applyInArrow(
        lambda tile: join.verify(tile), "node bigint, root bigint, links bigint"
    )


class _CandidatePairs(NamedTuple):
    """Candidate pairs as a boolean mask over `left` and `right` rows, so one matrix product can verify them all."""

    left: np.ndarray
    right: np.ndarray
    marked: np.ndarray

    def where(self, condition: np.ndarray) -> _CandidatePairs:
        """Filter the pairs by a boolean matrix, dropping rows and columns with no remaining pairs."""
        mask = self.marked & condition
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        return _CandidatePairs(
            self.left[rows], self.right[columns], mask[rows].compress(columns, axis=1)
        )


@dataclass
class _PigeonholeJoin:
    """Executor-side join logic for a pool: the distinct vectors that share a label and dimension."""

    min_cosine: float
    block_width: int
    part_rows: int
    _spaces: dict[int, Subspaces] = field(default_factory=dict)

    def postings(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Emit each vector once per block and nearby grid cell."""
        shapes = np.column_stack([batch["dimensions"], batch["pool_rows"]])
        for shape in np.unique(shapes, axis=0).tolist():
            group, (space, grid) = batch.filter(
                (shapes == shape).all(axis=1)
            ), self._layout(*shape)
            for block, points in enumerate(
                space.coordinates(_to_scaled_matrix(group["vector"]))
            ):
                rows, cells = grid.cells_near(points)
                for chunk in _batch_slices(len(rows), shape[0]):
                    yield *group.take(rows[chunk]).columns, np.full_like(
                        rows[chunk], block
                    ), cells[chunk]

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates by exact cosine similarity, and return match counts and component roots."""
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        roots = np.arange(len(nodes))
        match_counts = np.zeros(len(nodes), np.int64)
        for pairs in self._candidates(tile, vectors):
            norm_products = np.sqrt(
                squared_norms[pairs.left, None] * squared_norms[pairs.right]
            )
            left, right, is_match = pairs.where(
                vectors[pairs.left] @ vectors[pairs.right].T / norm_products
                >= self.min_cosine
            )
            match_counts[left] += np.einsum("ij,j->i", is_match, copies[right])
            match_counts[right] += np.einsum("ij,i->j", is_match, copies[left])
            rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
            union_components(roots, left[rows], right[columns])
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": match_counts}
        ).filter(match_counts > 0)

    def _layout(self, dimensions: int, pool_rows: int) -> tuple[Subspaces, Grid]:
        if dimensions not in self._spaces:
            self._spaces[dimensions] = Subspaces(
                dimensions, self.block_width, self.min_cosine
            )
        part_rows = min(self.part_rows, _COMPONENTS_PER_PARTITION // dimensions)
        return self._spaces[dimensions], Grid(
            self._spaces[dimensions], pool_rows, part_rows * 3 // 4
        )

    def _candidates(
        self, tile: pa.Table, vectors: np.ndarray
    ) -> Iterator[_CandidatePairs]:
        """Yield this tile's pairs: within the radius in its block but no earlier one, with a midpoint in its cell."""
        key = tile.slice(0, 1).to_pylist()[0]
        space, grid = self._layout(key["dimensions"], key["pool_rows"])
        blocks = space.coordinates(vectors)
        points = blocks[key["block"]]
        partition_ids = tile["part"].to_numpy()
        for pairs in _range_join(points, space.radius):
            if key["low"] != key["high"]:
                pairs = pairs.where(
                    partition_ids[pairs.left, None] != partition_ids[pairs.right]
                )
            pairs = pairs.where(
                grid.holds_midpoints(
                    key["cell"], points[pairs.left], points[pairs.right]
                )
            )
            for prev_block in blocks[: key["block"]]:
                if pairs.marked.size:
                    pairs = pairs.where(
                        ~_within_radius(
                            prev_block[pairs.left],
                            prev_block[pairs.right],
                            space.radius,
                        )
                    )
            if pairs.marked.size:
                yield pairs


def _range_join(points: np.ndarray, radius: int) -> Iterator[_CandidatePairs]:
    """Yield each pair of points within `radius` once, by sweeping strips of points along the last axis."""
    order = np.argsort(points[:, -1], kind="stable")
    points, positions = points[order], np.arange(len(points))
    sweep_coords = points[:, -1].copy()
    for start in range(0, len(points), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        end = sweep_coords.searchsorted(sweep_coords[strip][-1] + radius, "right")
        for window_start in range(start, end, _STRIP_COLUMNS):
            window = slice(window_start, min(window_start + _STRIP_COLUMNS, end))
            candidates = _CandidatePairs(
                order[strip], order[window], positions[strip, None] < positions[window]
            )
            if (
                pairs := candidates.where(
                    _within_radius(points[strip], points[window], radius)
                )
            ).marked.size:
                yield pairs


def _within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of the left/right point pairs within `radius`. Integer-valued coordinates keep this exact."""
    products = left @ right.T
    products -= np.einsum("ij,ij->i", right, right) / 2
    return products >= (np.einsum("ij,ij->i", left, left)[:, None] - radius**2) / 2


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _batch_slices(num_rows: int, dimensions: int) -> Iterator[slice]:
    batch_size = max(_COMPONENTS_PER_BATCH // dimensions, 1)
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )
