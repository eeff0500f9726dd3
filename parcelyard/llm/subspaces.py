"""Spatial partitioning for the pigeonhole join: blocks of rotated coordinates, and a grid over each block.

Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c. When the coordinates are
split into blocks, at least one block therefore contributes at most (2 - 2c) / blocks. Coordinates are quantized to
integers so that every task makes the same decision for a pair; the radius includes a margin for rounding error.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from parcelyard.llm.batches import group_member_indices

_QUANTIZATION_SCALE = 30_000
# Products of integers up to this value sum exactly in double precision, regardless of summation order.
_EXACT_SCALE = 2**26
_ROTATION_SEED = 1
# Probability that two standard normal samples fall in the same short interval, per unit of interval length.
_COLLISION_DENSITY = 1 / (2 * math.sqrt(math.pi))


class Subspaces:
    """The block layout for vectors with `dimensions` components, and the per-block radius for candidate pairs."""

    def __init__(self, dimensions: int, block_width: int, min_cosine: float):
        self.width = min(block_width, dimensions)
        self.blocks = math.ceil(dimensions / self.width)
        self.radius = math.ceil(
            _QUANTIZATION_SCALE * math.sqrt((2 - 2 * min_cosine) / self.blocks)
            + 2 * math.sqrt(self.width)
        )
        self.spread = _QUANTIZATION_SCALE / math.sqrt(self.blocks * self.width)

        # A fixed random rotation spreads the data's variance evenly over the blocks.
        gaussian = np.random.default_rng(_ROTATION_SEED).standard_normal(
            (self.blocks * self.width, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        self._rotation = np.rint((q * np.sign(np.diag(r))).T * _EXACT_SCALE)

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize the vectors. The result is indexed by block, vector and axis."""
        normalized = np.rint(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * _EXACT_SCALE
        )
        rotated = np.rint(
            normalized @ self._rotation * (_QUANTIZATION_SCALE / _EXACT_SCALE**2)
        )
        return np.ascontiguousarray(
            rotated.reshape(len(vectors), self.blocks, self.width).swapaxes(0, 1)
        )


class Grid:
    """A grid over one block, sized so that each cell holds about `cell_rows` of `rows` evenly distributed vectors.

    A pair is assigned to the cell containing its midpoint. Each point is replicated to all cells within half the
    radius, so that cell receives both points. Splitting stops once replication would add more comparisons than it saves.
    """

    def __init__(self, space: Subspaces, rows: int, cell_rows: int):
        self._reach = space.radius / 2 + 1
        margin = _COLLISION_DENSITY * space.radius / space.spread
        num_bins = [1] * space.width
        while (
            rows * math.prod(min(1, 1 / count + margin) for count in num_bins)
            > cell_rows
        ):
            axis = num_bins.index(min(num_bins))
            if (num_bins[axis] + 1) * margin > 1 or 2 * (1 / 2 + margin) ** 2 > 1:
                break
            num_bins[axis] += 1
        quantile = NormalDist(0, space.spread).inv_cdf
        self._cuts = [
            np.array([round(quantile(cut / count)) for cut in range(1, count)], float)
            for count in num_bins
        ]

    def holds_midpoints(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) pairs whose midpoint lies in `cell`."""
        inside = np.ones((len(left), len(right)), bool)
        for axis, cuts in reversed(list(enumerate(self._cuts))):
            cell, bin_index = divmod(cell, len(cuts) + 1)
            if bin_index > 0:
                inside &= (
                    right[:, axis] >= 2 * cuts[bin_index - 1] - left[:, axis, None]
                )
            if bin_index < len(cuts):
                inside &= right[:, axis] < 2 * cuts[bin_index] - left[:, axis, None]
        return inside

    def cells_near(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell ids, covering each cell within half the radius of a point."""
        point_indices = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        remaining_sq = np.full(len(points), self._reach**2)
        for axis, cuts in enumerate(self._cuts):
            coords = points[point_indices, axis].astype(float)
            radius = np.sqrt(np.maximum(remaining_sq, 0))
            first_bin = cuts.searchsorted(coords - radius, "right")
            parent, offset = group_member_indices(
                cuts.searchsorted(coords + radius, "right") - first_bin + 1
            )
            bins = first_bin[parent] + offset
            coords = coords[parent]
            edges = np.concatenate(([-np.inf], cuts, [np.inf]))
            remaining_sq = (
                remaining_sq[parent]
                - (coords - np.clip(coords, edges[bins], edges[bins + 1])) ** 2
            )
            point_indices = point_indices[parent]
            cells = cells[parent] * (len(cuts) + 1) + bins
        return point_indices, cells
