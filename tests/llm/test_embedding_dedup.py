import numpy as np
import pytest
from pyspark.sql.functions import lit

from parcelyard.llm.embedding_dedup import find_embedding_duplicates
from parcelyard.llm.subspaces import Grid, Subspaces
from tests.helpers import in_order, rows_of
from tests.llm.corpora import brute_force_components

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(dimensions, count, spread):
    """Generate vectors of varying magnitude around a few centroids, with similarities on both sides of the threshold."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((8, dimensions))[rng.integers(8, size=count)]
    noise = (
        rng.standard_normal((count, dimensions))
        * rng.uniform(0.3, 1.6, (count, 1))
        * spread
    )
    return (centroids + noise) * rng.uniform(0.1, 10, (count, 1))


@pytest.mark.parametrize(
    "dimensions, min_cosine, part_rows",
    [(64, 0.98, 4096), (64, 0.98, 20), (11, 0.9, 30)],
)
def test_links_and_components_match_brute_force(
    spark, dimensions, min_cosine, part_rows
):
    vectors = generate_clustered_vectors(dimensions, 400, (1 - min_cosine) ** 0.5)
    vectors[300:] = vectors[:4].repeat(25, axis=0)
    labels = np.arange(400) % 3 // 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = brute_force_components(
        dict(enumerate(range(400))), lambda left, right: adjacency[left, right]
    )
    assert 16 < len(set(component_ids.values())) < 300

    df = spark.createDataFrame(
        zip(range(400), vectors.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    result = find_embedding_duplicates(
        df, label_col="label", min_cosine=min_cosine, part_rows=part_rows
    )
    assert rows_of(result) == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(400)
    ]


def test_nearby_points_share_their_midpoint_cell_in_finest_grid():
    subspaces = Subspaces(64, 8, 0.98)
    rng = np.random.default_rng(0)
    grid = Grid(subspaces, rows=10**10, cell_rows=1_000)
    points = np.rint(rng.normal(0, subspaces.spread, (2_000, 8)))
    directions = rng.standard_normal((2_000, 8))
    neighbours = points + np.trunc(
        directions
        / np.linalg.norm(directions, axis=1, keepdims=True)
        * subspaces.radius
    )
    shared_cells = set(zip(*grid.cells_near(points))) & set(
        zip(*grid.cells_near(neighbours))
    )
    midpoint_cells = [
        (row, cell)
        for row, cell in shared_cells
        if grid.holds_midpoints(cell, points[[row]], neighbours[[row]]).all()
    ]
    assert len({cell for _, cell in midpoint_cells}) > 1_900
    assert sorted(row for row, _ in midpoint_cells) == list(range(2_000))


def test_counts_all_links_in_large_cluster_near_threshold(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal(64) + 0.125 * rng.standard_normal((2_500, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    assert 0.1 < adjacency.mean() < 0.9

    df = spark.createDataFrame(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    assert rows_of(find_embedding_duplicates(df), "vec_id", "n_links") == list(
        enumerate(adjacency.sum(axis=1) - 1)
    )


def test_invalid_or_incomparable_vectors_are_singletons_and_duplicate_rows_are_linked(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    rows += [(22, [1.0, 0.0, 0.0], 1), (23, [1.0, 0.0], 2)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 1e-302], 1),
        (31, [1e-300, 1e-302], 1),
        (None, [1.0, 0.0], 1),
    ]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"node": lit(1), "vector": lit(1), "id": lit(1)}
    )
    assert rows_of(find_embedding_duplicates(df, label_col="label")) == in_order(
        [*singletons, *((vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 31, None))]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows_of(find_embedding_duplicates(spark.createDataFrame([], EMBEDDING_SCHEMA)))
        == []
    )
