"""Tests for projection-based nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table
from textkin.llm.kd_tree import KdTree, iter_nearest_batches
from textkin.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)


def create_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


@pytest.mark.parametrize(
    "chance, degrees, value", [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 16, 31.9999)]
)
def test_chi_square_quantiles_match_reference_values(chance, degrees, value):
    assert chi_square_quantile(chance, degrees) == pytest.approx(value, abs=1e-4)


def test_kd_tree_yields_all_points_in_distance_order_with_valid_bounds():
    points = np.random.default_rng(1).normal(size=(1000, 3))
    tree = KdTree(points, 5)
    assert all(
        (tree.leaf_of(points[rows]) == leaf).all()
        for leaf, rows in enumerate(tree.members)
    )
    squared_distances = ((points - 0.3) ** 2).sum(axis=1)
    visited = []
    for rows, lower_bound in iter_nearest_batches(tree, points, np.full(3, 0.3)):
        visited.extend(rows)
        assert (np.delete(squared_distances, visited) >= lower_bound - 1e-12).all()
    assert visited == np.argsort(squared_distances).tolist()


def test_recall_meets_target_across_cells_partitions_and_blocks(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(size=(12, 48)).repeat(60, axis=0) + rng.normal(
        0, 0.1, (720, 48)
    )
    embeddings = np.vstack([clustered, rng.normal(size=(720, 48))]) * rng.uniform(
        0.1, 9, (1440, 1)
    )
    vectors_df = create_embeddings_df(spark, enumerate(embeddings.tolist()))
    settings = SearchSettings(sample_rows=100, cell_rows=40, query_rows=30)
    actual = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, settings
    ).collect()

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    expected = {
        (q, v)
        for q in range(0, len(unit_vectors), 20)
        for v in np.argsort(-cosines[q])[:5]
    }
    pairs = {(row.query_id, row.vec_id) for row in actual}
    assert len(actual) == len(pairs) == len(expected) and len(
        pairs & expected
    ) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id]) for row in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row.query_id, -row.score))


def test_handles_ties_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = create_embeddings_df(
        spark,
        [
            *((vec_id, [3.0, 4.0]) for vec_id in range(100, 400)),
            *enumerate(invalid_vectors, 1),
            (None, [3.0, 4.0]),
            (100, [3.0, 4.0]),
            (50, [3 * 2.0**900, 4 * 2.0**900]),
            (60, [1.0, 0.0, 0.0]),
            (61, [-2.0, 0.0, 0.0]),
            (70, [1.0]),
        ],
    )
    queries_df = vectors_df.filter("coalesce(vec_id NOT BETWEEN 101 AND 398, true)")
    neighbours_df = nearest_neighbours(queries_df, vectors_df, 2)
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (50, 1, 100, 1.0),
        (50, 2, 101, 1.0),
        (60, 1, 61, -1.0),
        (61, 1, 60, -1.0),
        (100, 1, 50, 1.0),
        (100, 2, 101, 1.0),
        (399, 1, 50, 1.0),
        (399, 2, 100, 1.0),
    ]


def test_empty_candidates_return_no_rows(spark):
    assert (
        nearest_neighbours(
            create_embeddings_df(spark, [(1, [1.0])]), create_embeddings_df(spark, [])
        ).collect()
        == []
    )
