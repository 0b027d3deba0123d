"""Test cover trees and the distributed traversal against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pytest

from meterworks.llm.cover_tree import CoverTree, find_close_pairs
from meterworks.llm.embedding_dedup import (
    cluster_similar_vectors,
    find_similar_vector_pairs,
)
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.brute_force import find_connected_components


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(seed, n_points, n_dims=6):
    """Generate clusters ranging from much tighter to much looser than the similarity threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(5, size=n_points)
    noise = np.array([1e-4, 0.01, 0.06, 0.1, 1.0])[cluster_ids, None] * rng.normal(
        size=(n_points, n_dims)
    )
    return normalize_vectors(rng.normal(size=(5, n_dims)))[cluster_ids] + noise


def create_vectors_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
        "cell": pa.string(),
    }
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


@pytest.mark.parametrize(
    ("width", "min_cosine"), [(2, 0.9999), (6, 0.98), (6, 0.2), (64, 0.98)]
)
def test_dual_tree_traversal_matches_brute_force(width, min_cosine):
    points = normalize_vectors(generate_clustered_vectors(width, 900, width))
    query_tree = CoverTree.of(points[:600])
    reference_tree = CoverTree.of(points[600:])
    for tree, filter_pairs in (
        (reference_tree, lambda mask: mask),
        (query_tree, lambda mask: np.triu(mask, 1)),
    ):
        actual = sorted(
            pair
            for left, right, _ in find_close_pairs(query_tree, tree, min_cosine)
            for pair in zip(left, right)
        )
        assert actual == list(
            zip(
                *np.nonzero(
                    filter_pairs(query_tree.points @ tree.points.T >= min_cosine)
                )
            )
        )


def test_radii_halve_from_level_to_level():
    tree = CoverTree.of(normalize_vectors(generate_clustered_vectors(0, 500)))
    for node in range(len(tree.points), tree.root + 1):
        children = tree.below([node])
        assert tree.radii[children].max() <= 2 ** (
            np.ceil(np.log2(tree.radii[node])) - 1
        )
        assert tree.centres[children[0]] == tree.centres[node]


def test_deserialized_tree_finds_sparse_close_pairs_among_uniform_vectors():
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1_500, 32))
    points = normalize_vectors(
        np.concatenate(
            [base_vectors, base_vectors[:400] + rng.normal(0, 0.2, (400, 32))]
        )
    )
    tree = CoverTree.from_bytes(CoverTree.of(points).to_bytes())
    actual = sorted(
        pair
        for left, right, _ in find_close_pairs(tree, tree, 0.98)
        for pair in zip(left, right)
    )
    assert 100 < len(actual) < 400
    assert actual == list(zip(*np.nonzero(np.triu(points @ points.T >= 0.98, 1))))


@pytest.mark.parametrize("cell_rows", [30, 4_096])
def test_clusters_match_brute_force(spark, cell_rows):
    vectors = generate_clustered_vectors(1, 260)
    vectors = np.concatenate(
        [
            vectors,
            vectors[[3] * 50],
            vectors[5] * 2.0 ** np.arange(-600, 600, 30)[:, None],
        ]
    )
    labels = np.concatenate([np.arange(260) % 2, np.ones(90, int)])
    unit_vectors = normalize_vectors(
        vectors / np.abs(vectors).max(axis=1, keepdims=True)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    edge_cases = [(-1 - i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    edge_cases += [
        (-20, [1.0, 1.0], None),
        (-21, [1.0, 1.0], None),
        (-22, [1.0], 1),
        (-23, [1.0, 0.0], 1),
    ]
    rows = [
        (vec_id, vector, label)
        for vec_id, (vector, label) in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    clusters_df = cluster_similar_vectors(
        create_vectors_df(spark, [*rows, *edge_cases, *rows[:9], (None, [1.0], 1)]),
        0.98,
        cell_rows,
    )
    assert_rows_equal(
        clusters_df, expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in edge_cases]
    )


def test_each_similar_pair_is_returned_once(spark):
    vectors = generate_clustered_vectors(2, 120)
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    expected = [
        (left, right, cosines[left, right])
        for left, right in np.argwhere(np.triu(cosines, 1) >= 0.98).tolist()
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    assert_rows_equal(
        find_similar_vector_pairs(create_vectors_df(spark, rows), cell_rows=100),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_similar_vectors(create_vectors_df(spark, []))) == []
