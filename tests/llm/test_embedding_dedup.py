"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from termatlas.llm import queries
from termatlas.llm.embedding_dedup import find_near_duplicate_vectors
from termatlas.llm.tables import read_table
from termatlas.operators.linking import build_star_edges
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, records


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def reference_embedding_dedup(vectors):
    """Return each vector's expected ID, link count, component ID and keep flag."""
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    roots = dict(zip(*build_star_edges(*np.nonzero(adjacency))))
    link_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, count, roots.get(i, i), i not in roots)
        for i, count in enumerate(link_counts)
    ]


def embeddings(spark, vectors):
    return table(
        spark, "embeddings", [(i, row, i % 3) for i, row in enumerate(vectors.tolist())]
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1200, 64)))
    rotated = rotate_vectors(originals, rng.uniform(0.945, 0.96, len(originals)), rng)
    vectors = np.vstack([originals, 3 * rotated]).astype(np.float32)
    actual = records(
        find_near_duplicate_vectors(embeddings(spark, vectors)).orderBy("vec_id")
    )
    expected = reference_embedding_dedup(vectors)
    linked_rows = [tuple(row.values()) for row in actual if row["n_links"]]
    assert len(actual) == len(expected) and set(linked_rows) <= set(expected)
    assert len(linked_rows) >= 0.97 * sum(row[1] > 0 for row in expected)


@pytest.mark.parametrize(
    "sizes", [{"tile_rows": 40}, {"tile_rows": 1024}, {"block_rows": 33}]
)
def test_large_cluster_link_counts_are_exact_for_any_tiling(spark, sizes):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(400, 20)))
    cluster = rotate_vectors(base_vectors[[0] * 250], rng.uniform(0.975, 1, 250), rng)
    vectors = np.vstack(
        [base_vectors, cluster, cluster[[0] * 30], base_vectors[:5]]
    ).astype(np.float32)
    actual_df = find_near_duplicate_vectors(
        embeddings(spark, vectors), max_lists=3, **sizes
    )
    assert_same_rows(actual_df, reference_embedding_dedup(vectors))


@pytest.mark.parametrize(
    "cosines", [(1 - 1e-9, 1 - 1e-10), (0.99, 0.999), (0.96, 0.98)]
)
def test_cluster_spanning_many_inverted_lists_keeps_all_links(spark, cosines):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    cluster = rotate_vectors(base_vectors[[0] * 1000], rng.uniform(*cosines, 1000), rng)
    vectors = np.vstack([base_vectors, cluster]).astype(np.float32)
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, vectors)),
        reference_embedding_dedup(vectors),
    )


@pytest.mark.parametrize("sizes", [{}, {"tile_rows": 40, "block_rows": 33}])
def test_links_across_inverted_lists_are_counted_once(spark, sizes):
    vectors = np.random.default_rng(4).normal(size=(3000, 3)).astype(np.float32)
    actual_df = find_near_duplicate_vectors(embeddings(spark, vectors), **sizes)
    assert_same_rows(actual_df, reference_embedding_dedup(vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [3e38, 3e38], 1), (21, [1e-44, 1e-44], 2), (22, [1.0, 1.0, 0.0], 1)]
    rows += [(23, [-1.0], 1), (23, [-1.0], 1), (None, [-2.0], 1), (None, None, None)]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 2, 23, True),
        (23, 2, 23, True),
    ]
    expected += [(None, 2, 23, False), (None, 0, None, False)]
    embeddings_df = with_clashing_columns(table(spark, "embeddings", rows))
    assert_same_rows(find_near_duplicate_vectors(embeddings_df), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    actual_df = find_near_duplicate_vectors(table(spark, "embeddings", rows))
    assert_same_rows(actual_df, [(1, 0, 1, True)] * len(rows))


def test_sample_data_matches_reference(spark, small_data):
    rows = records(read_table(spark, small_data, "embeddings").orderBy("vec_id"))
    expected = reference_embedding_dedup([row["embedding"] for row in rows])
    assert_same_rows(queries.embedding_groups(spark, small_data), expected)
