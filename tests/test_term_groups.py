"""Tests for similarity joins, clustering and pointer resolution, using all-pairs baselines."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from termatlas.operators import graphs, term_groups
from termatlas.plans.grouping import publish_term_clusters, tune_term_clusters
from termatlas.schemas import INT, TERM_GROUPS, TEXT, columns
from termatlas.sources.csv_tables import scan_term_groups
from tests import brute_force
from tests.support import assert_same_rows, create_df, sql


def create_translations_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], columns(translate=TEXT))


def generate_random_strings(count, alphabet, max_length, seed=3):
    """Generate random strings. A small alphabet produces many near-duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def expected_nearest_groups(texts, groups):
    labelled_terms = [row for row in groups if None not in row]
    for text in set(texts) - {known_term for known_term, _ in groups}:
        distance, *nearest = min(
            (
                brute_force.edit_distance(text.lower(), known_term.lower(), 2),
                known_term,
                label,
            )
            for known_term, label in labelled_terms
        )
        yield (text, *nearest, distance) if distance <= 2 else (text, None, None, None)


def generate_near_duplicate_texts(count):
    """Generate strings with a pairwise edit distance of at most two."""
    return [chr(0x4E00 + n // 50) + chr(0x4E00 + n % 50) for n in range(count)]


def test_tuning_scores_parameters_against_curated_groups(spark, tmp_path):
    texts = set(generate_random_strings(150, "abcdefA", 9))
    curated_labels = {text: f"group {text[:1].lower()}" for text in sorted(texts)[::2]}
    pairs = list(combinations(curated_labels, 2))
    expected = []
    clusterings = []
    true_pairs = {
        pair for pair in pairs if curated_labels[pair[0]] == curated_labels[pair[1]]
    }
    for max_distance, min_neighbors in product((1, 2, 3), (1, 2, 4)):
        labels = {
            text: label
            for text, label, _ in brute_force.dbscan(
                texts, max_distance, min_neighbors + 1
            )
        }
        cluster_sizes = Counter(labels.values()).values()
        predicted_pairs = {
            (a, b) for a, b in pairs if a in labels and labels[a] == labels.get(b)
        }
        pair_counts = (
            len(true_pairs),
            len(predicted_pairs),
            len(true_pairs & predicted_pairs),
        )
        cluster_stats = (
            len(cluster_sizes),
            len(texts) - len(labels),
            max(cluster_sizes, default=0),
        )
        expected.append(
            (
                max_distance,
                min_neighbors,
                *cluster_stats,
                *pair_counts,
                2 * pair_counts[2] / sum(pair_counts[:2]),
            )
        )
        clusterings.append(labels.items())

    best_trial = max(expected, key=lambda row: row[-1])
    input_dfs = create_translations_df(spark, texts), create_df(
        spark, curated_labels.items(), TERM_GROUPS
    )
    trials_df = tune_term_clusters(*input_dfs, str(tmp_path))
    assert_same_rows(trials_df, [(*row, row == best_trial) for row in expected])
    written_df = scan_term_groups(spark, f"{tmp_path}/term_groups")
    assert_same_rows(written_df, clusterings[expected.index(best_trial)])


@pytest.mark.parametrize("min_points", [1, 5])
def test_publish_term_clusters_applies_parameters_and_writes_term_groups(
    spark, tmp_path, min_points
):
    texts = generate_random_strings(400, "abcA", 9)
    clusters_df = publish_term_clusters(
        create_translations_df(spark, texts), str(tmp_path), 1, min_points
    )
    expected = brute_force.dbscan(texts, 1, min_points)
    assert_same_rows(clusters_df, expected)
    assert_same_rows(
        scan_term_groups(spark, f"{tmp_path}/term_groups"),
        [row[:2] for row in expected],
    )


def test_connected_components_of_long_chain_and_star_graph(spark, no_broadcast):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 2000) for leaf in range(1000, 1200)),
        (7, 7),
    ]
    roots_df = graphs.connected_components(
        create_df(spark, edges, columns(a=INT, b=INT))
    )
    expected = [(node, 0) for node in range(1, 300)]
    assert_same_rows(
        roots_df, expected + [(node, 1000) for node in (*range(1001, 1200), 2000)]
    )


def test_graph_algorithms_raise_when_not_converged(spark):
    chain_df = spark.range(200).select(
        col("id").alias("node"), (col("id") + 1).alias("target")
    )
    with pytest.raises(graphs.ConvergenceError):
        graphs.connected_components(chain_df, max_passes=1)
    with pytest.raises(graphs.ConvergenceError):
        graphs.resolve_pointers(chain_df, max_passes=1)
