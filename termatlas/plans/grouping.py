"""Jobs that rebuild and publish the term group table."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from termatlas.operators.joins import join_on
from termatlas.operators.spelling import MAX_DISTANCE
from termatlas.operators.term_groups import (
    MIN_POINTS,
    SpellingGraph,
    cluster_terms,
    flatten_term_groups,
)
from termatlas.schemas import TERM_GROUPS
from termatlas.scratch import materialize, temporary_steps
from termatlas.session import run_concurrently
from termatlas.sources.csv_tables import write_csv

_TRIAL_SCHEMA = (
    "max_distance int, min_neighbours int, clusters bigint, noise_terms bigint,"
    " largest_cluster bigint, curated_pairs bigint, found_pairs bigint, agreed_pairs bigint,"
    " f1 double, best boolean"
)


def publish_term_clusters(
    observations: DataFrame,
    output_dir: str,
    max_distance: int = MAX_DISTANCE,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster the translations and write the `term_groups` CSV for use by load jobs."""
    clusters = cluster_terms(observations, max_distance, min_points)
    write_csv(clusters.select(*TERM_GROUPS.names), f"{output_dir}/term_groups")
    return clusters


def tune_term_clusters(
    observations: DataFrame,
    groups: DataFrame,
    output_dir: str,
    distances: Sequence[int] = (1, 2, 3),
    neighbour_counts: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Grid search the clustering parameters and write the best clusters as the `term_groups` CSV.

    Each trial is scored by pairwise `f1`: pairs of curated translations that share a cluster are
    compared with pairs that share a curated group. Pair counts are derived from group sizes, and
    all trials reuse one graph.
    """
    spark = observations.sparkSession
    with temporary_steps():
        graph, flattened_groups = run_concurrently(
            spark,
            partial(
                SpellingGraph.of,
                observations,
                max(distances),
                max(neighbour_counts) + 1,
            ),
            partial(flatten_term_groups, groups),
        )
        labeled_nodes = _get_labeled_nodes(graph, flattened_groups)
        curated_pairs = (
            labeled_nodes.groupBy("curated")
            .count()
            .agg(_count_pairs("count"))
            .first()[0]
        )
        num_spellings = graph.spellings.count()

        def run_trial(distance: int, min_neighbours: int) -> tuple[tuple, DataFrame]:
            members = materialize(graph.members(distance, min_neighbours + 1))
            cluster_sizes = members.groupBy("leader").agg(
                F.sum("weight").alias("count")
            )
            summary = cluster_sizes.agg(count("*"), F.sum("count"), F.max("count"))
            num_clusters, num_clustered, max_size = summary.first()
            predicted_pairs, true_positives = (
                members.join(labeled_nodes, "node")
                .groupBy("leader", "curated")
                .count()
                .groupBy("leader")
                .agg(
                    F.sum("count").alias("known"), _count_pairs("count").alias("agreed")
                )
                .agg(_count_pairs("known"), coalesce(F.sum("agreed"), lit(0)))
                .first()
            )
            f1 = 2 * true_positives / max(1, curated_pairs + predicted_pairs)
            cluster_stats = (
                num_clusters,
                num_spellings - (num_clustered or 0),
                max_size or 0,
            )
            return (
                distance,
                min_neighbours,
                *cluster_stats,
                curated_pairs,
                predicted_pairs,
                true_positives,
                f1,
            ), members

        param_grid = product(sorted(distances), sorted(neighbour_counts))
        trials = run_concurrently(
            spark, *(partial(run_trial, *params) for params in param_grid)
        )
        best_metrics, best_members = max(trials, key=lambda trial: trial[0][-1])
        best_clusters = graph.spelled_out(best_members)
        write_csv(best_clusters.select(*TERM_GROUPS.names), f"{output_dir}/term_groups")
    return spark.createDataFrame(
        [(*metrics, metrics == best_metrics) for metrics, _ in trials], _TRIAL_SCHEMA
    )


def _get_labeled_nodes(graph: SpellingGraph, flattened_groups: DataFrame) -> DataFrame:
    """Return the `node` and numeric group ID (`curated`) of each observed, curated spelling."""
    labeled = flattened_groups.join(graph.spellings, "translate").join(
        graph.points, "text"
    )
    labeled = materialize(labeled.select("node", "normalized_term"))
    labels = labeled.select("normalized_term").distinct()
    label_ids = materialize(labels.withColumn("curated", monotonically_increasing_id()))
    return materialize(
        join_on(labeled, label_ids, ["normalized_term"]).select("node", "curated")
    )


def _count_pairs(size_col: str) -> Column:
    return expr(f"coalesce(sum({size_col} * ({size_col} - 1) div 2), 0)")
