"""Build and repair the mapping from translations to term group labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from termatlas.operators.blocking import CROWD
from termatlas.operators.cleaning import attach_term_groups
from termatlas.operators.filters import all_not_null
from termatlas.operators.graphs import MAX_ITERATIONS, resolve_pointers
from termatlas.operators.joins import join_on
from termatlas.operators.linking import find_component_roots
from termatlas.operators.ordering import add_row_numbers
from termatlas.operators.spelling import MAX_DISTANCE, near_texts, spellings_of
from termatlas.scratch import materialize, temporary_steps

MIN_POINTS = 3


@dataclass(frozen=True)
class SpellingGraph:
    """Similarity graph of lowercase texts (`points`), with enough `links` for exact clustering.

    Node IDs are assigned in name order, so clustering only needs the IDs. A node's `reach` array
    holds the cumulative number of spellings within edit distance 0, 1, 2 and so on.
    """

    spellings: DataFrame
    points: DataFrame
    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        max_distance: int,
        min_points: int,
        crowd: int = CROWD,
        with_loners: bool = True,
    ) -> "SpellingGraph":
        """Build a graph valid for the given `max_distance` and `min_points`, or smaller values.

        Isolated spellings are noise unless `min_points` is 1. They are usually the majority, and
        are included only if `with_loners` is true.
        """
        spellings = spellings_of(observations)
        similar_texts = near_texts(
            spellings, max_distance, crowd, witnesses=max(min_points, 1)
        )
        if not with_loners:
            similar_texts = materialize(similar_texts, "zstd")
            spellings = materialize(
                _filter_with_neighbours(spellings, similar_texts), "zstd"
            )
        texts = spellings.groupBy("text").agg(
            F.min("translate").alias("name"), count("*").alias("weight")
        )
        points = add_row_numbers(texts, "node", order=["name"])
        endpoints = points.select("text", "node", "weight")
        pairs = materialize(
            join_on(
                similar_texts, endpoints.toDF("text_a", "node", "weight"), ["text_a"]
            )
            .transform(
                join_on, endpoints.toDF("text_b", "other", "other_weight"), ["text_b"]
            )
            .drop("text_a", "text_b")
        )
        neighbours = pairs.selectExpr(
            "stack(2, node, other_weight, other, weight) AS (node, weight)", "distance"
        )
        weights = (
            when(col("distance") <= n, col("weight")) for n in range(max_distance + 1)
        )
        nodes = materialize(
            neighbours.union(points.select("node", "weight", lit(0)))
            .groupBy("node")
            .agg(array(*map(F.sum, weights)).alias("reach"))
        )
        links = materialize(
            join_on(
                pairs.select("node", "other", "distance"), nodes, ["node"]
            ).transform(join_on, nodes.toDF("other", "other_reach"), ["other"])
        )
        return cls(spellings, points, nodes, links)

    def clusters(
        self, max_distance: int, min_points: int, max_passes: int = MAX_ITERATIONS
    ) -> DataFrame:
        """Return the clustered spellings in the same format as `cluster_terms`."""
        return self.spelled_out(self.members(max_distance, min_points, max_passes))

    def members(
        self, max_distance: int, min_points: int, max_passes: int = MAX_ITERATIONS
    ) -> DataFrame:
        """Return each clustered `node` with its `weight`, `is_core` and cluster root (`leader`)."""

        def is_core(reach_col: str) -> Column:
            return array_max(F.slice(reach_col, 1, max_distance + 1)) >= min_points

        links = self.links.filter(col("distance") <= max_distance).withColumns(
            {"core": is_core("reach"), "other_core": is_core("other_reach")}
        )
        roots = find_component_roots(links.filter("core AND other_core"), max_passes)
        core_nodes = self.nodes.filter(is_core("reach"))
        border_nodes = links.filter("core != other_core").selectExpr(
            "if(core, other, node)",
            "if(core, other_reach, reach)[0]",
            "if(core, node, other)",
        )
        return (
            core_nodes.selectExpr("node", "reach[0] AS weight", "node AS via")
            .union(border_nodes)
            .transform(join_on, roots.toDF("via", "root"), ["via"], "left")
            .groupBy("node", "weight")
            .agg(
                F.min(coalesce("root", "via")).alias("leader"),
                bool_or(col("node") == col("via")).alias("is_core"),
            )
        )

    def spelled_out(self, members: DataFrame) -> DataFrame:
        """Expand `members` to spellings, with the cluster root's name as `normalized_term`."""
        labels = self.points.selectExpr("node AS leader", "name AS normalized_term")
        return (
            join_on(members, labels, ["leader"])
            .transform(join_on, self.points.select("node", "text"), ["node"])
            .transform(join_on, self.spellings, ["text"])
            .select("translate", "normalized_term", "is_core")
        )


def cluster_terms(
    observations: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_points: int = MIN_POINTS,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster similarly spelled translations with DBSCAN (Ester et al., 1996).

    A translation is a core point (`is_core`) if at least `min_points` translations, including
    itself, are within `max_distance` edits, ignoring case. Connected core points form a cluster
    labelled by the lexicographically smallest one. Border points take the smallest adjacent
    cluster label, and noise points are omitted.

    Spellings that differ only in case have the same neighbours, so they share one weighted node.
    """
    with temporary_steps() as retain:
        with_isolated = min_points <= 1
        graph = SpellingGraph.of(
            observations, max_distance, min_points, with_loners=with_isolated
        )
        return retain(graph.clusters(max_distance, min_points, max_passes))


def compute_group_reach(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the row `count` and number of `spellings` per term group and country."""
    group_keys = ["translate", "country_name"]
    spelling_counts = (
        observations.filter(all_not_null(*group_keys)).groupBy(*group_keys).count()
    )
    # Deduplicate (spelling, label) pairs so that counting spellings needs no extra shuffle.
    label = coalesce("normalized_term", "translate").alias("normalized_term")
    labels = materialize(
        groups.groupBy("translate", label).agg(count("*").alias("listings"))
    )
    row_count = col("count") * coalesce("listings", lit(1))
    return (
        attach_term_groups(spelling_counts, labels, further=["listings"])
        .groupBy("final_term", "country_name")
        .agg(F.sum(row_count).alias("count"), count("*").alias("spellings"))
    )


def flatten_term_groups(
    groups: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Resolve label chains transitively and return one row per translation.

    A translation with several labels takes the smallest. `hops` counts the labels followed. Chains
    that lead to a cycle are flagged `circular` and resolve to the smallest label in the cycle.
    """
    pointers = (
        groups.filter(all_not_null("translate", "normalized_term"))
        .groupBy(col("translate").alias("node"))
        .agg(F.min("normalized_term").alias("target"))
    )
    roots = resolve_pointers(pointers, max_passes)
    return roots.withColumnsRenamed({"node": "translate", "root": "normalized_term"})


def _filter_with_neighbours(
    spellings: DataFrame, similar_texts: DataFrame
) -> DataFrame:
    """Keep spellings whose text appears in `similar_texts` or is shared with another spelling."""
    linked = similar_texts.select(
        explode(array("text_a", "text_b")).alias("text")
    ).distinct()
    return (
        spellings.join(
            linked.withColumn("linked", lit(True)).hint("merge"), "text", "left"
        )
        .withColumn("variants", count("*").over(Window.partitionBy("text")))
        .filter("linked OR variants > 1")
        .select(*spellings.columns)
    )
