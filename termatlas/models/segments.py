"""Cluster regions into segments with similar search interests, using k-means over all terms.

A region's profile is its L2-normalized fact count per translated term. The vocabulary is unbounded,
so profiles and centroids are stored as tables of per-term weights rather than as vectors.
Regions and terms get numeric IDs up front to avoid shuffling strings on each iteration.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from termatlas.operators.filters import all_not_null
from termatlas.operators.graphs import ConvergenceError
from termatlas.operators.joins import join_on, lookup_join, estimate_num_partitions
from termatlas.operators.ordering import first_per_group
from termatlas.operators.slices import REGION_KEYS
from termatlas.scratch import materialize, release, temporary_steps

log = logging.getLogger(__name__)

SEGMENTS = 8
# Maximum acceptable ratio of inertia (within-cluster sum of squares) to total sum of squares.
MAX_RESIDUE = 0.9
_EPSILON = 1e-9
_MEMBER_COLUMNS = [*REGION_KEYS, "fact_rows", "length", "region"]


def cluster_regions(
    facts: DataFrame,
    segments: int = SEGMENTS,
    tolerance: float = 0.01,
    max_iterations: int = 100,
    max_starts: int = 6,
) -> DataFrame:
    """Return each region's `fact_rows` and zero-based `segment`.

    Iterates until the fraction of regions that would change segment is at most `tolerance`. Empty
    segments are refilled as long as any region differs from its centroid. Restarts while the
    inertia ratio exceeds `MAX_RESIDUE`, for up to `max_starts` runs, and returns the best run.
    """
    profiles, regions = _build_region_profiles(facts)
    if not (num_regions := regions.count()):
        return regions.select(*REGION_KEYS, "fact_rows", lit(0).alias("segment"))
    term_totals = profiles.groupBy("term").agg(F.sum("weight").alias("total"))
    total_sum_squares = (
        num_regions - term_totals.agg(F.sum(F.pow("total", 2))).first()[0] / num_regions
    )

    best_result, best_inertia = None, float("inf")
    for run_index in range(max_starts):
        with temporary_steps() as keep:
            assignments = _initialize_segments(profiles, regions, segments, run_index)
            result, inertia = _run_kmeans(
                profiles, assignments, segments, tolerance, max_iterations
            )
            if inertia < best_inertia:
                best_result, best_inertia = keep(result), inertia
        if best_inertia <= MAX_RESIDUE * total_sum_squares + _EPSILON * num_regions:
            return best_result
    log.warning(
        "The best segments leave %.3f of the scatter", best_inertia / total_sum_squares
    )
    return best_result


def _run_kmeans(
    profiles: DataFrame,
    assignments: DataFrame,
    segments: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[DataFrame, float]:
    """Run Lloyd's algorithm and return the segment assignments and their inertia."""
    distances_df = assignments
    for _ in range(max_iterations):
        # Safe to collect: one row per segment.
        segment_sizes = dict(assignments.groupBy("segment").count().collect())
        with temporary_steps() as keep:
            previous_df = distances_df
            distances_df = keep(
                _with_nearest_centroid(profiles, assignments, segment_sizes, segments)
            )
        release(previous_df)
        num_misassigned, num_off_centroid, inertia = distances_df.agg(
            count_if(col("nearest") != col("segment")),
            count_if(col("distance") > _EPSILON),
            F.sum("distance"),
        ).first()
        empty_segments = [
            segment for segment in range(segments) if segment not in segment_sizes
        ]
        if num_misassigned > tolerance * sum(segment_sizes.values()):
            assignments = distances_df.select(
                *_MEMBER_COLUMNS, col("nearest").alias("segment")
            )
        elif empty_segments and num_off_centroid:
            assignments = materialize(
                _fill_empty_segments(distances_df, empty_segments)
            )
        else:
            return distances_df.select(*REGION_KEYS, "fact_rows", "segment"), inertia
    raise ConvergenceError(f"Regions were still moving after {max_iterations} passes")


def _build_region_profiles(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the profiles (`count` and `weight` per `region` and `term` ID) and the region table."""
    term_counts = (
        facts.filter(all_not_null("translate"))
        .groupBy(*REGION_KEYS, "translate")
        .count()
    )
    counts = materialize(term_counts, "zstd")
    regions = materialize(
        counts.groupBy(*REGION_KEYS)
        .agg(
            F.sum("count").alias("fact_rows"),
            sqrt(F.sum(F.pow("count", 2))).alias("length"),
        )
        .withColumn("region", monotonically_increasing_id())
    )
    term_id = F.min("row").over(Window.partitionBy("translate")).alias("term")
    profiles = materialize(
        lookup_join(counts, regions, REGION_KEYS, "inner", null_safe=True)
        .select("region", "translate", "count", "length")
        .repartition(estimate_num_partitions(counts, counts.count()), "translate")
        .withColumn("row", monotonically_increasing_id())
        .select(
            "region", term_id, "count", (col("count") / col("length")).alias("weight")
        )
    )
    release(counts)
    return profiles, regions


def _initialize_segments(
    profiles: DataFrame, regions: DataFrame, segments: int, run_index: int
) -> DataFrame:
    """Select seed regions one at a time and assign each region to its nearest seed.

    Even runs use k-means++ sampling, weighted by fact count because regions with more facts have
    less noisy profiles. Odd runs use farthest-first traversal, which finds clusters whose
    separation is small relative to their within-cluster variance.
    """
    assignments = regions.withColumns({"distance": lit(4.0), "segment": lit(0)})
    for segment in range(segments):
        region_hash = pmod(
            xxhash64(lit(run_index), lit(segment), *REGION_KEYS), lit(2**32)
        )
        sampling_key = -col("fact_rows") / F.log((region_hash + 0.5) / 2**32)
        priority = (
            F.round("distance", 9) if run_index % 2 else col("distance") * sampling_key
        )
        candidates = assignments.filter(col("distance") > _EPSILON)
        seed = (
            candidates.orderBy(priority.desc(), region_hash, *REGION_KEYS)
            .select("region")
            .first()
        )
        if seed is None:
            break
        seed_profile = profiles.filter(col("region") == seed.region)
        dot_products = (
            lookup_join(
                profiles,
                seed_profile.selectExpr("term", "weight AS its"),
                ["term"],
                "inner",
            )
            .groupBy("region")
            .agg(F.sum(col("weight") * col("its")).alias("product"))
        )
        distance = 2 - 2 * coalesce("product", lit(0.0))
        is_closer = distance < col("distance") - _EPSILON
        nearest_segment = when(is_closer, segment).otherwise(col("segment"))
        assignments = materialize(
            join_on(assignments, dot_products, ["region"], "left")
            .withColumns(
                {"distance": least(distance, "distance"), "segment": nearest_segment}
            )
            .drop("product")
        )
    return assignments.select(*_MEMBER_COLUMNS, "segment")


def _with_nearest_centroid(
    profiles: DataFrame,
    assignments: DataFrame,
    segment_sizes: dict[int, int],
    segments: int,
) -> DataFrame:
    """Add each region's squared `distance` to its assigned centroid and its `nearest` segment."""
    segment = col("segment")
    weight = col("weight")
    assigned_profiles = lookup_join(
        profiles, assignments.select("region", "segment"), ["region"], "inner"
    )
    totals = [F.sum(when(segment == n, weight).otherwise(0.0)) for n in range(segments)]
    means = [total / segment_sizes.get(n, 1) for n, total in enumerate(totals)]
    centroids = materialize(
        assigned_profiles.groupBy("term").agg(array(*means).alias("centres"))
    )
    centroid_weights = [get("centres", n) for n in range(segments)]
    squared_norms = centroids.agg(
        *(F.sum(value * value) for value in centroid_weights)
    ).first()

    dot_products = (
        lookup_join(profiles.drop("weight"), centroids, ["term"], "inner")
        .groupBy("region")
        .agg(
            array(*(F.sum(col("count") * value) for value in centroid_weights)).alias(
                "products"
            )
        )
    )
    normalized_products = [get("products", n) / col("length") for n in range(segments)]
    # Profiles have unit norm, so the squared distance to centroid c is 1 - 2 (profile . c) + |c|^2.
    distances = [
        (
            1 - 2 * normalized_products[n] + squared_norms[n]
            if n in segment_sizes
            else lit(float("inf"))
        )
        for n in range(segments)
    ]
    current_dist = get("distances", segment)
    min_dist = array_min("distances")
    closer_segment = when(
        min_dist < current_dist - _EPSILON,
        array_position("distances", min_dist).cast("int") - 1,
    )
    return (
        join_on(assignments, dot_products, ["region"])
        .withColumn("distances", array(*distances))
        .withColumns(
            {"distance": current_dist, "nearest": closer_segment.otherwise(segment)}
        )
        .drop("products", "distances")
    )


def _fill_empty_segments(
    distances_df: DataFrame, empty_segments: list[int]
) -> DataFrame:
    """Fill empty segments with the regions farthest from their centroids, at most one per segment."""
    farthest_first = [desc("distance"), *REGION_KEYS]
    candidates = distances_df.filter(col("distance") > _EPSILON)
    outliers = first_per_group(candidates, ["segment"], farthest_first)
    target_segment = get(
        lit(empty_segments), row_number().over(Window.orderBy(*farthest_first)) - 1
    )
    reassignments = outliers.select(*REGION_KEYS, target_segment.alias("vacancy"))
    joined = join_on(distances_df, reassignments, REGION_KEYS, "left")
    return joined.select(
        *_MEMBER_COLUMNS, coalesce("vacancy", "segment").alias("segment")
    )
