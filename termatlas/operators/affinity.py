"""Affinity metrics: country similarity, term co-occurrence and regional term lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from termatlas.operators.charts import LISTING_KEYS, valid_listing_rows
from termatlas.operators.cleaning import attach_term_groups
from termatlas.operators.filters import filter_rank_band, all_not_null
from termatlas.operators.joins import join_on, lookup_join, spread
from termatlas.operators.ordering import top_n_per_group
from termatlas.operators.slices import REGION_KEYS
from termatlas.scratch import materialize

# A valid top five has five terms. Listings above this size are paired by cohort instead of by term.
LARGE_LISTING_THRESHOLD = 32


def country_similarity(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of countries sharing a top-five term group.

    Groups that occur in the same set of countries are aggregated before that set is expanded into
    pairs, and every generated pair appears in the result.
    """
    top_ranked = filter_rank_band(observations).filter(all_not_null("country_name"))
    country_sets = (
        attach_term_groups(
            top_ranked.select("country_name", "translate").distinct(), groups
        )
        .filter(all_not_null("final_term"))
        .groupBy("final_term")
        .agg(sort_array(collect_set("country_name")).alias("countries"))
        .groupBy("countries")
        .count()
    )
    exploded = country_sets.select(
        "*", posexplode("countries").alias("place", "country_a")
    )
    term_counts = exploded.groupBy("country_a").agg(F.sum("count").alias("terms_a"))
    remaining_countries = F.slice("countries", col("place") + 2, size("countries"))
    shared_counts = (
        exploded.withColumn("country_b", explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(F.sum("count").alias("shared_terms"))
    )
    union_size = col("terms_a") + col("terms_b") - col("shared_terms")
    return (
        join_on(shared_counts, term_counts, ["country_a"])
        .transform(join_on, term_counts.toDF("country_b", "terms_b"), ["country_b"])
        .select("country_a", "country_b", "terms_a", "terms_b", "shared_terms")
        .withColumn("jaccard", col("shared_terms") / union_size)
    )


def related_terms(
    observations: DataFrame,
    limit: int = 5,
    min_support: int = 2,
    crowded: int = LARGE_LISTING_THRESHOLD,
) -> DataFrame:
    """For each translation, return those that most often co-occur with it in a listing's top five.

    `confidence` is the fraction of its listings that also contain the related term. Listings with
    more than `crowded` terms are fully counted, via `_add_large_listing_counts` instead of pairwise.
    """
    listing_terms = materialize(
        valid_listing_rows(
            filter_rank_band(observations).filter(all_not_null("translate"))
        )
        .select(*LISTING_KEYS, "translate")
        .distinct()
    )
    listing_sizes = listing_terms.groupBy(*LISTING_KEYS).count()
    large_listings = materialize(
        listing_sizes.filter(col("count") > crowded).drop("count")
    )

    pair_counts = (
        lookup_join(listing_terms, large_listings, LISTING_KEYS, "left_anti")
        .groupBy(*LISTING_KEYS)
        .agg(collect_list("translate").alias("terms"))
        .select("terms", explode("terms").alias("translate"))
        .select("translate", explode("terms").alias("related"))
        .groupBy("translate", "related")
        .agg(count("*").alias("together"))
    )
    if not large_listings.isEmpty():
        large_listing_terms = lookup_join(
            listing_terms, large_listings, LISTING_KEYS, "left_semi"
        )
        pair_counts = _add_large_listing_counts(pair_counts, large_listing_terms, limit)

    is_candidate = (col("together") >= min_support) & (
        col("translate") != col("related")
    )
    most_frequent_first = [desc("together"), "related"]
    top_pairs = top_n_per_group(
        pair_counts.filter(is_candidate), ["translate"], most_frequent_first, limit
    )
    confidence = col("together") / col("count")
    return join_on(
        top_pairs, listing_terms.groupBy("translate").count(), ["translate"]
    ).select(
        "translate", "related", "together", confidence.alias("confidence"), "position"
    )


def _add_large_listing_counts(
    pair_counts: DataFrame, large_listing_terms: DataFrame, limit: int
) -> DataFrame:
    """Add large listings to `pair_counts`. Counts are exact for any pair that can reach the top N.

    Terms that occur in the same large listings form a cohort, and overlaps are counted between
    cohorts. A pair that also shares a regular listing has its cohorts' overlap added. Other pairs
    tie within a cohort, so only the cohort's first few terms by name are candidates.

    Only each cohort's top overlaps are materialized. Counting is still quadratic in the cohorts
    per listing, which degrades to one cohort per term if large listings overlap at random.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), *LISTING_KEYS)) for seed in (1, 2))
    )
    cohorts = materialize(
        large_listing_terms.groupBy("translate").agg(fingerprint.alias("cohort"))
    )
    other_cohorts = cohorts.toDF("related", "other")
    cohort_listings = materialize(
        join_on(large_listing_terms, cohorts, ["translate"])
        .drop("translate")
        .distinct()
    )
    other_listings = cohort_listings.withColumnRenamed("cohort", "other")

    def count_overlaps(df: DataFrame) -> DataFrame:
        return df.groupBy("cohort", "other").agg(count("*").alias("overlap"))

    # Partition by cohort so overlaps are counted and pruned within each partition.
    overlaps = count_overlaps(
        lookup_join(
            spread(cohort_listings, "cohort"), other_listings, LISTING_KEYS, "inner"
        )
    )
    # Keep limit + 1 terms, since a term may be paired with itself.
    first_terms = materialize(
        top_n_per_group(other_cohorts, ["other"], ["related"], limit + 1).drop(
            "position"
        )
    )
    term_overlaps = lookup_join(overlaps, first_terms, ["other"], "inner")
    top_overlaps = top_n_per_group(
        term_overlaps, ["cohort"], [desc("overlap"), "related"], limit + 1
    )
    cohort_candidates = join_on(cohorts, top_overlaps, ["cohort"]).withColumn(
        "together", lit(0)
    )
    candidates = materialize(
        pair_counts.unionByName(cohort_candidates.select(*pair_counts.columns))
        .groupBy("translate", "related")
        .agg(F.sum("together").alias("together"))
        .transform(join_on, cohorts, ["translate"], "left")
        .transform(join_on, other_cohorts, ["related"], "left")
    )
    cohort_pairs = candidates.select("cohort", "other").distinct()
    shared = join_on(
        join_on(cohort_pairs, cohort_listings, ["cohort"]),
        other_listings,
        ["other", *LISTING_KEYS],
    )
    return (
        join_on(candidates, count_overlaps(shared), ["cohort", "other"], "left")
        .withColumn("together", col("together") + coalesce("overlap", lit(0)))
        .select(*pair_counts.columns)
    )


def distinctive_region_terms(
    facts: DataFrame, limit: int = 5, min_rows: int = 3
) -> DataFrame:
    """Return each region's top terms by `lift`: regional share divided by country-wide share."""
    counts = materialize(
        facts.filter(all_not_null("translate"))
        .groupBy(*REGION_KEYS, "translate")
        .agg(count("*").alias("region_rows"))
    )

    def with_total(df: DataFrame, by: list[str], name: str) -> DataFrame:
        return join_on(
            df, counts.groupBy(*by).agg(F.sum("region_rows").alias(name)), by
        )

    region_rows = col("region_rows")
    country_rows = col("country_rows")
    frequent = counts.filter(region_rows >= min_rows)
    frequent = with_total(frequent, ["country_name", "translate"], "country_rows")
    # Within a region, lift is proportional to this ratio. Its 25 decimal places distinguish ratios
    # of counts in the trillions, where doubles would lose precision.
    concentration = region_rows.cast("decimal(25,12)") / country_rows.cast(
        "decimal(13,0)"
    )
    top = top_n_per_group(
        frequent,
        REGION_KEYS,
        [concentration.desc(), region_rows.desc(), "translate"],
        limit,
    )
    top = with_total(
        with_total(top, REGION_KEYS, "region_total"), ["country_name"], "country_total"
    )
    lift = (region_rows / col("region_total")) / (country_rows / col("country_total"))
    return top.select(*counts.columns, "country_rows", lift.alias("lift"), "position")
