"""Ranked facts and per-slice metrics for the regional view.

A slice is identified by the columns in `by`, so the same job can cover one country or every country
and region at once. All metrics derive from `compute_term_stats`, whose output can be re-aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    when,
)

from termatlas.functions import ranks
from termatlas.operators.cleaning import (
    AliasMode,
    coerce_dates,
    normalize_region_names,
    add_region_match_key,
)
from termatlas.operators.filters import filter_rank_band, all_not_null
from termatlas.operators.joins import join_on, lookup_join, reference_join
from termatlas.operators.ordering import first_per_group, in_ranges
from termatlas.schemas import DATE_COLUMNS
from termatlas.scratch import materialize

REGION_KEYS = ["country_name", "region_name_norm"]
# A null region_name_norm represents the whole country.
SLICE_KEYS = [*REGION_KEYS, "translated"]

_REQUIRED_COLUMNS = ["country_name", "country_code", "region_name", "term"]


def filter_rankable(observations: DataFrame) -> DataFrame:
    """Keep top-five observations with a non-null country name, country code, region and term."""
    return filter_rank_band(observations).filter(all_not_null(*_REQUIRED_COLUMNS))


def build_ranked_facts(
    observations: DataFrame, aliases: DataFrame, mode: AliasMode = AliasMode.LITERAL
) -> DataFrame:
    """Deduplicate the top-five observations and add final region names and match keys.

    Names are normalized once per region and then joined back.
    """
    rankable = filter_rankable(observations)
    join_keys = ["country_name", "region_name"]
    regions = filter_rank_band(observations).select(*join_keys).distinct()
    names = add_region_match_key(normalize_region_names(regions, aliases, mode))
    facts = coerce_dates(rankable).select(
        *_REQUIRED_COLUMNS, "translate", *DATE_COLUMNS, "score", "rank"
    )
    deduplicated = in_ranges(facts, *join_keys, "term", *DATE_COLUMNS).distinct()
    return lookup_join(
        deduplicated, materialize(names.drop("region_name_cleaned")), join_keys
    )


def explode_slices(facts: DataFrame) -> DataFrame:
    """Explode each fact into four rows: region and country level, translated and untranslated."""
    region_or_country = explode(array("region_name_norm", lit(None)))
    translated_flag = explode(lit([True, False]))
    return facts.withColumn("region_name_norm", region_or_country).withColumn(
        "translated", translated_flag
    )


def display_term(df: DataFrame, translated: bool | Column = True) -> DataFrame:
    """Add `display_term`: the translation if `translated` is true, otherwise the original term."""
    display_term = when(lit(translated), col("translate")).otherwise(col("term"))
    return df.withColumn("display_term", display_term)


def with_cloud_language(
    df: DataFrame, countries: DataFrame, translated: bool | Column = True
) -> DataFrame:
    """Add `cloud_translated`. Word clouds show original terms only in Latin-script countries."""
    scripts = countries.select("country_name", "latin_script")
    must_translate = ~coalesce("latin_script", lit(False))
    return (
        reference_join(df, scripts, ["country_name"])
        .withColumn("cloud_translated", lit(translated) | must_translate)
        .drop("latin_script")
    )


def with_cloud_display_term(
    df: DataFrame, countries: DataFrame, translated: bool | Column = True
) -> DataFrame:
    """Add a `display_term` that can be rendered in a word cloud."""
    flagged = with_cloud_language(df, countries, translated)
    return display_term(flagged, col("cloud_translated")).drop("cloud_translated")


def compute_term_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row `count` and best `standing` per slice and display term, including nulls."""
    encoded_rank_week = ranks.encode_rank_week(col("rank"), col("week"))
    return df.groupBy(*by, "display_term").agg(
        count("*").alias("count"), F.max(encoded_rank_week).alias("standing")
    )


def merge_term_stats(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up term stats from disjoint subsets, such as weeks, to the slices keyed by `by`."""
    return stats.groupBy(*by, "display_term").agg(
        F.sum("count").alias("count"), F.max("standing").alias("standing")
    )


def compute_slice_term_stats(
    facts: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Compute term stats over all weeks for every country and region, translated and untranslated.

    If `countries` is given, word cloud display terms are used. Ranked facts are clustered by
    country and region, so each task partially aggregates all four slices before a single shuffle.
    """
    exploded = explode_slices(facts)
    translated = col("translated")
    if countries is None:
        return compute_term_stats(display_term(exploded, translated), SLICE_KEYS)
    return compute_term_stats(
        with_cloud_display_term(exploded, countries, translated), SLICE_KEYS
    )


def count_distinct_terms(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each slice's row count and exact distinct term counts at rank 1 and at any rank."""
    is_rank_one = ranks.decode_rank(col("standing")) == 1
    return stats.groupBy(*by).agg(
        count(when(is_rank_one, col("display_term"))).alias("rank_one_terms"),
        count("display_term").alias("ranked_terms"),
        F.sum("count").alias("fact_rows"),
    )


def compute_slice_metrics(facts: DataFrame) -> DataFrame:
    """Count the distinct terms, regions covered and rows for every country and region."""
    region_counts = facts.groupBy("country_name").agg(
        count_distinct("region_name_final").alias("all")
    )
    num_regions = when(col("region_name_norm").isNull(), col("all")).otherwise(1)
    return join_on(
        count_distinct_terms(compute_slice_term_stats(facts), SLICE_KEYS),
        region_counts,
        ["country_name"],
    ).select(
        *SLICE_KEYS,
        "rank_one_terms",
        "ranked_terms",
        num_regions.alias("regions_selected"),
        "fact_rows",
    )


def compute_term_frequencies(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row `count` of each non-null display term in each slice."""
    return stats.filter(all_not_null("display_term")).select(
        *by, "display_term", "count"
    )


def get_most_frequent_term(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the most frequent display term in each slice, with ties going to the smallest term."""
    return first_per_group(
        compute_term_frequencies(stats, by), by, [desc("count"), "display_term"]
    )


def get_best_term_ranks(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each term's best rank per slice, its latest week at that rank and its popularity."""
    rank = ranks.decode_rank(col("standing"))
    return stats.select(
        *by,
        "display_term",
        rank.alias("rank"),
        ranks.decode_week(col("standing")).alias("week"),
        ranks.popularity_pct(rank).alias("popularity"),
    )
