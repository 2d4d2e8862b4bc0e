"""Batch processing of dashboard requests, each selecting a country, a set of weeks and a region.

Requests are never joined directly to individual facts. Facts are aggregated per cell: a region or
a whole country, for one week or all weeks. Equivalent requests are deduplicated and computed once
from the cells they cover.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    least,
    length,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    when,
)

from termatlas.functions.names import match_key
from termatlas.functions.ranks import encode_rank_week
from termatlas.functions.similarity import name_similarity, ngrams
from termatlas.operators import slices
from termatlas.operators.boundaries import MATCH_THRESHOLD
from termatlas.operators.filters import filter_rank_one, all_not_null
from termatlas.operators.joins import (
    join_on,
    lookup_join,
    bloom_prefilter,
    reference_join,
    spread,
)
from termatlas.operators.ordering import first_per_group
from termatlas.operators.slices import REGION_KEYS
from termatlas.scratch import materialize

ALL_REGIONS = "All Regions"
# A period is either a week (yyyy-MM-dd) or this sentinel, which covers all weeks and undated rows.
ALL_WEEKS = "all"

CELL_KEYS = [*REGION_KEYS, "period"]
CHOICE_KEYS = ["country_name", "wanted_key", "periods"]


def with_periods(requests: DataFrame) -> DataFrame:
    """Add the distinct `periods` that `weeks` selects. Null selects all, an empty list none."""
    weeks = sort_array(array_distinct(array_compact("weeks"))).cast("array<string>")
    return requests.withColumn("periods", coalesce(weeks, lit([ALL_WEEKS])))


def with_requested_region_key(requests: DataFrame, column: str = "region") -> DataFrame:
    """Add `wanted_key`: the match key of the requested region, or null for the whole country."""
    region = col(column)
    return requests.withColumn(
        "wanted_key", when(region != ALL_REGIONS, match_key(region))
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Add the `CHOICE_KEYS` columns, which are identical for equivalent requests."""
    return with_periods(with_requested_region_key(requests))


def explode_periods(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per `period` that it belongs to."""
    periods = explode(array(lit(ALL_WEEKS), col("week").cast("string")))
    return facts.withColumn("period", periods).filter(all_not_null("period"))


def aggregate_region_cells(facts: DataFrame) -> DataFrame:
    """Compute `fact_rows` and the minimum final region name for each cell."""
    weekly = facts.groupBy(*REGION_KEYS, "region_name_final", "week").count()
    region_or_country = explode(array("region_name_norm", lit(None)))
    return materialize(
        explode_periods(weekly.withColumn("region_name_norm", region_or_country))
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("count").alias("fact_rows"),
            F.min("region_name_final").alias("region_name_final"),
        )
    )


def similar_regions(
    wanted: DataFrame, regions: DataFrame, cutoff: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each `wanted_key` to all region keys in its country with `similarity` >= `cutoff`.

    Keys are padded with start and end markers and joined on shared character bigrams. M matched
    characters preserve M + 1 bigrams, minus one per unmatched character. This lower bound on shared
    bigrams holds for every similar key, so a requested key can skip one bigram fewer than the bound
    without losing matches (prefix filtering). It skips the bigrams that are most frequent among the
    region keys of each compatible length.
    """
    if not 2 / 3 < cutoff <= 1:
        raise ValueError(
            "The cutoff must lie above 2/3, where similar keys share a letter pair"
        )

    def padded_bigrams(key: str) -> Column:
        return ngrams(concat(lit("^"), key, lit("$")), 2)

    def explode_bigrams(df: DataFrame, key: str) -> DataFrame:
        keys = df.select("country_name", key).filter(all_not_null("country_name", key))
        return (
            spread(keys, key)
            .distinct()
            .withColumn("pair", explode(padded_bigrams(key)))
        )

    blocking_keys = ["country_name", "pair", "length"]
    requested_length = length("wanted_key")
    threshold = cutoff - 1e-9
    total_length = requested_length + col("length")
    min_overlap = (1.5 * threshold - 1) * total_length + 1
    region_bigrams = explode_bigrams(regions, "region_name_norm").withColumn(
        "length", length("region_name_norm")
    )
    # A key is no longer than a name, so these window partitions are small.
    window = Window.partitionBy("country_name", "wanted_key", "length")
    rarest_bigrams = (
        explode_bigrams(wanted, "wanted_key")
        .transform(
            join_on,
            region_bigrams.groupBy(*blocking_keys).count(),
            ["country_name", "pair"],
        )
        .filter(2 * least(requested_length, "length") >= threshold * total_length)
        .withColumn("nth", row_number().over(window.orderBy(desc("count"), "pair")))
        .filter(col("nth") >= min_overlap)
    )
    padded_key = concat(lit("^"), "region_name_norm", lit("$"))
    overlap = size(
        F.filter(
            padded_bigrams("wanted_key"), lambda bigram: padded_key.contains(bigram)
        )
    )
    return (
        join_on(rarest_bigrams, region_bigrams, blocking_keys)
        .filter(overlap >= min_overlap)
        .select("country_name", "wanted_key", "region_name_norm")
        .distinct()
        .withColumn(
            "similarity", name_similarity(col("region_name_norm"), col("wanted_key"))
        )
        .filter(col("similarity") >= cutoff)
    )


def find_closest_data_region(choices: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the most similar `region_name_norm` with facts in any week, if it meets the threshold."""
    join_keys = ["country_name", "wanted_key"]
    requested = choices.select(*join_keys, lit([ALL_WEEKS]).alias("periods"))
    candidates = _find_candidate_regions(
        _flag_exact_matches(requested, cells), cells, MATCH_THRESHOLD
    )
    closest = first_per_group(
        candidates, join_keys, [desc("similarity"), desc("region_name_norm")]
    )
    return join_on(choices, closest, join_keys, "left")


def _flag_exact_matches(choices: DataFrame, cells: DataFrame) -> DataFrame:
    """Deduplicate choices and add `hit`: whether the requested key has facts in their periods."""
    cell_counts = cells.select(*CELL_KEYS, "fact_rows").withColumnRenamed(
        "region_name_norm", "wanted_key"
    )
    return materialize(
        choices.select(*CHOICE_KEYS)
        .distinct()
        .withColumn("period", explode_outer("periods"))
        .transform(
            join_on, cell_counts, ["country_name", "wanted_key", "period"], "left"
        )
        .groupBy(*CHOICE_KEYS)
        .agg(bool_or(all_not_null("wanted_key", "fact_rows")).alias("hit"))
    )


def _find_candidate_regions(
    flagged_choices: DataFrame, cells: DataFrame, cutoff: float
) -> DataFrame:
    """Return the exact match for each requested key, falling back to fuzzy matches."""
    exact_matches = flagged_choices.filter("hit").selectExpr(
        "country_name",
        "wanted_key",
        "wanted_key AS region_name_norm",
        "1D AS similarity",
    )
    regions = cells.filter(col("period") == ALL_WEEKS)
    unmatched = flagged_choices.filter(all_not_null("wanted_key") & ~col("hit"))
    return exact_matches.union(similar_regions(unmatched, regions, cutoff)).distinct()


def resolve_region(
    choices: DataFrame, cells: DataFrame, cutoff: float = MATCH_THRESHOLD
) -> DataFrame:
    """Resolve each choice to a slice of the data.

    `match_kind` is `exact` if the requested key has facts in the selected weeks, `fuzzy` if a
    similar key does, and otherwise `all` (the whole country). The most similar key is used, with
    ties going to the largest. Also adds `matched_key`, `matched_name`, `similarity` and
    `slice_rows`.
    """
    flagged_choices = _flag_exact_matches(choices, cells)
    requested_keys = flagged_choices.select("country_name", "wanted_key").distinct()
    # The whole country is the fallback candidate for every choice, with a null key and similarity.
    candidates = _find_candidate_regions(flagged_choices, cells, cutoff)
    candidates = candidates.unionByName(requested_keys, allowMissingColumns=True)
    matches = (
        join_on(flagged_choices, candidates, ["country_name", "wanted_key"])
        .withColumn("period", explode("periods"))
        .transform(join_on, cells, CELL_KEYS)
        .groupBy(*CHOICE_KEYS, col("region_name_norm").alias("matched_key"))
        .agg(
            F.min(when(all_not_null("similarity"), col("region_name_final"))).alias(
                "matched_name"
            ),
            F.max("similarity").alias("similarity"),
            F.sum("fact_rows").alias("slice_rows"),
        )
    )
    order = [desc_nulls_last("similarity"), desc("matched_key")]
    match_kind = (
        when(col("matched_key") == col("wanted_key"), "exact")
        .when(all_not_null("matched_key"), "fuzzy")
        .otherwise("all")
    )
    resolved = join_on(
        choices, first_per_group(matches, CHOICE_KEYS, order), CHOICE_KEYS, "left"
    )
    return resolved.withColumn("match_kind", match_kind).fillna({"slice_rows": 0})


def boundary_key_lookup(choices: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add `selected_name`: the last boundary, by position, that matches the requested key."""
    join_keys = ["country_name", "wanted_key"]
    keyed = boundaries.withColumn("wanted_key", match_key(col("boundary_name")))
    lookup = keyed.groupBy(*join_keys).agg(
        max_by("boundary_name", "position").alias("selected_name")
    )
    return reference_join(choices, lookup, join_keys)


def build_region_highlights(
    resolved: DataFrame, boundaries: DataFrame, id_column: str
) -> DataFrame:
    """Compute each boundary's map `value` per resolved choice: 0.1 if another is selected, else 1.

    The selection follows the requested region, even when the data came from a fuzzy match.
    """
    requested_key = when(col("match_kind") != "all", col("wanted_key")).alias(
        "wanted_key"
    )
    is_dimmed = col("boundary_name") != col("selected_name")
    names = boundaries.select("country_name", "position", "boundary_name")
    return (
        resolved.select(id_column, "country_name", requested_key)
        .transform(boundary_key_lookup, names)
        .transform(reference_join, names, ["country_name"], "inner")
        .withColumn("value", when(is_dimmed, 0.1).otherwise(1.0))
        .select(id_column, "position", "boundary_name", "value")
    )


def compute_boundary_coverage(boundaries: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each boundary's match (`exact`, `fuzzy` or `none`) and its counts over all weeks."""
    closest = find_closest_data_region(
        with_requested_region_key(boundaries, "boundary_name"), cells
    )
    is_all_weeks = col("period") == ALL_WEEKS
    matched_key = col("region_name_norm")
    region_stats = (
        cells.filter(matched_key.isNotNull())
        .groupBy(*REGION_KEYS)
        .agg(
            F.max(when(is_all_weeks, col("fact_rows"))).alias("fact_rows"),
            count_if(~is_all_weeks).alias("week_count"),
        )
    )
    match_kind = when(matched_key == col("wanted_key"), "exact").when(
        matched_key.isNotNull(), "fuzzy"
    )
    return join_on(closest, region_stats, REGION_KEYS, "left").select(
        *boundaries.columns,
        match_kind.otherwise("none").alias("match_kind"),
        matched_key.alias("matched_key"),
        coalesce("fact_rows", lit(0)).alias("fact_rows"),
        coalesce("week_count", lit(0)).alias("week_count"),
    )


def with_top_term(coverage: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the translation most often ranked first in each boundary's region, and its count."""
    stats = slices.compute_term_stats(
        slices.display_term(filter_rank_one(facts)), REGION_KEYS
    )
    top_terms = slices.get_most_frequent_term(stats, REGION_KEYS).toDF(
        "country_name", "matched_key", "top_term", "top_count"
    )
    joined = join_on(coverage, top_terms, ["country_name", "matched_key"], "left")
    return joined.fillna({"top_count": 0})


def covered_cells(chosen: DataFrame) -> DataFrame:
    """Return one row for each cell that a resolved choice covers."""
    cells = chosen.withColumnRenamed("matched_key", "region_name_norm")
    return cells.withColumn("period", explode("periods")).drop("periods")


def compute_selected_term_stats(
    facts: DataFrame, slice_cells: DataFrame, by: list[str]
) -> DataFrame:
    """Compute term stats for the slices keyed by `by`, given their cells and `translated` flags.

    Facts are pre-aggregated, or filtered to the requested weeks, before fanning out to slices.
    """

    def aggregate_by_cell(df: DataFrame) -> DataFrame:
        return df.groupBy(*CELL_KEYS, "term", "translate").agg(
            F.sum("count").alias("count"), F.max("standing").alias("standing")
        )

    def join_to_slices(df: DataFrame, cells: DataFrame) -> DataFrame:
        joined = lookup_join(df, cells, CELL_KEYS, "inner", null_safe=True)
        return slices.display_term(joined, col("translated"))

    region = col("region_name_norm")
    requested_cells = slice_cells.select(*CELL_KEYS, "translated", *by)
    is_all_weeks = col("period") == ALL_WEEKS
    weekly_cells = requested_cells.filter(~is_all_weeks).select(*CELL_KEYS)
    region_facts = facts.select(
        *REGION_KEYS,
        col("week").cast("string").alias("period"),
        "term",
        "translate",
        lit(1).cast("long").alias("count"),
        encode_rank_week(col("rank"), col("week")).alias("standing"),
    )
    country_facts = region_facts.withColumn(
        "region_name_norm", lit(None).cast("string")
    )
    weekly = bloom_prefilter(
        region_facts, weekly_cells.filter(region.isNotNull())
    ).union(
        aggregate_by_cell(
            bloom_prefilter(country_facts, weekly_cells.filter(region.isNull()))
        )
    )
    overall = aggregate_by_cell(
        region_facts.withColumn("period", lit(ALL_WEEKS))
    ).withColumn("region_name_norm", explode(array(region, lit(None))))
    overall_stats = join_to_slices(overall, requested_cells.filter(is_all_weeks))
    weekly_stats = join_to_slices(weekly, requested_cells.filter(~is_all_weeks))
    return slices.merge_term_stats(overall_stats.union(weekly_stats), by)


def regions_selected(
    facts: DataFrame, slice_cells: DataFrame, by: list[str]
) -> DataFrame:
    """Count distinct final region names with facts in each country-level slice keyed by `by`."""
    join_keys = ["country_name", "period"]
    names = explode_periods(facts).select(*join_keys, "region_name_final").distinct()
    country_cells = (
        slice_cells.filter(col("region_name_norm").isNull())
        .select(*join_keys, *by)
        .distinct()
    )
    return (
        lookup_join(names, country_cells, join_keys, "inner")
        .groupBy(*by)
        .agg(count_distinct("region_name_final").alias("regions_selected"))
    )
