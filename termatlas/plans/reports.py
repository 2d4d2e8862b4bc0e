"""Jobs that build the dashboard datasets for the global page, regional page and map layers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from termatlas.operators import leaderboard, selections, slices
from termatlas.operators.boundaries import boundary_names
from termatlas.operators.cleaning import attach_term_groups
from termatlas.operators.joins import join_on, reference_join
from termatlas.operators.word_clouds import (
    compute_phrase_frequencies,
    compute_word_frequencies,
)
from termatlas.plans.publishing import publish, publish_all
from termatlas.scratch import materialize
from termatlas.session import run_concurrently
from termatlas.sources import geojson

_SELECTION_KEYS = [*selections.CHOICE_KEYS, "translated"]
_SLICE_KEYS = ["country_name", "matched_key", "periods", "translated"]
_USAGE_FLAGS = ["shown", "in_cloud"]
_FACT_COLUMNS = [
    *slices.REGION_KEYS,
    "region_name_final",
    "term",
    "translate",
    "week",
    "rank",
]


def grouped_rank_one_counts(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the wide table's rank-one counts, including fan-out from the term group join."""
    counts = attach_term_groups(leaderboard.count_rank_one_terms(observations), groups)
    return counts.groupBy("country_name", "translate").agg(
        F.sum("count").alias("count")
    )


def write_global_report(
    observations: DataFrame,
    groups: DataFrame,
    output_dir: str,
    page_size: int = leaderboard.PAGE_SIZE,
) -> DataFrame:
    """Write sorted `final_terms` and `term_reach`; write and return the paginated `leaderboard`."""

    def write_leaderboard() -> DataFrame:
        rankings = leaderboard.country_leaderboard(
            grouped_rank_one_counts(observations, groups)
        )
        return publish(
            leaderboard.paginate(rankings, page_size), f"{output_dir}/leaderboard"
        )

    def write_final_terms() -> None:
        term_labels = leaderboard.map_translations_to_groups(observations, groups)
        publish(
            leaderboard.get_sorted_options(term_labels, "final_term"),
            f"{output_dir}/final_terms",
        )

    def write_term_reach() -> None:
        publish(
            leaderboard.term_reach_by_country(observations, groups),
            f"{output_dir}/term_reach",
        )

    spark = observations.sparkSession
    return run_concurrently(
        spark, write_leaderboard, write_final_terms, write_term_reach
    )[0]


def write_regional_report(
    requests: DataFrame,
    facts: DataFrame,
    boundaries: DataFrame,
    countries: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the regional report from ranked facts and return each request's metrics and top term.

    Identical requests are deduplicated into one selection, and selections that resolve to the same
    rows share a slice. The `requests` output maps each request to its `selection_id` and
    `slice_id`. `map_values` is written per selection, and `rank_tables` and `word_weights` per
    slice. Countries without boundaries are excluded from these three outputs.
    """
    facts, boundaries, valid_requests = _prepare_requests(requests, facts, boundaries)
    resolved = _resolve_selections(valid_requests, facts)

    cells = _get_covered_cells(resolved, countries)
    keys = ["slice_id"]
    map_values = selections.build_region_highlights(
        resolved, boundaries, "selection_id"
    )
    stats, region_counts, _ = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            selections.compute_selected_term_stats(
                facts, cells, [*keys, *_USAGE_FLAGS]
            ),
            "zstd",
        ),
        lambda: materialize(selections.regions_selected(facts, cells, keys)),
        partial(publish, map_values, f"{output_dir}/map_values"),
    )

    display_stats = stats.filter("shown")
    slice_metrics = (
        slices.count_distinct_terms(display_stats, keys)
        .join(slices.get_most_frequent_term(display_stats, keys), keys, "left")
        .join(region_counts, keys, "left")
    )
    request_metrics = join_on(
        valid_requests, resolved.join(slice_metrics, keys, "left"), _SELECTION_KEYS
    )
    all_requests = requests.select("request_id").join(
        request_metrics, "request_id", "left"
    )
    reports = {
        "requests": _fill_metric_defaults(all_requests),
        "rank_tables": slices.get_best_term_ranks(display_stats, keys),
        "word_weights": compute_word_frequencies(
            stats.filter("in_cloud"), keys, stop_words
        ),
    }
    return publish_all(reports, output_dir)["requests"].drop("selection_id", "slice_id")


def build_request_word_clouds(
    requests: DataFrame,
    facts: DataFrame,
    boundaries: DataFrame,
    countries: DataFrame,
    stop_words: DataFrame,
) -> DataFrame:
    """Compute word and phrase frequencies for each request's selected weeks and region.

    Each word cloud is computed once and shared by all requests that resolve to the same rows.
    """
    facts, _, valid_requests = _prepare_requests(requests, facts, boundaries)
    resolved = _resolve_selections(valid_requests, facts)
    keys = ["slice_id"]
    cells = _get_covered_cells(resolved, countries).filter("in_cloud")
    stats = selections.compute_selected_term_stats(facts, cells, keys)
    request_slices = join_on(valid_requests, resolved, _SELECTION_KEYS).select(
        "request_id", *keys
    )
    return join_on(
        request_slices, compute_phrase_frequencies(stats, keys, stop_words), keys
    ).drop(*keys)


def write_boundary_report(boundary_files: DataFrame, output_dir: str) -> DataFrame:
    """Write `unreadable_files` and return each boundary with its bounding box."""
    publish(
        geojson.find_unreadable_files(boundary_files), f"{output_dir}/unreadable_files"
    )
    boundaries = geojson.with_extent(geojson.scan_boundaries(boundary_files))
    return boundaries.drop("properties", "geometry")


def export_map_layers(
    facts: DataFrame, boundaries: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite `map_layers` with each country's boundaries and top terms, then read them back."""
    spark = facts.sparkSession
    layers_dir = f"{output_dir}/map_layers"
    facts, boundaries = run_concurrently(
        spark,
        lambda: materialize(facts.select(*_FACT_COLUMNS)),
        lambda: materialize(boundaries),
    )
    coverage = selections.compute_boundary_coverage(
        boundaries, selections.aggregate_region_cells(facts)
    )
    geojson.write_map_layers(selections.with_top_term(coverage, facts), layers_dir)
    return geojson.with_extent(geojson.read_map_layers(spark, layers_dir)).select(
        "country_name",
        "position",
        "boundary_name",
        "top_term",
        "top_count",
        "point_count",
    )


def _prepare_requests(
    requests: DataFrame, facts: DataFrame, boundaries: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return materialized facts, boundary names and normalized requests for countries with maps."""
    facts, names = run_concurrently(
        facts.sparkSession,
        partial(materialize, facts.select(*_FACT_COLUMNS), "zstd"),
        partial(boundary_names, boundaries),
    )
    valid_requests = reference_join(requests, names, ["country_name"], "left_semi")
    return (
        facts,
        names,
        selections.normalize_requests(valid_requests).fillna({"translated": True}),
    )


def _resolve_selections(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate requests into selections and resolve their regions.

    `selection_id` and `slice_id` are the lowest `request_id` in the selection and slice.
    """
    min_request_id = F.min("request_id").alias("selection_id")
    distinct_selections, cells = run_concurrently(
        facts.sparkSession,
        lambda: materialize(requests.groupBy(*_SELECTION_KEYS).agg(min_request_id)),
        lambda: selections.aggregate_region_cells(facts),
    )
    resolved = materialize(selections.resolve_region(distinct_selections, cells))
    slice_ids = resolved.groupBy(*_SLICE_KEYS).agg(
        F.min("selection_id").alias("slice_id")
    )
    return materialize(join_on(resolved, slice_ids, _SLICE_KEYS))


def _get_covered_cells(resolved: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each slice's cells in its display (`shown`) and word cloud (`in_cloud`) languages."""
    display_translated = col("translated")
    cloud_translated = col("cloud_translated")
    language = col("language")
    distinct_slices = resolved.filter(col("selection_id") == col("slice_id")).select(
        "slice_id", *_SLICE_KEYS
    )
    return materialize(
        slices.with_cloud_language(distinct_slices, countries, display_translated)
        .withColumn(
            "language",
            explode(array_distinct(array(display_translated, cloud_translated))),
        )
        .withColumns(
            {
                "shown": language == display_translated,
                "in_cloud": language == cloud_translated,
            }
        )
        .withColumn("translated", language)
        .transform(selections.covered_cells)
    )


def _fill_metric_defaults(request_metrics: DataFrame) -> DataFrame:
    """Fill in default counts for empty slices and mark countries without a map as `no_map`."""
    match_kind = col("match_kind")
    default_count = when(match_kind.isNotNull(), 0)
    return request_metrics.select(
        "request_id",
        "selection_id",
        "slice_id",
        coalesce(match_kind, lit("no_map")).alias("match_kind"),
        coalesce("rank_one_terms", default_count).alias("rank_one_terms"),
        coalesce("ranked_terms", default_count).alias("ranked_terms"),
        coalesce(when(match_kind != "all", 1), "regions_selected", default_count).alias(
            "regions_selected"
        ),
        col("display_term").alias("top_term"),
        col("count").alias("top_count"),
    )
