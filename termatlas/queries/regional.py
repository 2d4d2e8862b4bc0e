"""Regional queries: metrics per country and region, and results for dashboard requests."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import selections, slices, word_clouds
from termatlas.operators.boundaries import boundary_names
from termatlas.operators.slices import SLICE_KEYS
from termatlas.plans import reports
from termatlas.queries.cleaning import CLEAN_TRENDS_SQL, match_key_sql
from termatlas.queries.shared import get_boundaries, get_ranked_facts
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs

_SLICE_KEYS_SQL = ", ".join(SLICE_KEYS)


def ranked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct top-five observations with match keys, the input to all regional metrics."""
    return get_ranked_facts(Inputs(spark, data_dir))


RANKED_FACTS_SQL = f"""
SELECT DISTINCT country_name, country_code, region_name, term, translate, week, refresh_date, score,
       rank, region_name_final, {match_key_sql("region_name_final")} AS region_name_norm
FROM ({CLEAN_TRENDS_SQL})
WHERE rank BETWEEN 1 AND 5
  AND COLUMNS(['country_name', 'country_code', 'region_name', 'term']) IS NOT NULL
"""
SLICED_FACTS_SQL = f"""
SELECT *, CASE WHEN translated THEN translate ELSE term END AS display_term
FROM (
    SELECT *, unnest([true, false]) AS translated
    FROM (
        SELECT * REPLACE (unnest([region_name_norm, NULL]) AS region_name_norm)
        FROM ({RANKED_FACTS_SQL})
    )
)
"""


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rank-one terms, ranked terms and regions for each country and region."""
    return slices.compute_slice_metrics(ranked_facts(spark, data_dir))


SLICE_METRICS_SQL = f"""
SELECT {_SLICE_KEYS_SQL}, count(DISTINCT display_term) FILTER (rank = 1) AS rank_one_terms,
       count(DISTINCT display_term) AS ranked_terms,
       if(region_name_norm IS NULL, count(DISTINCT region_name_final), 1) AS regions_selected,
       count(*) AS fact_rows
FROM ({SLICED_FACTS_SQL}) GROUP BY {_SLICE_KEYS_SQL}
"""


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's top-five appearances per country and region."""
    return slices.compute_term_frequencies(
        slices.compute_slice_term_stats(ranked_facts(spark, data_dir)), SLICE_KEYS
    )


TERM_FREQUENCIES_SQL = f"""
SELECT {_SLICE_KEYS_SQL}, display_term, count(*) AS count
FROM ({SLICED_FACTS_SQL}) WHERE display_term IS NOT NULL GROUP BY ALL
"""


def most_frequent_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent top-five term per country and region."""
    return slices.get_most_frequent_term(
        slices.compute_slice_term_stats(ranked_facts(spark, data_dir)), SLICE_KEYS
    )


MOST_FREQUENT_TERM_SQL = f"""
SELECT * FROM ({TERM_FREQUENCIES_SQL})
QUALIFY 1 = row_number() OVER (PARTITION BY {_SLICE_KEYS_SQL} ORDER BY count DESC, display_term)
"""


def best_term_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's best rank and popularity score per country and region."""
    return slices.get_best_term_ranks(
        slices.compute_slice_term_stats(ranked_facts(spark, data_dir)), SLICE_KEYS
    )


BEST_TERM_RANKS_SQL = f"""
SELECT {_SLICE_KEYS_SQL}, display_term, rank, week, (6 - rank) * 20 AS popularity
FROM ({SLICED_FACTS_SQL})
QUALIFY 1 = row_number() OVER (
    PARTITION BY {_SLICE_KEYS_SQL}, display_term ORDER BY rank, week DESC NULLS LAST)
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word cloud weights for the 200 most frequent words per country and region."""
    inputs = Inputs(spark, data_dir)
    return word_clouds.compute_word_frequencies(
        _get_cloud_term_stats(inputs), SLICE_KEYS, inputs["stop_words"]
    )


WORD_FREQUENCIES_SQL = rf"""
WITH tokens AS (
    SELECT {_SLICE_KEYS_SQL}, unnest(regexp_extract_all(
        if(NOT translated AND latin_script, term, translate), '[\pL\pN_'']+')) AS token
    FROM ({SLICED_FACTS_SQL}) LEFT JOIN country_reference USING (country_name)
), words AS (
    SELECT {_SLICE_KEYS_SQL}, regexp_replace(lower(ltrim(token, '''')), '''s$', '') AS word, count(*) AS uses
    FROM tokens
    WHERE NOT regexp_full_match(word, '\p{{Nd}}*') AND word NOT IN (FROM stop_words)
    GROUP BY ALL
), folded AS (
    SELECT w.country_name, w.region_name_norm, w.translated, coalesce(s.word, w.word) AS word,
           sum(w.uses)::BIGINT AS count
    FROM words w LEFT JOIN words s
      ON w.country_name = s.country_name AND w.translated = s.translated
     AND w.region_name_norm IS NOT DISTINCT FROM s.region_name_norm
     AND w.word = if(s.word LIKE '%s', NULL, s.word || 's')
    GROUP BY ALL
)
SELECT *, count / max(count) OVER (PARTITION BY {_SLICE_KEYS_SQL}) AS weight FROM folded
QUALIFY row_number() OVER (PARTITION BY {_SLICE_KEYS_SQL} ORDER BY count DESC, word) <= 200
"""


def word_cloud_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word cloud entries, including bigram collocations, in their most common casing."""
    inputs = Inputs(spark, data_dir)
    return word_clouds.compute_phrase_frequencies(
        _get_cloud_term_stats(inputs), SLICE_KEYS, inputs["stop_words"]
    )


def closest_data_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar region in the data for each request, ignoring its week filter."""
    inputs = Inputs(spark, data_dir)
    requests_df = selections.with_requested_region_key(inputs["dashboard_requests"])
    matches_df = selections.find_closest_data_region(
        requests_df, selections.aggregate_region_cells(get_ranked_facts(inputs))
    )
    return matches_df.select(
        "request_id", "wanted_key", "region_name_norm", "similarity"
    )


def resolve_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a slice by exact key, then fuzzy match, then country fallback."""
    return _resolve_requests(Inputs(spark, data_dir)).select(
        "request_id",
        "match_kind",
        "matched_key",
        "matched_name",
        "similarity",
        "slice_rows",
    )


def region_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map highlight values for the boundaries in each request's country."""
    inputs = Inputs(spark, data_dir)
    boundaries_df = boundary_names(get_boundaries(inputs))
    return selections.build_region_highlights(
        _resolve_requests(inputs), boundaries_df, "request_id"
    )


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regional report and return each request's key metrics and most frequent term."""
    inputs = Inputs(spark, data_dir)
    return reports.write_regional_report(
        inputs["dashboard_requests"],
        get_ranked_facts(inputs),
        get_boundaries(inputs),
        inputs["country_reference"],
        inputs["stop_words"],
        create_temp_folder(spark, "regional"),
    )


def request_word_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word cloud, including phrases, for each request's selected weeks and region."""
    inputs = Inputs(spark, data_dir)
    lookups = get_boundaries(inputs), inputs["country_reference"], inputs["stop_words"]
    return reports.build_request_word_clouds(
        inputs["dashboard_requests"], get_ranked_facts(inputs), *lookups
    )


def _get_cloud_term_stats(inputs: Inputs) -> DataFrame:
    return slices.compute_slice_term_stats(
        get_ranked_facts(inputs), inputs["country_reference"]
    )


def _resolve_requests(inputs: Inputs) -> DataFrame:
    requests_df = selections.normalize_requests(inputs["dashboard_requests"])
    return selections.resolve_region(
        requests_df, selections.aggregate_region_cells(get_ranked_facts(inputs))
    )
