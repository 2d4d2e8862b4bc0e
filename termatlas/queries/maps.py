"""Map queries: region-to-boundary matching, coverage, alias maintenance and layer export."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import boundaries, selections
from termatlas.plans import reports
from termatlas.queries.cleaning import (
    CLEAN_REGION_NAMES_SQL,
    match_key_sql,
    alias_lookup_sql,
    remove_whitespace_sql,
)
from termatlas.queries.ingestion import BOUNDARY_FEATURES_SQL
from termatlas.queries.shared import (
    get_boundaries,
    get_ranked_facts,
    get_region_name_map,
)
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs

COUNTRY_BOUNDARIES_SQL = (
    f"FROM ({BOUNDARY_FEATURES_SQL}) JOIN country_reference USING (iso3)"
)


def best_boundary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each final region name to the most similar boundary name in its country."""
    inputs = Inputs(spark, data_dir)
    return boundaries.best_boundary_match(
        get_region_name_map(inputs), get_boundaries(inputs)
    )


def poor_region_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region names that need an alias because no boundary name is similar enough."""
    return boundaries.poor_region_matches(best_boundary_match(spark, data_dir))


def poor_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poorly matched region names per country."""
    return boundaries.poor_match_counts(poor_region_matches(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a boundary for each poorly matched region name using alternate boundary names."""
    country_boundaries = get_boundaries(Inputs(spark, data_dir))
    return boundaries.alias_suggestions(
        poor_region_matches(spark, data_dir), country_boundaries
    )


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which aliases match, which miss due to whitespace and which map to no boundary."""
    inputs = Inputs(spark, data_dir)
    aliases = inputs["region_aliases"]
    return boundaries.alias_audit(
        get_region_name_map(inputs), aliases, get_boundaries(inputs)
    )


ALIAS_AUDIT_SQL = f"""
WITH maps AS (
    SELECT country_name, list(match_name) AS names FROM ({COUNTRY_BOUNDARIES_SQL}) GROUP BY ALL
), picks AS (
    SELECT n.row_count, maps.names, {alias_lookup_sql("n.region_name_cleaned")} AS literal,
           {alias_lookup_sql(remove_whitespace_sql("n.region_name_cleaned"))} AS compact
    FROM ({CLEAN_REGION_NAMES_SQL}) n LEFT JOIN maps USING (country_name)
)
SELECT r.alias, r.country_name, r.canonical,
       (SELECT coalesce(sum(row_count), 0) FROM picks WHERE literal IS NOT DISTINCT FROM r
       )::BIGINT AS literal_rows,
       (SELECT coalesce(sum(row_count), 0) FROM picks WHERE compact IS NOT DISTINCT FROM r
       )::BIGINT AS compact_rows,
       (SELECT coalesce(sum(row_count), 0) FROM picks WHERE compact IS NOT DISTINCT FROM r
        AND NOT list_contains(names, {remove_whitespace_sql("compact.canonical")}))::BIGINT AS off_map_rows
FROM region_aliases r
"""


def boundary_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the boundary for each request's country and region, or null if none matches."""
    inputs = Inputs(spark, data_dir)
    requests = selections.with_requested_region_key(inputs["dashboard_requests"])
    names = boundaries.boundary_names(get_boundaries(inputs))
    matches = selections.boundary_key_lookup(requests, names)
    return matches.select("request_id", "wanted_key", "selected_name")


BOUNDARY_KEY_LOOKUP_SQL = f"""
SELECT request_id, wanted_key, arg_max(boundary_name, position) AS selected_name
FROM (
    SELECT *, if(region <> 'All Regions', {match_key_sql("region")}, NULL) AS wanted_key
    FROM dashboard_requests
) r
LEFT JOIN ({COUNTRY_BOUNDARIES_SQL}) b
  ON r.country_name = b.country_name AND wanted_key = {match_key_sql("boundary_name")}
GROUP BY request_id, wanted_key
"""


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each boundary has an exact match, a fuzzy match or no match in the data."""
    inputs = Inputs(spark, data_dir)
    names = boundaries.boundary_names(get_boundaries(inputs))
    return selections.compute_boundary_coverage(
        names, selections.aggregate_region_cells(get_ranked_facts(inputs))
    )


def map_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a GeoJSON layer per country with each boundary's top term, then read it back."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "layers")
    return reports.export_map_layers(
        get_ranked_facts(inputs), get_boundaries(inputs), output_dir
    )
