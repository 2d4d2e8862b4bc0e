"""Match the dataset's region names against map boundary names to help maintain the aliases.

All operators start from `region_name_map`, so cost scales with distinct names rather than rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    bround,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    min_by,
    sort_array,
    split,
    when,
)

from termatlas.functions.names import match_key, remove_whitespace
from termatlas.functions.similarity import find_best_match
from termatlas.operators.cleaning import AliasMode, resolve_alias
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import join_on, reference_join, spread
from termatlas.scratch import materialize

MATCH_THRESHOLD = 0.8
# Placeholder that boundary documents use for a missing property value.
_MISSING_VALUE = "NA"


def country_boundaries(boundaries: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the boundaries of each country in `countries`, with its name and code."""
    country_lookup = countries.select("iso3", "country_name", "country_code")
    return reference_join(boundaries, country_lookup, ["iso3"], "inner")


def boundary_names(boundaries: DataFrame) -> DataFrame:
    """Materialize boundary names by country and `position` so documents are parsed only once."""
    return materialize(boundaries.select("country_name", "position", "boundary_name"))


def best_boundary_match(regions: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Find the most similar boundary name in the same country for each distinct final region name.

    Each country's boundary names are joined as one array to avoid shuffling pairs. A name with an
    exact match in that array is compared only with itself.
    """
    keys = ["country_name", "region_name_final"]
    name = col("region_name_final")
    names = regions.select(*keys).distinct().filter(all_not_null(*keys))
    has_exact_match = array_contains("match_names", name)
    candidates = when(has_exact_match, array(name)).otherwise(col("match_names"))
    return (
        join_on(names, _boundary_names_by_country(boundaries), ["country_name"])
        .transform(spread)
        .select(*keys, find_best_match(name, candidates).alias("match"))
        .select(*keys, "match.*")
    )


def poor_region_matches(
    matches: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return the best matches with similarity below `threshold`. These names need an alias."""
    return matches.filter(col("similarity") < threshold).select(
        col("country_name").alias("country"),
        col("region_name_final").alias("region_in_dataset"),
        col("best_match").alias("geojson_best_match"),
        bround("similarity", 3).alias("similarity_score"),
    )


def poor_match_counts(poor_matches: DataFrame) -> DataFrame:
    """Count low-similarity names per country, omitting countries that have none."""
    return poor_matches.groupBy("country").agg(count("*").alias("low_similarity_count"))


def alias_audit(
    name_map: DataFrame, aliases: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count the rows each alias matches per mode, and those it maps to an unknown boundary name."""
    resolved = resolve_alias(name_map, aliases, AliasMode.LITERAL).withColumnRenamed(
        "picked", "literal"
    )
    resolved = resolve_alias(resolved, aliases, AliasMode.COMPACT).withColumnRenamed(
        "picked", "compact"
    )
    canonical_name = remove_whitespace(col("compact.canonical"))
    resolved = join_on(
        resolved, _boundary_names_by_country(boundaries), ["country_name"], "left"
    ).withColumn("off_map", ~array_contains("match_names", canonical_name))

    row_count = col("row_count")
    is_compact = col("mode") == "compact"
    usage = (
        resolved.unpivot(
            ["row_count", "off_map"], ["literal", "compact"], "mode", "picked"
        )
        .filter(all_not_null("picked"))
        .groupBy("picked.alias", "picked.country_name")
        .agg(
            F.sum(when(~is_compact, row_count)).alias("literal_rows"),
            F.sum(when(is_compact, row_count)).alias("compact_rows"),
            F.sum(when(is_compact & col("off_map"), row_count)).alias("off_map_rows"),
        )
    )
    all_aliases = aliases.select("alias", "country_name", "canonical")
    return join_on(all_aliases, usage, ["alias", "country_name"], "left").fillna(0)


def alias_suggestions(poor_matches: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For each poor match, suggest the first boundary with a matching primary or alternate name."""
    alternate_names = split(
        concat_ws("|", "properties.VARNAME_1", "properties.NL_NAME_1"), r"\|"
    )
    known_names = array_append(
        array_remove(alternate_names, _MISSING_VALUE), col("boundary_name")
    )
    suggestions = (
        boundaries.withColumn("known_name", explode(known_names))
        .withColumn("key", match_key(col("known_name")))
        .filter(col("key") != "")
        .groupBy(col("country_name").alias("country"), "key")
        .agg(
            min_by("boundary_name", "position").alias("suggestion"),
            count_distinct("position").alias("candidates"),
        )
    )
    names = poor_matches.select(
        "country", "region_in_dataset", match_key(col("region_in_dataset")).alias("key")
    )
    return (
        join_on(names, suggestions, ["country", "key"], "left")
        .drop("key")
        .fillna({"candidates": 0})
    )


def _boundary_names_by_country(boundaries: DataFrame) -> DataFrame:
    """Collect sorted boundary names per country. Each array comes from one document, so is bounded."""
    names = sort_array(collect_set("match_name"))
    return boundaries.groupBy("country_name").agg(names.alias("match_names"))
