"""Cleaning queries for dates, region names, match keys, term groups and country codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from termatlas.functions.names import ADMIN_WORDS
from termatlas.operators import cleaning
from termatlas.plans import clean
from termatlas.queries.shared import get_boundaries, get_region_name_map
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs


def date_sql(text: str) -> str:
    """Build SQL that parses a year-month-day string as a date, or null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"""


def remove_whitespace_sql(name: str) -> str:
    """Build SQL that removes all whitespace from a name."""
    return rf"regexp_replace({name}, '[\p{{Z}}\x09-\x0d\x1c-\x1f\x85]', '', 'g')"


def match_key_sql(name: str) -> str:
    """Build SQL that normalizes a name into a match key.

    Handles accents, but not Unicode compatibility forms such as ligatures.
    """
    return f"lower(regexp_replace(strip_accents(coalesce({name}, '')), '[^A-Za-z0-9_]', '', 'g'))"


def alias_lookup_sql(lookup_key: str) -> str:
    """Build a subquery returning the alias row for `lookup_key` and outer row `n` as a struct."""
    return f"""(SELECT a FROM region_aliases a
        WHERE a.alias = {lookup_key} AND (a.country_name = n.country_name OR a.country_name IS NULL)
        ORDER BY a.country_name NULLS LAST LIMIT 1)"""


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `week` and `refresh_date`, setting invalid dates to null without dropping rows."""
    return cleaning.coerce_dates(Inputs(spark, data_dir)["observations"])


COERCE_DATES_SQL = f"""
SELECT * REPLACE ({date_sql("week")} AS week, {date_sql("refresh_date")} AS refresh_date)
FROM observations
"""


def clean_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw region name with its cleaned name, final name and row count."""
    return get_region_name_map(Inputs(spark, data_dir))


# DuckDB's word boundaries are ASCII-only, so first delimit each word with control characters.
_MARKED_ADMIN_WORDS = "|".join(word.replace(" ", r"\x02 \x01") for word in ADMIN_WORDS)
CLEAN_REGION_NAMES_SQL = rf"""
SELECT country_name, region_name, region_name_cleaned,
       {remove_whitespace_sql("coalesce(picked.canonical, region_name_cleaned)")} AS region_name_final,
       row_count
FROM (
    SELECT *, {alias_lookup_sql("n.region_name_cleaned")} AS picked
    FROM (
        SELECT country_name, region_name, count(*) AS row_count,
               region_name
                   .regexp_replace('([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g')
                   .regexp_replace('\x01({_MARKED_ADMIN_WORDS})\x02', '', 'gi')
                   .regexp_replace('[\x01\x02]', '', 'g')
                   .regexp_replace('\\s+', '', 'g') AS region_name_cleaned
        FROM observations GROUP BY country_name, region_name
    ) n
)
"""


def clean_region_names_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean region names, ignoring their whitespace in alias lookups, and flag changed results."""
    inputs = Inputs(spark, data_dir)
    return cleaning.compare_alias_modes(
        inputs["observations"], inputs["region_aliases"]
    )


CLEAN_REGION_NAMES_COMPACT_SQL = f"""
SELECT country_name, region_name, region_name_cleaned, compact_name AS region_name_final,
       compact_name IS DISTINCT FROM literal_name AS changed, row_count
FROM (
    SELECT *, region_name_final AS literal_name,
           {remove_whitespace_sql("coalesce(picked.canonical, region_name_cleaned)")} AS compact_name
    FROM (
        SELECT *, {alias_lookup_sql(remove_whitespace_sql("n.region_name_cleaned"))} AS picked
        FROM ({CLEAN_REGION_NAMES_SQL}) n
    )
)
"""


def clean_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with parsed dates and cleaned and final region names."""
    inputs = Inputs(spark, data_dir)
    return cleaning.clean_trends(inputs["observations"], inputs["region_aliases"])


CLEAN_TRENDS_SQL = f"""
SELECT o.*, n.region_name_cleaned, n.region_name_final
FROM ({COERCE_DATES_SQL}) o
JOIN ({CLEAN_REGION_NAMES_SQL}) n
  ON o.country_name IS NOT DISTINCT FROM n.country_name
 AND o.region_name IS NOT DISTINCT FROM n.region_name
"""


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, audit and export observations as CSV, then return the rows read from the export."""
    inputs = Inputs(spark, data_dir)
    return clean.clean_and_export(
        inputs["observations"],
        inputs["region_aliases"],
        inputs["country_reference"],
        get_boundaries(inputs),
        create_temp_folder(spark, "clean"),
    )


CLEAN_EXPORT_SQL = f"""
SELECT nullif(COLUMNS('^(country_name|country_code|region_name|region_code|term|translate)$'), ''),
       week, refresh_date, score, rank, nullif(COLUMNS('^region_name_'), '')
FROM ({CLEAN_TRENDS_SQL})
"""


def region_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each final region name with a match key that ignores case, accents and whitespace."""
    grouped_names = get_region_name_map(Inputs(spark, data_dir)).groupBy(
        "region_name_final"
    )
    keyed_names = cleaning.add_region_match_key(
        grouped_names.agg(F.sum("row_count").alias("row_count"))
    )
    return keyed_names.select("region_name_final", "region_name_norm", "row_count")


REGION_MATCH_KEYS_SQL = f"""
SELECT region_name_final, {match_key_sql("region_name_final")} AS region_name_norm,
       sum(row_count)::BIGINT AS row_count
FROM ({CLEAN_REGION_NAMES_SQL}) GROUP BY region_name_final
"""


def attach_term_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the term group label to each observation, falling back to its translation."""
    inputs = Inputs(spark, data_dir)
    return cleaning.attach_term_groups(inputs["observations"], inputs["term_groups"])


def with_term_groups_sql(source_sql: str) -> str:
    """Build SQL that adds `normalized_term` and `final_term` to the result of `source_sql`."""
    return f"""
    SELECT o.*, g.normalized_term, coalesce(g.normalized_term, o.translate) AS final_term
    FROM ({source_sql}) o LEFT JOIN term_groups g ON o.translate IS NOT DISTINCT FROM g.translate
    """


ATTACH_TERM_GROUPS_SQL = with_term_groups_sql("SELECT * FROM observations")


def attach_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ISO3 code of each observed country, both by name and by country code."""
    inputs = Inputs(spark, data_dir)
    countries = inputs["country_reference"]
    return (
        inputs["observations"]
        .groupBy("country_name", "country_code")
        .agg(count("*").alias("row_count"))
        .transform(cleaning.attach_iso3, countries, "country_name", "iso3_by_name")
        .transform(cleaning.attach_iso3, countries, "country_code", "iso3_by_code")
        .select(
            "country_name", "country_code", "iso3_by_name", "iso3_by_code", "row_count"
        )
    )


ATTACH_ISO3_SQL = """
SELECT o.country_name, o.country_code, n.iso3 AS iso3_by_name, c.iso3 AS iso3_by_code,
       count(*) AS row_count
FROM observations o
LEFT JOIN country_reference n ON o.country_name = n.country_name
LEFT JOIN country_reference c ON o.country_code = c.country_code
GROUP BY ALL
"""
