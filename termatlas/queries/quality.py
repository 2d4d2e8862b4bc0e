"""Data quality checks for missing values, dates, codes, keys, translations and charts."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import audits, charts, keys, star
from termatlas.plans import clean
from termatlas.queries.cleaning import CLEAN_TRENDS_SQL, COERCE_DATES_SQL, date_sql
from termatlas.queries.shared import get_load_inputs
from termatlas.queries.warehouse import (
    DIM_COUNTRIES_SQL,
    DIM_REGIONS_SQL,
    DIM_TERMS_SQL,
)
from termatlas.schemas import DIMENSIONS
from termatlas.scratch import create_temp_folder
from termatlas.sources.extracts import split_document_lines, parse_lines
from termatlas.sources.inputs import Inputs


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations."""
    return audits.row_count(Inputs(spark, data_dir)["observations"])


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM observations"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after cleaning."""
    inputs = Inputs(spark, data_dir)
    return audits.cleaning_null_profile(
        inputs["observations"], inputs["region_aliases"]
    )


def missing_values_sql(source_sql: str) -> str:
    """Build SQL that counts missing values per column in the result of `source_sql`."""
    return f"""
    SELECT column_name, total_rows - filled AS missing, total_rows
    FROM (
        SELECT count(*) AS total_rows, count(COLUMNS(*))
        FROM (SELECT * REPLACE (nullif(score, 'NaN'::DOUBLE) AS score) FROM ({source_sql}))
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))
    """


NULL_PROFILE_SQL = f"""
SELECT 'raw' AS stage, * FROM ({missing_values_sql("FROM observations")})
UNION ALL
SELECT 'cleaned', * FROM ({missing_values_sql(CLEAN_TRENDS_SQL)})
"""


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each date column is fully valid, with its count of invalid values."""
    return audits.date_validity(Inputs(spark, data_dir)["observations"])


DATE_VALIDITY_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) = count({date_sql(column)}) AS valid,
           count(*) - count({date_sql(column)}) AS invalid_count,
           count(*) - count({column}) AS missing_count
    FROM observations
    """ for column in ("week", "refresh_date"))


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, record position and raw text of each invalid date in the input CSVs."""
    lines_df = split_document_lines(
        Inputs(spark, data_dir)["csv_files"], accepted_only=True
    )
    return audits.locate_invalid_dates(parse_lines(lines_df), gapless=True)


def country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct country name and code to help identify unexpected values."""
    return audits.distinct_values(Inputs(spark, data_dir)["observations"])


COUNTRY_VALUES_SQL = """
SELECT 'country_name' AS column_name, country_name AS value, count(*) AS row_count
FROM observations GROUP BY country_name
UNION ALL
SELECT 'country_code', country_code, count(*) FROM observations GROUP BY country_code
"""


def country_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose country code does not match the reference code for their country name."""
    inputs = Inputs(spark, data_dir)
    codes_df = inputs["observations"].select(*audits.COUNTRY_COLUMNS)
    return audits.country_code_mismatches(codes_df, inputs["country_reference"])


COUNTRY_CODE_MISMATCHES_SQL = """
SELECT o.country_name, o.country_code, r.country_code AS country_code_ref
FROM observations o LEFT JOIN country_reference r ON o.country_name = r.country_name
WHERE (o.country_code = r.country_code) IS NOT TRUE
"""


def region_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose region code does not start with their country code."""
    return audits.region_code_mismatches(Inputs(spark, data_dir)["observations"])


REGION_CODE_MISMATCHES_SQL = """
SELECT * FROM observations WHERE (left(region_code, 2) = country_code) IS NOT TRUE
"""


def raw_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all raw-data checks, write the failing rows and return the findings per check."""
    inputs = Inputs(spark, data_dir)
    output_folder = create_temp_folder(spark, "audit")
    return clean.write_raw_audit_report(
        inputs["observations"], inputs["country_reference"], output_folder
    )


RAW_AUDIT_REPORT_SQL = f"""
SELECT *, (SELECT count(*) FROM observations) AS total_rows
FROM (
    SELECT 'missing' AS check_name, column_name, missing AS findings
    FROM ({missing_values_sql("FROM observations")})
    UNION ALL SELECT 'invalid_date', column_name, invalid_count FROM ({DATE_VALIDITY_SQL})
    UNION ALL SELECT 'distinct_values', 'country_name', count(DISTINCT [country_name])
    FROM observations
    UNION ALL SELECT 'distinct_values', 'country_code', count(DISTINCT [country_code])
    FROM observations
    UNION ALL SELECT 'country_mismatch', 'country_code', count(*)
    FROM ({COUNTRY_CODE_MISMATCHES_SQL})
    UNION ALL SELECT 'region_mismatch', 'region_code', count(*) FROM ({REGION_CODE_MISMATCHES_SQL})
)
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate dimension keys that would fail a strict load."""
    dimension_versions = star.build_dimension_versions(
        *get_load_inputs(Inputs(spark, data_dir))
    )
    return keys.bad_dimension_keys(dimension_versions)


PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT table_name, country_code, region_name, term, count(*) AS versions, null_key
FROM (
    SELECT 'countries' AS table_name, country_code, country_code IS NULL AS null_key
    FROM ({DIM_COUNTRIES_SQL})
    UNION ALL BY NAME
    SELECT 'regions' AS table_name, country_code, region_name,
           country_code IS NULL OR region_name IS NULL AS null_key
    FROM ({DIM_REGIONS_SQL})
    UNION ALL BY NAME
    SELECT 'terms' AS table_name, term, term IS NULL AS null_key FROM ({DIM_TERMS_SQL})
) GROUP BY ALL HAVING null_key OR versions > 1
"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows that reference a country, region or term that has not been loaded."""
    inputs = Inputs(spark, data_dir)
    parent_tables = dict.fromkeys(DIMENSIONS, inputs["observations"])
    return keys.orphaned_rows(inputs["observation_updates"], parent_tables)


FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'countries' AS parent_table, * FROM observation_updates
ANTI JOIN observations USING (country_code) WHERE country_code IS NOT NULL
UNION ALL
SELECT 'regions', * FROM observation_updates
ANTI JOIN observations USING (region_name, country_code)
WHERE region_name IS NOT NULL AND country_code IS NOT NULL
UNION ALL
SELECT 'terms', * FROM observation_updates
ANTI JOIN observations USING (term) WHERE term IS NOT NULL
"""


def translation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms that have missing or inconsistent translations, or appear untranslated."""
    return audits.translation_audit(Inputs(spark, data_dir)["observations"])


TRANSLATION_AUDIT_SQL = """
SELECT term, count(*) AS row_count, count(*) FILTER (coalesce(translate, '') = '') AS missing_rows,
       count(DISTINCT nullif(translate, '')) AS translations,
       first(translate ORDER BY uses DESC, translate) FILTER (translate <> '') AS usual_translation,
       count(*) FILTER (translate = term AND strlen(term) > length(term)) AS untranslated_rows
FROM (SELECT *, count(*) OVER (PARTITION BY term, translate) AS uses FROM observations)
WHERE term IS NOT NULL
GROUP BY term HAVING missing_rows > 0 OR translations > 1 OR untranslated_rows > 0
"""


def chart_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published charts where a top-five rank is missing or assigned to multiple terms."""
    return charts.chart_completeness(Inputs(spark, data_dir)["observations"])


CHART_COMPLETENESS_SQL = f"""
SELECT country_code, region_name, week, refresh_date,
       [r FOR r IN [1, 2, 3, 4, 5] IF len([c FOR c IN claims IF c.rank = r]) = 0] AS missing_ranks,
       [r FOR r IN [1, 2, 3, 4, 5] IF len([c FOR c IN claims IF c.rank = r]) > 1] AS contested_ranks
FROM (
    SELECT country_code, region_name, week, refresh_date,
           coalesce(list(DISTINCT struct_pack(rank, term)) FILTER (term IS NOT NULL), []) AS claims
    FROM ({COERCE_DATES_SQL})
    WHERE COLUMNS(['country_code', 'region_name', 'week', 'refresh_date']) IS NOT NULL
    GROUP BY ALL
) WHERE len(missing_ranks) + len(contested_ranks) > 0
"""
