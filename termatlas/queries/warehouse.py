"""Warehouse queries: dimension and fact tables, full loads and incremental loads."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import star
from termatlas.plans import gate, incremental, load, reconcile, recovery, refresh
from termatlas.queries.cleaning import (
    CLEAN_REGION_NAMES_SQL,
    CLEAN_TRENDS_SQL,
    COERCE_DATES_SQL,
    date_sql,
    with_term_groups_sql,
)
from termatlas.queries.shared import (
    get_boundaries,
    get_load_inputs,
    get_parsed_lines,
    get_region_name_map,
    create_scratch_warehouse,
)
from termatlas.scratch import materialize, create_temp_folder
from termatlas.sources import extracts
from termatlas.sources.inputs import Inputs
from termatlas.sources.jdbc import SqlDatabase

_FACT_COLUMNS_SQL = "term, region_name, country_code, week, score, refresh_date, rank"
_ALL_BATCHES_SQL = f"""
SELECT * REPLACE ({date_sql("week")} AS week, {date_sql("refresh_date")} AS refresh_date)
FROM (FROM observations UNION ALL BY NAME FROM observation_updates)
"""


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all names observed for each country code, flagging the accepted version."""
    versions_df = star.build_country_versions(Inputs(spark, data_dir)["observations"])
    return star.flag_accepted_versions(versions_df, "countries")


DIM_COUNTRIES_SQL = """
SELECT country_code, country_name, count(*) AS row_count,
       country_code IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY country_code ORDER BY count(*) DESC, country_name NULLS LAST) AS kept
FROM observations GROUP BY country_code, country_name
"""


def dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each region's cleaned and final names, flagging the accepted one."""
    inputs = Inputs(spark, data_dir)
    versions_df = star.build_region_versions(
        inputs["observations"], inputs["region_aliases"]
    )
    return star.flag_accepted_versions(versions_df, "regions")


DIM_REGIONS_SQL = f"""
SELECT region_name, country_code, region_name_cleaned, region_name_final, count(*) AS row_count,
       region_name IS NOT NULL AND country_code IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY region_name, country_code ORDER BY count(*) DESC, region_name_final) AS kept
FROM ({CLEAN_TRENDS_SQL})
GROUP BY region_name, country_code, region_name_cleaned, region_name_final
"""


def dim_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all translations and group labels for each term, flagging the accepted version."""
    inputs = Inputs(spark, data_dir)
    versions_df = star.build_term_versions(
        inputs["observations"], inputs["term_groups"]
    )
    return star.flag_accepted_versions(versions_df, "terms")


DIM_TERMS_SQL = f"""
SELECT term, translate, final_term, count(*) AS row_count,
       term IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY term ORDER BY count(*) DESC, translate NULLS LAST, final_term NULLS LAST
       ) AS kept
FROM ({with_term_groups_sql("FROM observations")}) GROUP BY term, translate, final_term
"""


def fact_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from deduplicated observations, with surrogate keys starting at 1."""
    return star.fact_trends(Inputs(spark, data_dir)["observations"])


# Omit the surrogate key because its assignment is nondeterministic.
DISTINCT_FACTS_SQL = f"SELECT DISTINCT {_FACT_COLUMNS_SQL} FROM ({COERCE_DATES_SQL})"


def load_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned observations and their term groups to the wide table and read it back."""
    return load.load_wide_table(
        *get_load_inputs(Inputs(spark, data_dir)), create_scratch_warehouse(spark)
    )


WIDE_TABLE_SQL = with_term_groups_sql(CLEAN_TRENDS_SQL)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load and return stored and rejected row counts for each of its five tables."""
    return load.load_star_schema(
        *get_load_inputs(Inputs(spark, data_dir)), create_scratch_warehouse(spark)
    )


LOADED_ROW_COUNTS_SQL = f"""
SELECT 'wide' AS table_name, count(*) AS stored_rows, 0::BIGINT AS rejected_rows
FROM ({WIDE_TABLE_SQL})
UNION ALL
SELECT 'countries', count(*) FILTER (kept), count(*) FILTER (NOT kept) FROM ({DIM_COUNTRIES_SQL})
UNION ALL
SELECT 'regions', count(*) FILTER (kept), count(*) FILTER (NOT kept) FROM ({DIM_REGIONS_SQL})
UNION ALL
SELECT 'terms', count(*) FILTER (kept), count(*) FILTER (NOT kept) FROM ({DIM_TERMS_SQL})
UNION ALL
SELECT 'trends', count(*), 0 FROM ({DISTINCT_FACTS_SQL})
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and reconcile raw row counts against the loaded tables per country."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load.load_star_schema(*get_load_inputs(inputs), warehouse)
    wide_df = warehouse.table(warehouse.wide_table)
    return reconcile.reconcile(inputs["observations"], wide_df, warehouse.star())


def restart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows visible during an interrupted reload of all batches and after its restart."""
    inputs = Inputs(spark, data_dir)
    observations_df, aliases_df, term_groups_df = get_load_inputs(inputs)
    all_batches_df = observations_df.unionByName(
        inputs["observation_updates"].drop("batch_no")
    )
    warehouse = create_scratch_warehouse(spark)
    return recovery.simulate_load_restart(
        observations_df, all_batches_df, aliases_df, term_groups_df, warehouse
    )


VISIBLE_ROW_COUNTS_SQL = f"""
WITH everything AS (
    FROM observations UNION ALL BY NAME SELECT * EXCLUDE (batch_no) FROM observation_updates
)
SELECT phase, table_name, stored_rows AS visible_rows
FROM (
    SELECT 'stopped' AS phase, * FROM ({LOADED_ROW_COUNTS_SQL})
    UNION ALL
    SELECT 'restarted', * FROM (WITH observations AS (FROM everything) {LOADED_ROW_COUNTS_SQL})
) WHERE table_name <> 'wide'
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and join top-five facts to the country, region and term dimensions."""
    star_tables = load.load_star(
        *get_load_inputs(Inputs(spark, data_dir)), create_scratch_warehouse(spark)
    )
    return star.star_join(star_tables)


STAR_JOIN_SQL = f"""
SELECT country_name, country_code, region_name, region_name_final, term, translate, week, rank
FROM ({DISTINCT_FACTS_SQL})
JOIN (SELECT * FROM ({DIM_COUNTRIES_SQL}) WHERE kept) USING (country_code)
JOIN (SELECT * FROM ({DIM_REGIONS_SQL}) WHERE kept) USING (region_name, country_code)
JOIN (SELECT * FROM ({DIM_TERMS_SQL}) WHERE kept) USING (term)
WHERE rank BETWEEN 1 AND 5
"""


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into the session's SQL database and read back the joined tables."""
    database = SqlDatabase.from_settings(spark)
    # Materialize the result so that a later load into the same database cannot change it.
    return materialize(
        load.load_database(*get_load_inputs(Inputs(spark, data_dir)), database)
    )


def remap_region_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined facts with the cleaned extract's final region names and the stored names."""
    inputs = Inputs(spark, data_dir)
    observations_df, aliases_df, term_groups_df = get_load_inputs(inputs)
    dimension_versions = load.build_dimensions(
        observations_df, aliases_df, term_groups_df
    )
    dimensions = {
        name: star.get_accepted_rows(versions_df)
        for name, versions_df in dimension_versions.items()
    }
    joined_df = star.star_join(
        {**dimensions, "trends": star.deduplicate_facts(observations_df)}
    )
    return star.remap_region_final(joined_df, materialize(get_region_name_map(inputs)))


REMAP_REGION_FINAL_SQL = f"""
SELECT s.* REPLACE (n.region_name_final AS region_name_final),
       s.region_name_final AS stored_region_name_final
FROM ({STAR_JOIN_SQL}) s
LEFT JOIN ({CLEAN_REGION_NAMES_SQL}) n
  ON s.country_name IS NOT DISTINCT FROM n.country_name AND s.region_name = n.region_name
"""


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input file passes strict key validation, with its invalid key count."""
    inputs = Inputs(spark, data_dir)
    return gate.validate_file_keys(
        inputs["csv_files"],
        extracts.get_accepted_records(get_parsed_lines(inputs)),
        inputs["region_aliases"],
        inputs["term_groups"],
        create_temp_folder(spark, "gate"),
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the input CSV files, then return metrics per country."""
    inputs = Inputs(spark, data_dir)
    return refresh.full_refresh(
        extracts.split_document_lines(inputs["csv_files"]),
        inputs["region_aliases"],
        inputs["term_groups"],
        inputs["country_reference"],
        get_boundaries(inputs),
        create_scratch_warehouse(spark),
        create_temp_folder(spark, "refresh"),
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the new facts from each batch and return the resulting fact table."""
    table = incremental.get_fact_table(spark, create_temp_folder(spark, "facts"))
    for batch_no, batch_df in _iter_batches(Inputs(spark, data_dir)):
        incremental.append_new_facts(table, batch_no, batch_df)
    return table.read()


APPENDED_FACTS_SQL = f"""
SELECT {_FACT_COLUMNS_SQL}, CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS added_by
FROM ({_ALL_BATCHES_SQL}) GROUP BY ALL
"""


def upsert_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the term dimension and return each term with its change status."""
    inputs = Inputs(spark, data_dir)
    table = incremental.get_term_table(spark, create_temp_folder(spark, "terms"))
    for batch_no, batch_df in _iter_batches(inputs):
        incremental.upsert_terms(table, batch_no, batch_df, inputs["term_groups"])
    return incremental.get_term_changes(table)


UPSERT_TERMS_SQL = f"""
WITH latest AS (
    SELECT term, translate, final_term, batch_no
    FROM ({with_term_groups_sql("FROM observation_updates")})
    WHERE term IS NOT NULL AND translate IS NOT NULL
    GROUP BY term, translate, final_term, batch_no
    QUALIFY 1 = row_number() OVER (
        PARTITION BY term ORDER BY batch_no DESC, count(*) DESC, translate, final_term)
)
SELECT term, coalesce(l.translate, s.translate) AS translate,
       coalesce(l.final_term, s.final_term) AS final_term, l.batch_no AS last_batch,
       CASE WHEN s.term IS NULL THEN 'inserted'
            WHEN l.term IS NULL OR (l.translate = s.translate AND l.final_term = s.final_term)
                THEN 'unchanged'
            ELSE 'updated' END AS status
FROM (SELECT * FROM ({DIM_TERMS_SQL}) WHERE kept) s FULL JOIN latest l USING (term)
"""


def merge_latest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and return the latest version of each chart."""
    folder = create_temp_folder(spark, "charts")
    chart_table = incremental.get_chart_table(spark, f"{folder}/charts")
    quarantine_table = incremental.get_quarantine_table(spark, f"{folder}/quarantine")
    for batch_no, batch_df in _iter_batches(Inputs(spark, data_dir)):
        incremental.merge_latest_charts(
            chart_table, quarantine_table, batch_no, batch_df
        )
    return chart_table.read()


MERGE_LATEST_CHARTS_SQL = f"""
SELECT DISTINCT country_code, region_name, week, refresh_date, rank, term, score, batch_no
FROM ({_ALL_BATCHES_SQL})
WHERE COLUMNS(['country_code', 'region_name', 'week', 'refresh_date']) IS NOT NULL
QUALIFY 1 = rank() OVER (
    PARTITION BY country_code, region_name, week
    ORDER BY refresh_date DESC, batch_no DESC NULLS LAST)
"""


def _iter_batches(inputs: Inputs) -> Iterator[tuple[int, DataFrame]]:
    return incremental.iter_batches(
        inputs["observations"], inputs["observation_updates"]
    )
