"""Tests for full loads, strict per-file key validation and the full refresh."""

import os

import pytest
from pyspark.sql.functions import lit

from termatlas import schemas
from termatlas.operators.star import star_join
from termatlas.plans import gate, load, recovery, refresh
from termatlas.queries import warehouse as queries
from termatlas.queries.cleaning import CLEAN_EXPORT_SQL
from termatlas.queries.leaderboard import PAGED_LEADERBOARD_SQL
from termatlas.queries.shared import (
    get_boundaries,
    get_load_inputs,
    get_parsed_lines,
    create_scratch_warehouse,
)
from termatlas.sources import extracts
from termatlas.sources.inputs import Inputs
from termatlas.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    make_observation,
    records,
    sql,
    write_tables,
)


def with_observations(data_dir, rows, output_dir):
    """Write a dataset with `rows` as its observations and the lookup tables from `data_dir`."""
    lookups = {
        name: sql(data_dir, f"FROM {name}")
        for name in ("region_aliases", "term_groups")
    }
    return write_tables(output_dir, {"observations": rows, **lookups})


def build_star_tables(spark, *terms):
    df = create_df(spark, [make_observation(term=term) for term in terms])
    lookups = create_df(spark, [], schemas.REGION_ALIASES), create_df(
        spark, [], schemas.TERM_GROUPS
    )
    return load.build_star(df, *lookups).tables


def test_fact_ids_are_contiguous(spark, data):
    facts = records(queries.fact_trends(spark, data))
    assert sorted(fact.pop("trend_id") for fact in facts) == list(
        range(1, len(facts) + 1)
    )
    assert_same_rows(facts, sql(data, queries.DISTINCT_FACTS_SQL))


def test_reload_overwrites_all_tables(spark, awkward_data, tmp_path):
    inputs = get_load_inputs(Inputs(spark, awkward_data))
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), "searches", "everything")
    load.load_star_schema(*inputs, warehouse)
    counts = load.load_star_schema(*inputs, warehouse)

    assert_same_rows(counts, sql(awkward_data, queries.LOADED_ROW_COUNTS_SQL))
    assert_same_rows(
        spark.table("searches.everything"), sql(awkward_data, queries.WIDE_TABLE_SQL)
    )
    views = {name: spark.table(f"searches.{name}") for name in schemas.STAR_TABLES}
    assert {name: view.schema for name, view in views.items()} == schemas.STAR_TABLES
    assert_same_rows(star_join(views), sql(awkward_data, queries.STAR_JOIN_SQL))
    reasons = (
        spark.read.parquet(f"{warehouse.location}/quarantine")
        .select("reason")
        .distinct()
    )
    assert_same_rows(reasons, [("null key",), ("another version won",)])


def test_interrupted_load_is_not_visible_regardless_of_failure_point(spark):
    warehouse = create_scratch_warehouse(spark)
    old_tables = build_star_tables(spark, "a")
    new_tables = build_star_tables(spark, "b", "c")
    load.publish_star(old_tables, warehouse)
    for stop_before in ("regions", "trends"):
        failing_warehouse = recovery.FaultInjectingWarehouse(
            **vars(warehouse), stop_before=stop_before
        )
        with pytest.raises(recovery.InjectedLoadError):
            load.publish_star(new_tables, failing_warehouse)
        for name, df in old_tables.items():
            assert_same_rows(warehouse.table(name), df)

    snapshot = warehouse.star()
    load.publish_star(new_tables, warehouse)
    for name in schemas.STAR_TABLES:
        assert_same_rows(warehouse.table(name), new_tables[name])
        assert_same_rows(snapshot[name], old_tables[name])


def test_key_constraint_violations_block_publishing(spark):
    warehouse = create_scratch_warehouse(spark)
    tables = build_star_tables(spark, "a", "b")
    tables["terms"] = tables["terms"].withColumn("term", lit("a"))
    tables["trends"] = tables["trends"].withColumn("trend_id", lit(1))
    with pytest.raises(load.KeyConstraintError) as exc_info:
        load.publish_star(tables, warehouse)
    assert "primary key of terms" in str(exc_info.value)
    assert "primary key of trends" in str(exc_info.value)
    assert "foreign key from trends to terms" in str(exc_info.value)
    with pytest.raises(LookupError):
        warehouse.star()


def test_new_catalog_discovers_published_load(spark, tmp_path):
    tables = build_star_tables(spark, "a", "b")
    load.publish_star(tables, Warehouse(spark, str(tmp_path), "before"))
    reopened = Warehouse(spark, str(tmp_path), "after")
    assert_same_rows(reopened.star()["trends"], tables["trends"])


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), "relative")
    warehouse.replace_wide_table(create_df(spark, [make_observation()]))
    assert list(tmp_path.glob("wide/*.parquet"))


@pytest.mark.parametrize("name", ["", "..", "terms", "trends_loads", "quarantine"])
def test_wide_table_name_cannot_collide_with_other_directories(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot be named"):
        Warehouse(spark, str(tmp_path), wide_table=name)


def test_key_validation_accepts_or_rejects_entire_files(spark, data, tmp_path_factory):
    inputs = Inputs(spark, data)
    output_dir = tmp_path_factory.mktemp("gate")
    parsed_df = extracts.get_accepted_records(get_parsed_lines(inputs))
    lookups = inputs["region_aliases"], inputs["term_groups"]
    results_df = gate.validate_file_keys(
        inputs["csv_files"], parsed_df, *lookups, str(output_dir)
    )

    rows_by_file = brute_force.group_rows(
        brute_force.read_csv_records(data), "file_name"
    )
    expected_results, expected_rows = [], []
    for file in sql(data, "SELECT file_name FROM csv_files"):
        name = file["file_name"]
        single_file_data = with_observations(
            data, rows_by_file[name], tmp_path_factory.mktemp("file")
        )
        wide_rows = sql(single_file_data, queries.WIDE_TABLE_SQL)
        invalid_counts = [
            count_invalid_keys(wide_rows, table) for table in schemas.DIMENSIONS
        ]
        expected_results.append(
            (name, len(rows_by_file[name]), *invalid_counts, not any(invalid_counts))
        )
        expected_rows += (
            [] if any(invalid_counts) else [(name, *row.values()) for row in wide_rows]
        )

    assert_same_rows(results_df, expected_results)
    assert_same_rows(spark.read.parquet(f"{output_dir}/accepted_rows"), expected_rows)
    assert spark.read.parquet(f"{output_dir}/bad_keys").count() == sum(
        sum(r[2:5]) for r in expected_results
    )


def count_invalid_keys(rows, table):
    versions_by_key = {}
    for row in rows:
        key = tuple(row[column] for column in schemas.PRIMARY_KEYS[table])
        versions_by_key.setdefault(key, set()).add(
            tuple(row[c] for c in schemas.STAR_TABLES[table].names)
        )
    return sum(
        None in key or len(versions) > 1 for key, versions in versions_by_key.items()
    )


def build_refresh_arguments(inputs):
    lookups = (
        inputs[name] for name in ("region_aliases", "term_groups", "country_reference")
    )
    return [
        extracts.split_document_lines(inputs["csv_files"]),
        *lookups,
        get_boundaries(inputs),
    ]


def test_full_refresh_is_idempotent(spark, awkward_data, tmp_path):
    extracted_data = with_observations(
        awkward_data, brute_force.read_csv_records(awkward_data), tmp_path
    )
    expected = sql(
        extracted_data,
        f"""
        SELECT country_name, cleaned_rows, top_terms, count, coalesce(joined, 0), coalesce(terms, 0)
        FROM (SELECT country_name, count(*) AS cleaned_rows FROM ({CLEAN_EXPORT_SQL}) GROUP BY ALL)
        LEFT JOIN ({PAGED_LEADERBOARD_SQL}) USING (country_name)
        LEFT JOIN (
            SELECT country_name, count(*) AS joined, count(DISTINCT translate) AS terms
            FROM ({queries.STAR_JOIN_SQL}) GROUP BY ALL
        ) USING (country_name)
        WHERE country_name IS NOT NULL
        """,
    )
    arguments = build_refresh_arguments(Inputs(spark, awkward_data))
    warehouse = create_scratch_warehouse(spark)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            refresh.full_refresh(*arguments, warehouse, output_dir), expected
        )


def test_stage_failure_skips_downstream_stages(spark, awkward_data, tmp_path):
    arguments = build_refresh_arguments(Inputs(spark, awkward_data))
    arguments[1] = arguments[1].drop("canonical")
    warehouse = create_scratch_warehouse(spark)
    with pytest.raises(refresh.StageFailedError, match="clean"):
        refresh.full_refresh(*arguments, warehouse, str(tmp_path))
    assert not spark.catalog.databaseExists(warehouse.database)
    assert not (tmp_path / "country_figures").exists()
