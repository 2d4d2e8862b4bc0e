"""Scalability tests for skew handling, query plan efficiency and intermediate storage."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from termatlas import scratch
from termatlas.operators import affinity
from termatlas.operators.filters import filter_region
from termatlas.operators.joins import join_on, lookup_join
from termatlas.operators.ordering import (
    flag_group_max,
    add_row_numbers,
    add_group_row_numbers,
)
from termatlas.plans.load import build_wide_rows
from termatlas.queries import (
    cleaning,
    history,
    leaderboard,
    maps,
    quality,
    regional,
    streams,
    warehouse,
)
from termatlas.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_observation,
    records,
    sql,
    write_tables,
)


def generate_skewed_rows(spark):
    """Return a DataFrame where a third of the rows share one key and about a tenth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN NULL ELSE id % 5000 END"
    )
    return spark.range(30_000, numPartitions=8).selectExpr(f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [True, False])
def test_shuffled_lookup_join_matches_plain_join(spark, no_broadcast, how, null_safe):
    skewed_df = generate_skewed_rows(spark)
    lookup_df = spark.range(6000).selectExpr(
        "nullif(id % 4000, 9) AS key", "id AS value"
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, null_safe)
    assert_same_rows(joined_df, join_on(skewed_df, lookup_df, ["key"], how, null_safe))


@pytest.fixture
def small_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, small_partitions
):
    skewed_df = generate_skewed_rows(spark).withColumn(
        "load", xxhash64(monotonically_increasing_id())
    )
    joined_df = lookup_join(
        skewed_df, spark.range(5000).toDF("key").distinct(), ["key"]
    )
    rows = records(joined_df.withColumn("task", spark_partition_id()))
    partition_sizes = Counter(row["task"] for row in rows)
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_lookup_broadcast_depends_on_uncompressed_size(spark):
    def get_join_plan(row_count):
        lookup_df = spark.range(row_count, numPartitions=1).selectExpr(
            "-1L AS key", "'same text' AS value"
        )
        return get_executed_plan(
            lookup_join(
                generate_skewed_rows(spark), scratch.materialize(lookup_df), ["key"]
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "BroadcastHashJoin" not in get_join_plan(3_000_000)


def test_wide_table_scans_observations_once(spark, small_data, no_broadcast):
    inputs = Inputs(spark, small_data)
    wide_df = build_wide_rows(
        inputs["observations"], inputs["region_aliases"], inputs["term_groups"]
    )
    plan = get_executed_plan(wide_df).partition("Initial Plan")[0]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*translate#\d+(?!\d|,normalized)", plan
            )
        )
        == 1
    )


def test_flag_group_max_uses_skew_join_for_hot_key(
    spark, no_broadcast, small_partitions
):
    skewed_df = generate_skewed_rows(spark).withColumn(
        "count", xxhash64(monotonically_increasing_id())
    )
    assert "skew=true" in get_executed_plan(
        flag_group_max(skewed_df, ["key"], col("count"))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (warehouse.load_wide_table, warehouse.WIDE_TABLE_SQL),
        (warehouse.remap_region_final, warehouse.REMAP_REGION_FINAL_SQL),
        (quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
        (regional.word_frequencies, regional.WORD_FREQUENCIES_SQL),
        (streams.stream_weekly_reach, streams.WEEKLY_REACH_SQL),
        (streams.stream_quality_monitor, streams.QUALITY_ISSUES_BY_REFRESH_DATE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_data, no_broadcast, query, statement
):
    assert_same_rows(query(spark, awkward_data), sql(awkward_data, statement))


def test_row_numbers_span_partitions_and_restart_per_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "CASE WHEN id >= 2000 THEN id DIV 100 END AS group", "id"
    )
    group_numbered_df = add_group_row_numbers(
        df, "position", by=["group"], order=[desc("id")], start=0
    )
    expected = [(None, n, 1999 - n) for n in range(2000)]
    assert_same_rows(
        group_numbered_df,
        expected + [(n // 100, n, 99 - n % 100) for n in range(2000, 3000)],
    )
    global_numbered_df = add_row_numbers(
        df.select("id"), "position", order=[desc("id")]
    )
    assert_same_rows(global_numbered_df, [(n, 3000 - n) for n in range(3000)])


@pytest.mark.parametrize("crowded", [1, 6])
def test_related_terms_are_exact_with_large_listings(spark, tmp_path, crowded):
    rng = random.Random(4)
    listing_sizes = [150, 120, 150, 30] + [5] * 60
    rows = [
        make_observation(region_name=f"region {listing}", translate=f"term {term}")
        for listing, size in enumerate(listing_sizes)
        for term in rng.sample(range(200 if size > 5 else 30), size)
    ]
    folder = write_tables(tmp_path, {"observations": rows})
    related_df = affinity.related_terms(
        Inputs(spark, folder)["observations"], crowded=crowded
    )
    assert_same_rows(related_df, sql(folder, history.RELATED_TERMS_SQL))


def test_top_terms_by_country_prunes_columns_and_pushes_down_filter(
    spark, small_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(leaderboard.top_terms_by_country(spark, small_data))
    assert "EqualTo(rank,1)" in plan
    assert "ReadSchema: struct<country_name:string,translate:string,rank:int>" in plan
    assert "ReusedExchange" in plan


def test_cleaning_avoids_shuffles_and_python_udfs(spark, small_data):
    plan = get_executed_plan(cleaning.clean_trends(spark, small_data))
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan + get_executed_plan(
        regional.ranked_facts(spark, small_data)
    )


def test_region_names_are_scored_once(spark, small_data):
    plan = get_executed_plan(maps.poor_region_matches(spark, small_data))
    assert plan.partition("Initial Plan")[0].count("ArrowEvalPython") == 1


def test_region_filter_is_pushed_down(spark):
    facts_df = scratch.materialize(spark.sql("SELECT 'iledeux' AS region_name_norm"))
    assert "EqualTo(region_name_norm,iledeux)" in get_executed_plan(
        filter_region(facts_df, "Île-Deux")
    )


def test_invalid_dates_are_found_without_shuffle(spark, small_data):
    assert "Exchange" not in get_executed_plan(quality.invalid_dates(spark, small_data))


def test_top_words_limit_is_applied_before_shuffle(spark, small_data):
    assert "200, Partial" in get_executed_plan(
        regional.word_frequencies(spark, small_data)
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_steps_deletes_intermediate_tables_unless_retained(spark, small_data):
    source_df = Inputs(spark, small_data)["stop_words"]
    with scratch.temporary_steps() as retain:
        intermediate_df = scratch.materialize(source_df)
        retained_df = retain(intermediate_df)
        paths = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (source_df, intermediate_df, retained_df)
        ]
    assert [path.exists() for path in paths] == [True, False, True]
    scratch.release(source_df, retained_df)
    assert [path.exists() for path in paths] == [True, False, False]


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
