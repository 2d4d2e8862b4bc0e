"""Tests for batch tables and incremental loads."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from termatlas import schemas
from termatlas.plans import incremental
from termatlas.queries import warehouse
from termatlas.sources import files
from termatlas.sources.batch_tables import (
    INITIAL_BATCH,
    AppendTable,
    MergeTable,
    UpsertTable,
)
from tests.support import assert_same_rows, create_df, make_observation, records, sql

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.INT, value=schemas.INT)


def test_uncommitted_batch_is_not_visible(spark, tmp_path, monkeypatch):
    table = AppendTable(
        spark, str(tmp_path / "odd [name]"), KEY_VALUE_SCHEMA, col("key")
    )
    table.append(1, create_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    with monkeypatch.context() as patched:
        patched.setattr(files, "touch", lambda *_: None)
        table.append(2, create_df(spark, [(1, 2), (9, 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, 1)])

    for _ in range(2):
        table.append(2, create_df(spark, [(1, 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [(1, 1), (1, 2)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, col("key"))
    table.replace(1, create_df(spark, [(1, 1), (2, 1)], KEY_VALUE_SCHEMA))
    for _ in range(2):
        table.merge(
            5, create_df(spark, [(2, 5), (3, 5)], KEY_VALUE_SCHEMA), DataFrame.union
        )

    assert_same_rows(table.read(), [(1, 1), (2, 1), (2, 5), (3, 5)])
    assert table.partitions_written_by(5) == {2, 3}
    assert table.superseded_folders() == [f"{tmp_path}/batch=1/part=2"]
    with pytest.raises(ValueError, match="after batch 5"):
        table.replace(3, create_df(spark, [(1, 3)], KEY_VALUE_SCHEMA))


def test_upsert_writes_only_incoming_keys_until_compaction(spark, tmp_path):
    def sum_by_key(existing_df, incoming_df):
        return (
            existing_df.union(incoming_df)
            .groupBy("key")
            .agg(F.sum("value").cast("int").alias("value"))
        )

    table = UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], rewrite_every=3
    )
    for batch_id, keys in [
        (0, [1, 2, None]),
        (1, [None]),
        (1, [None]),
        (2, []),
        (7, [3]),
        (8, [1]),
    ]:
        table.merge(
            batch_id,
            create_df(spark, [(key, 1) for key in keys], KEY_VALUE_SCHEMA),
            sum_by_key,
        )

    assert_same_rows(table.read(), [(1, 2), (2, 1), (3, 1), (None, 2)])
    rows_written = [
        spark.read.parquet(f"{tmp_path}/batch={batch_id}").count()
        for batch_id in (1, 7, 8)
    ]
    assert rows_written == [1, 4, 1]
    assert all(
        "batch=7" in file or "batch=8" in file for file in table.read().inputFiles()
    )


def test_appended_facts_get_sequential_ids_across_batches(spark, data):
    facts = sorted(
        records(warehouse.append_new_facts(spark, data)), key=lambda f: f["trend_id"]
    )
    assert [fact.pop("trend_id") for fact in facts] == list(range(1, len(facts) + 1))
    batch_ids = [
        INITIAL_BATCH if fact["added_by"] is None else fact["added_by"]
        for fact in facts
    ]
    assert batch_ids == sorted(batch_ids)
    assert_same_rows(facts, sql(data, warehouse.APPENDED_FACTS_SQL))


def test_append_new_facts_is_idempotent(spark, tmp_path):
    table = incremental.get_fact_table(spark, str(tmp_path))
    df = create_df(spark, [make_observation(), make_observation(week=None, score=None)])
    incremental.append_new_facts(table, 1, df)
    expected = records(table.read())
    for batch_id in (1, 2):
        incremental.append_new_facts(table, batch_id, df)
    assert_same_rows(table.read(), expected)


def test_reverted_term_is_reported_as_unchanged(spark, tmp_path):
    table = incremental.get_term_table(spark, str(tmp_path))
    groups = create_df(spark, [], schemas.TERM_GROUPS)
    for batch_id, translations in [
        (INITIAL_BATCH, {"a": "one", "b": None, "c": None}),
        (1, {"a": "two", "b": "two", "c": None, "d": "two"}),
        (2, {"a": "one"}),
        (2, {"a": "one"}),
    ]:
        rows = [
            make_observation(term=term, translate=text)
            for term, text in translations.items()
        ]
        incremental.upsert_terms(table, batch_id, create_df(spark, rows), groups)
    assert_same_rows(
        incremental.get_term_changes(table).drop("final_term"),
        [
            ("a", "one", 2, "unchanged"),
            ("b", "two", 1, "updated"),
            ("c", None, None, "unchanged"),
            ("d", "two", 1, "inserted"),
        ],
    )


def test_merge_replaces_entire_chart_unless_batch_is_stale(spark, tmp_path):
    table = incremental.get_chart_table(spark, str(tmp_path / "charts"))
    quarantine = incremental.get_quarantine_table(spark, str(tmp_path / "unlisted"))
    stale_rows = [
        make_observation(term="stale", refresh_date="2025-03-01"),
        make_observation(week="soon"),
    ]
    for batch_id, rows in [
        (
            INITIAL_BATCH,
            [make_observation(term="first"), make_observation(term="second", rank=2)],
        ),
        (1, [make_observation(term="corrected")]),
        (2, stale_rows),
        (2, stale_rows),
    ]:
        incremental.merge_latest_charts(
            table, quarantine, batch_id, create_df(spark, rows)
        )
    assert table.read().select("term", "batch_no").collect() == [("corrected", 1)]
    assert quarantine.read().select("week", "unusable").collect() == [("soon", "week")]
