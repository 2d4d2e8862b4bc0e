"""Incremental loads that update stored tables batch by batch, without a full reload.

Each load function applies one numbered batch and is idempotent. Facts and charts are partitioned
by month, so a batch reads and writes only the affected partitions. Term upserts write only the
terms present in the batch.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from termatlas.functions.dates import month_key
from termatlas.operators import charts, star
from termatlas.operators.cleaning import coerce_dates
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import join_on, bloom_prefilter
from termatlas.schemas import FACTS, INT, OBSERVATIONS, STAR_TABLES, TEXT, columns
from termatlas.sources.batch_tables import (
    INITIAL_BATCH,
    AppendTable,
    MergeTable,
    UpsertTable,
)

_TERM_ATTRIBUTES = ["translate", "final_term"]


def iter_batches(
    initial: DataFrame, updates: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the initial batch, then each batch of `updates` in `batch_no` order."""
    yield INITIAL_BATCH, initial
    batch_ids = sorted(
        row.batch_no for row in updates.select("batch_no").distinct().collect()
    )
    for batch_id in batch_ids:
        yield batch_id, updates.filter(col("batch_no") == batch_id).drop("batch_no")


def get_fact_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the append-only fact table. `added_by` is the batch ID, null for the initial load."""
    schema = columns(STAR_TABLES["trends"], added_by=INT)
    return AppendTable(spark, location, schema, month_key(col("week")))


def find_new_facts(table: AppendTable, batch_df: DataFrame) -> DataFrame:
    """Return the deduplicated facts in `batch_df` that are not yet in `table`."""
    facts = star.deduplicate_facts(batch_df)
    if not table.batches():
        return facts
    incoming_keys = coerce_dates(batch_df).select(*FACTS.names).drop("score")
    existing = bloom_prefilter(
        table.read(table.partitions_of(incoming_keys)), incoming_keys
    )
    return join_on(facts, existing.select(*FACTS.names), FACTS.names, "left_anti")


def append_new_facts(table: AppendTable, batch_id: int, batch_df: DataFrame) -> None:
    """Append a batch's new facts, continuing the existing ID sequence."""
    if batch_id in table.batches():
        return
    # IDs are contiguous, so the last ID is the row count, which Parquet provides without a scan.
    new_facts = star.assign_trend_ids(
        find_new_facts(table, batch_df), start=table.read().count() + 1
    )
    table.append(batch_id, new_facts.withColumn("added_by", _batch_no(batch_id)))


def get_term_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the term dimension, which tracks each term's `last_batch` and `initial` attributes."""
    initial_schema = columns(translate=TEXT, final_term=TEXT)
    schema = columns(STAR_TABLES["terms"], last_batch=INT, initial=initial_schema)
    return UpsertTable(spark, location, schema, ["term"])


def upsert_terms(
    table: UpsertTable, batch_id: int, batch_df: DataFrame, groups: DataFrame
) -> None:
    """Upsert a batch's terms, using each term's most frequent translation in the batch."""
    if batch_id == INITIAL_BATCH:
        initial_attrs = struct(*_TERM_ATTRIBUTES)
    else:
        batch_df, initial_attrs = batch_df.filter(all_not_null("translate")), lit(None)
    incoming = star.get_most_frequent_versions(
        star.build_term_versions(batch_df.filter(all_not_null("term")), groups), "terms"
    )

    def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
        version = struct(*_TERM_ATTRIBUTES, "last_batch")
        existing = target.select("term", version.alias("old"), "initial")
        return (
            existing.join(source.select("term", version.alias("new")), "term", "full")
            .withColumn("version", coalesce("new", "old"))
            .select(
                "term", "version.*", coalesce("initial", initial_attrs).alias("initial")
            )
        )

    table.merge(
        batch_id, incoming.withColumn("last_batch", _batch_no(batch_id)), upsert
    )


def get_term_changes(table: UpsertTable) -> DataFrame:
    """Return the terms with their `status` since the initial load: inserted, updated or unchanged."""
    status = (
        when(isnull("initial"), "inserted")
        .when(col("initial") == struct(*_TERM_ATTRIBUTES), "unchanged")
        .otherwise("updated")
    )
    return table.read().withColumn("status", status).drop("initial")


def get_chart_table(spark: SparkSession, location: str) -> MergeTable:
    """Return the table holding each chart's latest publication and its source `batch_no`."""
    schema = columns(charts.ENTRIES_SCHEMA, batch_no=INT)
    return MergeTable(spark, location, schema, month_key(col("week")))


def get_quarantine_table(spark: SparkSession, location: str) -> AppendTable:
    """Return the quarantine table for rows without a valid chart key or refresh date."""
    return AppendTable(spark, location, columns(OBSERVATIONS, unusable=TEXT))


def merge_latest_charts(
    table: MergeTable, quarantine: AppendTable, batch_id: int, batch_df: DataFrame
) -> None:
    """Merge a batch's charts, replacing stored ones with the same or an earlier refresh date."""
    quarantine.append(batch_id, charts.invalid_listing_rows(batch_df))
    incoming = charts.valid_listing_rows(batch_df).withColumn(
        "batch_no", _batch_no(batch_id)
    )
    keep_latest = partial(
        charts.merge_publications, newest=["refresh_date", "batch_no"]
    )
    table.merge(batch_id, incoming.select(*table.schema.names), keep_latest)


def _batch_no(batch_id: int) -> Column:
    return lit(None if batch_id == INITIAL_BATCH else batch_id).cast("int")
