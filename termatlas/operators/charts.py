"""Operators for charts and their published versions.

A chart is one region's ranked list for one week. The source republishes it with revised ranks
under later refresh dates; each published version is a listing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count_if,
    lag,
    lead,
    size,
    struct,
    when,
)

from termatlas.functions.dates import parse_date
from termatlas.functions.ranks import TOP_RANKS
from termatlas.operators.cleaning import coerce_dates
from termatlas.operators.filters import filter_rank_band, all_not_null
from termatlas.operators.joins import lookup_join
from termatlas.operators.ordering import filter_group_max
from termatlas.schemas import DATE, DATE_COLUMNS, DOUBLE, INT, TEXT, columns

CHART_KEYS = ["country_code", "region_name", "week"]
LISTING_KEYS = [*CHART_KEYS, "refresh_date"]
ENTRIES_SCHEMA = columns(
    country_code=TEXT,
    region_name=TEXT,
    week=DATE,
    refresh_date=DATE,
    rank=INT,
    term=TEXT,
    score=DOUBLE,
)


def valid_listing_rows(observations: DataFrame) -> DataFrame:
    """Parse dates and return the rows whose listing keys are all non-null."""
    return coerce_dates(observations).filter(all_not_null(*LISTING_KEYS))


def invalid_listing_rows(observations: DataFrame) -> DataFrame:
    """Return raw rows with null or unparseable listing keys, naming those columns in `unusable`."""
    key_values = {
        c: parse_date(col(c)) if c in DATE_COLUMNS else col(c) for c in LISTING_KEYS
    }
    invalid_keys = concat_ws(
        ", ", *(when(value.isNull(), name) for name, value in key_values.items())
    )
    return observations.withColumn("unusable", invalid_keys).filter(
        col("unusable") != ""
    )


def get_latest_entries(
    entries: DataFrame, newest: Sequence[str] = ("refresh_date",)
) -> DataFrame:
    """Deduplicate entries and keep each chart's latest, as determined by the `newest` columns."""
    return filter_group_max(entries.distinct(), CHART_KEYS, struct(*newest))


def merge_publications(
    stored: DataFrame, delivered: DataFrame, newest: Sequence[str] = ("refresh_date",)
) -> DataFrame:
    """Upsert `delivered` charts into `stored` via `get_latest_entries`, leaving others unchanged."""
    incoming_keys = delivered.select(*CHART_KEYS).distinct()
    affected = lookup_join(stored, incoming_keys, CHART_KEYS, "left_semi").unionByName(
        delivered
    )
    unaffected = lookup_join(stored, incoming_keys, CHART_KEYS, "left_anti")
    return unaffected.unionByName(get_latest_entries(affected, newest))


def chart_completeness(observations: DataFrame) -> DataFrame:
    """Return listings whose top five has `missing_ranks` or `contested_ranks` (multiple terms)."""
    is_top_entry = col("rank").between(1, TOP_RANKS) & all_not_null("term")
    entries = valid_listing_rows(observations).select(
        *LISTING_KEYS,
        when(is_top_entry, col("rank")).alias("rank"),
        when(is_top_entry, col("term")).alias("term"),
    )
    term_counts = {
        rank: count_if(col("rank") == rank) for rank in range(1, TOP_RANKS + 1)
    }
    missing_ranks = _ranks_where(
        {rank: count == 0 for rank, count in term_counts.items()}
    )
    duplicate_ranks = _ranks_where(
        {rank: count > 1 for rank, count in term_counts.items()}
    )
    return (
        entries.distinct()
        .groupBy(*LISTING_KEYS)
        .agg(
            missing_ranks.alias("missing_ranks"),
            duplicate_ranks.alias("contested_ranks"),
        )
        .filter(size("missing_ranks") + size("contested_ranks") > 0)
    )


def rank_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history (`valid_from`, `valid_to`) of each chart's top-five terms by rank.

    The current record has a null `valid_to`. If a listing has several terms at one rank, the one
    that sorts first is used. The windows process one row per refresh date, regardless of input size.
    """
    rank_keys = [*CHART_KEYS, "rank"]
    history_window = Window.partitionBy(*rank_keys).orderBy("valid_from")
    snapshots = (
        valid_listing_rows(filter_rank_band(observations).filter(all_not_null("term")))
        .groupBy(*rank_keys, col("refresh_date").alias("valid_from"))
        .agg(F.min("term").alias("term"))
    )
    changes = snapshots.withColumn("before", lag("term").over(history_window)).filter(
        ~col("term").eqNullSafe(col("before"))
    )
    valid_to = lead("valid_from").over(history_window)
    return changes.select(*rank_keys, "valid_from", valid_to.alias("valid_to"), "term")


def _ranks_where(conditions: dict[int, Column]) -> Column:
    return array_compact(
        array(*(when(condition, rank) for rank, condition in conditions.items()))
    )
