"""End-to-end refresh pipeline: extract, clean, load and report."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from termatlas.operators.cleaning import AliasMode
from termatlas.operators.filters import all_not_null
from termatlas.operators.leaderboard import top_terms_by_country
from termatlas.operators.star import star_join
from termatlas.plans.clean import clean_and_export
from termatlas.plans.extract import extract_csv
from termatlas.plans.load import load_star_schema
from termatlas.plans.publishing import publish
from termatlas.plans.reports import grouped_rank_one_counts
from termatlas.scratch import materialize
from termatlas.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. Downstream stages are not run."""


def full_refresh(
    lines: DataFrame,
    aliases: DataFrame,
    groups: DataFrame,
    countries: DataFrame,
    boundaries: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    mode: AliasMode = AliasMode.LITERAL,
) -> DataFrame:
    """Parse and clean raw CSV lines, load the warehouse and publish `country_figures`.

    The refresh is idempotent because each stage overwrites its own output.
    """
    with _stage("extract"):
        observations = extract_csv(lines, f"{output_dir}/extract").records.drop(
            "file_name"
        )
    with _stage("clean"):
        cleaned = clean_and_export(
            observations, aliases, countries, boundaries, output_dir, mode
        )
    with _stage("load"):
        # Materialize so the CSV is parsed once and each table reads only the columns it needs.
        cleaned = materialize(cleaned)
        load_star_schema(cleaned, aliases, groups, warehouse, mode)
    with _stage("report"):
        metrics = country_figures(cleaned, groups, star_join(warehouse.star()))
        return publish(metrics, f"{output_dir}/country_figures")


def country_figures(
    cleaned: DataFrame, groups: DataFrame, joined: DataFrame
) -> DataFrame:
    """Return cleaned and joined row counts, top terms and distinct term counts per country."""
    top_terms = top_terms_by_country(grouped_rank_one_counts(cleaned, groups))
    regional_counts = joined.groupBy("country_name").agg(
        count("*").alias("joined_rows"),
        count_distinct("translate").alias("ranked_terms"),
    )
    return (
        cleaned.filter(all_not_null("country_name"))
        .groupBy("country_name")
        .agg(count("*").alias("cleaned_rows"))
        .join(top_terms.withColumnRenamed("count", "top_count"), "country_name", "left")
        .join(regional_counts, "country_name", "left")
        .fillna(0, ["joined_rows", "ranked_terms"])
    )


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("Starting stage %s", name)
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"Stage {name} failed") from error
