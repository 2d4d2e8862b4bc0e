"""Helpers for writing job reports as Parquet."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from termatlas.session import run_concurrently
from termatlas.sources.files import read_back, get_overwrite_writer

log = logging.getLogger(__name__)


def publish(report: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path`, log its row count and return the stored rows."""
    get_overwrite_writer(report, path).parquet(path)
    stored = read_back(report, path)
    if log.isEnabledFor(logging.INFO):
        log.info("Wrote %d rows to %s", stored.count(), path)
    return stored


def publish_all(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish independent reports concurrently, each under its name in `output_dir`."""
    spark = next(iter(reports.values())).sparkSession
    tasks = (
        partial(publish, report, f"{output_dir}/{name}")
        for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *tasks)))
