"""Extract jobs that parse raw CSV lines into typed rows and export a subset of the history."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from termatlas.functions.ranks import TOP_RANKS
from termatlas.operators.filters import filter_rank_band, filter_weeks
from termatlas.plans.publishing import publish_all
from termatlas.sources import extracts
from termatlas.sources.csv_tables import write_csv

log = logging.getLogger(__name__)

# The two weeks that the default study covers.
STUDY_WEEKS = (datetime.date(2025, 3, 16), datetime.date(2025, 3, 25))


@dataclass(frozen=True)
class ExtractResult:
    """Stored output of an extract: typed `records`, `quarantined` lines and the record count."""

    records: DataFrame
    quarantined: DataFrame
    rows_read: int


def extract_csv(lines: DataFrame, output_dir: str) -> ExtractResult:
    """Parse CSV lines, writing typed rows to `records` and overlong lines to `quarantine`.

    `lines` comes from `extracts.read_csv_lines` or `extracts.split_document_lines`.
    """
    parsed = extracts.parse_lines(lines)
    accepted = extracts.get_accepted_records(parsed)
    rejected = extracts.get_rejected_records(parsed)
    stored = publish_all({"records": accepted, "quarantine": rejected}, output_dir)
    rows_read = stored["records"].count()
    log.info("Read %d rows", rows_read)
    return ExtractResult(stored["records"], stored["quarantine"], rows_read)


def study_subset(
    observations: DataFrame,
    output_dir: str,
    weeks: Sequence[datetime.date] = STUDY_WEEKS,
    min_rank: int = 1,
    max_rank: int = TOP_RANKS,
) -> DataFrame:
    """Filter by week and rank range, and write the rows unchanged as CSV under `study_subset`."""
    subset = filter_weeks(filter_rank_band(observations, min_rank, max_rank), weeks)
    write_csv(subset, f"{output_dir}/study_subset")
    return subset
