"""Streaming ingestion jobs for cleaned records, the wide table, distinct facts and latest charts.

Existing rows are looked up in the target table, pruned to the months that a batch touches,
so these jobs keep no streaming state however long they run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termatlas.functions.dates import month_key
from termatlas.operators import charts
from termatlas.operators.cleaning import clean_trends
from termatlas.plans.incremental import get_quarantine_table, find_new_facts
from termatlas.plans.load import build_wide_rows
from termatlas.schemas import CLEANED, FACTS, TEXT, WIDE, columns
from termatlas.sources import extracts
from termatlas.sources.batch_tables import AppendTable, MergeTable
from termatlas.sources.files import escape_glob
from termatlas.streaming.runner import StreamJob


class CsvIngest(StreamJob):
    """Appends cleaned records from incoming CSV files and quarantines rejected lines.

    The stream has one row per file: either (file_name, content) or a `path` from `watch_files`.
    Files passed by path can be of any size and are read in parallel by multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        aliases: DataFrame,
        multi_line: bool = False,
    ):
        super().__init__(location)
        self.aliases = aliases
        self.multi_line = multi_line
        file_schema = columns(file_name=TEXT)
        self.records = AppendTable(
            spark, f"{location}/records", columns(file_schema, CLEANED)
        )
        self.quarantine = AppendTable(
            spark, f"{location}/quarantine", columns(file_schema, line=TEXT)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if "content" in batch_df.columns:
            lines_df = extracts.split_document_lines(batch_df)
        else:
            # Safe to collect: the source limits the number of files per micro-batch.
            paths = [escape_glob(row.path) for row in batch_df.collect()]
            lines_df = extracts.read_csv_lines(
                batch_df.sparkSession, paths, self.multi_line
            )
        parsed_df = extracts.parse_lines(lines_df)
        self.quarantine.append(batch_id, extracts.get_rejected_records(parsed_df))
        self.records.append(
            batch_id,
            clean_trends(extracts.get_accepted_records(parsed_df), self.aliases),
        )

    def result(self) -> DataFrame:
        return self.records.read()


class WideTable(StreamJob):
    """Cleans incoming observations, adds their term groups and appends them to the wide table."""

    def __init__(
        self, spark: SparkSession, location: str, aliases: DataFrame, groups: DataFrame
    ):
        super().__init__(location)
        self.aliases, self.groups = aliases, groups
        self.table = AppendTable(spark, f"{location}/wide", WIDE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, build_wide_rows(batch_df, self.aliases, self.groups)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DistinctFacts(StreamJob):
    """Appends facts, deduplicating across batches no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        self.table = AppendTable(
            spark, f"{location}/facts", FACTS, month_key(col("week"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # The first batch has no stored facts to join, so it stays in its bounded week ranges.
        is_first_batch = not self.table.batches()
        self.table.append(
            batch_id, find_new_facts(self.table, batch_df), arranged=is_first_batch
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LatestCharts(StreamJob):
    """Upserts each chart's latest publication.

    Rows with the same refresh date accumulate across batches.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        month_partition = month_key(col("week"))
        self.table = MergeTable(
            spark, f"{location}/charts", charts.ENTRIES_SCHEMA, month_partition
        )
        self.quarantine = get_quarantine_table(spark, f"{location}/quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_id, charts.invalid_listing_rows(batch_df))
        entries_df = charts.valid_listing_rows(batch_df).select(
            *charts.ENTRIES_SCHEMA.names
        )
        self.table.merge(batch_id, entries_df, charts.merge_publications)

    def result(self) -> DataFrame:
        return self.table.read()
