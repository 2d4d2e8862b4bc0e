"""Streaming aggregations for the leaderboard, weekly reach, best ranks and data quality errors.

Per-term state is unbounded, so it is persisted in tables that each micro-batch is merged into.
Error counts have only one row per day, so they use a stateful aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from termatlas.functions.dates import month_key, parse_date, week_start
from termatlas.operators import audits, leaderboard, slices
from termatlas.operators.cleaning import attach_term_groups, coerce_dates
from termatlas.operators.filters import filter_rank_band, all_not_null
from termatlas.schemas import DATE, INT, LONG, TEXT, columns
from termatlas.sources.batch_tables import MergeTable, UpsertTable
from termatlas.streaming.runner import StreamJob

_COUNTRY_TERM_KEY = ["country_name", "translate"]
_WINDOW_TERM_KEY = ["window_start", "final_term"]


class Leaderboard(StreamJob):
    """Merges each micro-batch into the stored rank-one counts, then overwrites the leaderboard.

    Counts never decrease, so only the previous leaders and the updated counts need to be ranked.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        counts_schema = columns(country_name=TEXT, translate=TEXT, count=LONG)
        leaderboard_schema = columns(
            country_name=TEXT, top_terms=TEXT, count=LONG, position=INT
        )
        self.counts = UpsertTable(
            spark, f"{location}/counts", counts_schema, _COUNTRY_TERM_KEY
        )
        self.leaders = MergeTable(spark, f"{location}/leaders", counts_schema)
        self.board = MergeTable(spark, f"{location}/leaderboard", leaderboard_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(
            batch_id, leaderboard.count_rank_one_terms(batch_df), _merge_counts
        )
        # If no leaders are stored yet, every count is a candidate.
        updated_counts = (
            self.counts.written_by(batch_id)
            if self.leaders.exists()
            else self.counts.read()
        )
        candidates = self.leaders.read().unionByName(updated_counts)
        max_counts = candidates.groupBy(*_COUNTRY_TERM_KEY).agg(
            F.max("count").alias("count")
        )
        self.leaders.replace(batch_id, leaderboard.filter_top_terms(max_counts))
        self.board.replace(
            batch_id, leaderboard.country_leaderboard(self.leaders.read())
        )

    def result(self) -> DataFrame:
        return self.board.read()


class WeeklyReach(StreamJob):
    """Maintains row and country counts per term group and calendar week (Sunday to Saturday)."""

    def __init__(self, spark: SparkSession, location: str, term_groups: DataFrame):
        super().__init__(location)
        self.groups = term_groups
        key_schema = columns(window_start=DATE, final_term=TEXT)
        month_partition = month_key(col("window_start"))
        counts_schema = columns(key_schema, country_name=TEXT, count=LONG)
        reach_schema = columns(key_schema, row_count=LONG, country_count=LONG)
        self.counts = MergeTable(
            spark, f"{location}/counts", counts_schema, month_partition
        )
        self.windows = MergeTable(
            spark, f"{location}/windows", reach_schema, month_partition
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = week_start(parse_date(col("week"))).alias("window_start")
        batch_counts = (
            attach_term_groups(
                batch_df.groupBy(window_start, *_COUNTRY_TERM_KEY).count(), self.groups
            )
            .filter(all_not_null(*_WINDOW_TERM_KEY))
            .select(*self.counts.schema.names)
        )
        self.counts.merge(batch_id, batch_counts, _merge_counts)
        updated_counts = self.counts.read(self.counts.partitions_written_by(batch_id))
        reach_df = updated_counts.groupBy(*_WINDOW_TERM_KEY).agg(
            F.sum("count").alias("row_count"),
            count("country_name").alias("country_count"),
        )
        self.windows.replace(batch_id, reach_df)

    def result(self) -> DataFrame:
        return self.windows.read()


class BestRanks(StreamJob):
    """Maintains each term's best top-five rank per country and the latest week at that rank."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location)
        schema = columns(
            country_name=TEXT, translate=TEXT, rank=INT, week=DATE, popularity=INT
        )
        self.table = UpsertTable(
            spark, f"{location}/best_ranks", schema, _COUNTRY_TERM_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = coerce_dates(
            filter_rank_band(batch_df).filter(all_not_null(*_COUNTRY_TERM_KEY))
        )
        self.table.merge(
            batch_id,
            _get_best_ranks(ranked_df),
            lambda stored, new: _get_best_ranks(stored.unionByName(new)),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(StreamJob):
    """Maintains running row and data quality error counts per refresh date."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, location: str, countries: DataFrame):
        super().__init__(location)
        self.countries = countries
        schema = columns(
            refresh_date=DATE,
            row_count=LONG,
            invalid_weeks=LONG,
            missing_translations=LONG,
            country_mismatches=LONG,
            region_mismatches=LONG,
        )
        self.table = MergeTable(spark, f"{location}/faults", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return audits.error_counts_by_refresh_date(stream_df, self.countries)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.replace(batch_id, batch_df):
            # Spark only commits a batch's state when its rows are consumed, even on replay.
            batch_df.write.format("noop").mode("overwrite").save()

    def result(self) -> DataFrame:
        return self.table.read()


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    key_cols = stored.drop("count").columns
    return stored.unionByName(new).groupBy(*key_cols).agg(F.sum("count").alias("count"))


def _get_best_ranks(ranked_df: DataFrame) -> DataFrame:
    display_df = ranked_df.withColumnRenamed("translate", "display_term")
    group_cols = ["country_name"]
    best_ranks = slices.get_best_term_ranks(
        slices.compute_term_stats(display_df, group_cols), group_cols
    )
    return best_ranks.withColumnRenamed("display_term", "translate")
