"""Streaming queries. Each processes all available input and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.queries.cleaning import COERCE_DATES_SQL, with_term_groups_sql
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs
from termatlas.streaming import aggregates, ingest


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each input CSV file exactly once and return the cleaned records."""
    inputs = Inputs(spark, data_dir)
    job = ingest.CsvIngest(
        spark, create_temp_folder(spark, "stream"), inputs["region_aliases"]
    )
    return job.catch_up(inputs.stream("csv_files"))


def stream_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the wide table from the observation stream."""
    inputs = Inputs(spark, data_dir)
    location = create_temp_folder(spark, "stream")
    job = ingest.WideTable(
        spark, location, inputs["region_aliases"], inputs["term_groups"]
    )
    return job.catch_up(inputs.stream("observations"))


def stream_distinct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed facts, regardless of how late duplicates arrive."""
    job = ingest.DistinctFacts(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("observations"))


def stream_latest_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each chart, even when refreshes arrive out of order."""
    job = ingest.LatestCharts(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("observations"))


LATEST_CHARTS_SQL = f"""
SELECT DISTINCT country_code, region_name, week, refresh_date, rank, term, score
FROM ({COERCE_DATES_SQL})
WHERE COLUMNS(['country_code', 'region_name', 'week', 'refresh_date']) IS NOT NULL
QUALIFY refresh_date = max(refresh_date) OVER (PARTITION BY country_code, region_name, week)
"""


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the leaderboard of the most frequent rank-one terms per country."""
    job = aggregates.Leaderboard(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("observations"))


def stream_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and distinct countries per term group and calendar week."""
    inputs = Inputs(spark, data_dir)
    job = aggregates.WeeklyReach(
        spark, create_temp_folder(spark, "stream"), inputs["term_groups"]
    )
    return job.catch_up(inputs.stream("observations"))


WEEKLY_REACH_SQL = f"""
SELECT week - dayofweek(week)::INT AS window_start, final_term, count(*) AS row_count,
       count(DISTINCT country_name) AS country_count
FROM ({with_term_groups_sql(COERCE_DATES_SQL)})
WHERE week IS NOT NULL AND final_term IS NOT NULL GROUP BY ALL
"""


def stream_best_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each term's best rank per country."""
    job = aggregates.BestRanks(spark, create_temp_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("observations"))


BEST_COUNTRY_RANKS_SQL = f"""
SELECT country_name, translate, rank, week, (6 - rank) * 20 AS popularity
FROM ({COERCE_DATES_SQL})
WHERE rank BETWEEN 1 AND 5 AND country_name IS NOT NULL AND translate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_name, translate ORDER BY rank, week DESC NULLS LAST)
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of rows and data quality issues per refresh date."""
    inputs = Inputs(spark, data_dir)
    job = aggregates.QualityMonitor(
        spark, create_temp_folder(spark, "stream"), inputs["country_reference"]
    )
    return job.catch_up(inputs.stream("observations"))


QUALITY_ISSUES_BY_REFRESH_DATE_SQL = f"""
SELECT refresh_date, count(*) AS row_count, count(*) - count(week) AS invalid_weeks,
       count(*) - count(translate) AS missing_translations,
       count(*) FILTER ((o.country_code = r.country_code) IS NOT TRUE) AS country_mismatches,
       count(*) FILTER ((left(region_code, 2) = o.country_code) IS NOT TRUE) AS region_mismatches
FROM ({COERCE_DATES_SQL}) o LEFT JOIN country_reference r USING (country_name)
GROUP BY refresh_date
"""
