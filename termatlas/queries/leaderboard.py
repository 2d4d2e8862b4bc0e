"""Queries for the global page: top terms per country and reach per term group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termatlas.operators import leaderboard
from termatlas.operators.ordering import flag_group_max
from termatlas.plans import reports
from termatlas.queries.cleaning import ATTACH_TERM_GROUPS_SQL
from termatlas.queries.regional import RANKED_FACTS_SQL
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs


def rank_one_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rank-one rows per country and translation, flagging each country's highest counts."""
    return flag_group_max(_counts(spark, data_dir), ["country_name"], col("count"))


RANK_ONE_COUNTS_SQL = """
SELECT country_name, translate, count(*) AS count,
       count(*) = max(count(*)) OVER (PARTITION BY country_name) AS is_leader
FROM observations
WHERE rank = 1 AND country_name IS NOT NULL AND translate IS NOT NULL
GROUP BY country_name, translate
"""


def top_terms_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms most often ranked first in each country."""
    return leaderboard.top_terms_by_country(_counts(spark, data_dir))


TOP_TERMS_BY_COUNTRY_SQL = f"""
SELECT country_name, string_agg(translate, ', ' ORDER BY translate) AS top_terms, count
FROM ({RANK_ONE_COUNTS_SQL}) WHERE is_leader GROUP BY country_name, count
"""


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the rank-one count of their top terms."""
    return leaderboard.country_leaderboard(_counts(spark, data_dir))


COUNTRY_LEADERBOARD_SQL = f"""
SELECT *, row_number() OVER (ORDER BY count DESC, country_name)::INT AS position
FROM ({TOP_TERMS_BY_COUNTRY_SQL})
"""


def leaderboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the leaderboard with the total page count."""
    return leaderboard.get_leaderboard_page(
        country_leaderboard(spark, data_dir), page=1
    )


LEADERBOARD_PAGE_SQL = f"""
SELECT *, 1 AS page, ceil(count(*) OVER () / 6)::INT AS page_count
FROM ({COUNTRY_LEADERBOARD_SQL}) ORDER BY position LIMIT 6
"""


def global_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the global report job and return its paginated leaderboard."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_temp_folder(spark, "global")
    return reports.write_global_report(
        inputs["observations"], inputs["term_groups"], output_dir
    )


PAGED_LEADERBOARD_SQL = f"""
WITH grouped AS ({ATTACH_TERM_GROUPS_SQL})
SELECT *, ceil(position / 6)::INT AS page, ceil(count(*) OVER () / 6)::INT AS page_count
FROM (WITH observations AS (FROM grouped) {COUNTRY_LEADERBOARD_SQL})
"""


def term_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each term group was a top search in each country."""
    inputs = Inputs(spark, data_dir)
    return leaderboard.term_reach_by_country(
        inputs["observations"], inputs["term_groups"]
    )


TERM_REACH_BY_COUNTRY_SQL = f"""
SELECT final_term, country_name, count(*) AS count,
       row_number() OVER (PARTITION BY final_term ORDER BY count(*), country_name)::INT AS position
FROM ({ATTACH_TERM_GROUPS_SQL})
WHERE final_term IS NOT NULL AND country_name IS NOT NULL
GROUP BY final_term, country_name
"""


def selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the term group, country and week selectors."""
    inputs = Inputs(spark, data_dir)
    return leaderboard.build_selector_options(
        inputs["observations"], inputs["term_groups"]
    )


SELECTOR_OPTIONS_SQL = f"""
WITH facts AS ({RANKED_FACTS_SQL})
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY value) AS position, value
FROM (
    SELECT 'final_term' AS list_name, final_term AS value FROM ({ATTACH_TERM_GROUPS_SQL})
    UNION SELECT 'country_name', country_name FROM facts
    UNION SELECT 'week', week::VARCHAR FROM facts
) WHERE value IS NOT NULL
"""


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard.count_rank_one_terms(Inputs(spark, data_dir)["observations"])
