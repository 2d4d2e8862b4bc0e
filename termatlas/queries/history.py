"""Term trend queries: weekly leaders, rank changes, streaks, spread, revisions and affinity."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.operators import affinity, charts, history
from termatlas.operators.filters import filter_rank_one
from termatlas.plans.load import build_wide_rows
from termatlas.queries.cleaning import COERCE_DATES_SQL, with_term_groups_sql
from termatlas.queries.regional import RANKED_FACTS_SQL
from termatlas.queries.shared import get_ranked_facts, get_load_inputs
from termatlas.queries.warehouse import WIDE_TABLE_SQL
from termatlas.sources.inputs import Inputs

TOP_FIVE_SQL = f"SELECT * FROM ({COERCE_DATES_SQL}) WHERE rank BETWEEN 1 AND 5"


def weekly_group_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term groups ranked first in the most regions, per country and week."""
    observations, aliases, groups = get_load_inputs(Inputs(spark, data_dir))
    return history.weekly_group_leaders(
        build_wide_rows(filter_rank_one(observations), aliases, groups)
    )


WEEKLY_GROUP_LEADERS_SQL = f"""
WITH firsts AS (
    SELECT *, count(DISTINCT region_name_final) OVER (PARTITION BY country_name, week) AS regions
    FROM ({WIDE_TABLE_SQL})
    WHERE rank = 1
      AND COLUMNS(['country_name', 'week', 'region_name_final', 'final_term']) IS NOT NULL
)
SELECT country_name, week, final_term, count(DISTINCT region_name_final) AS region_count,
       region_count / regions AS share
FROM firsts GROUP BY country_name, week, final_term, regions
QUALIFY 1 = rank() OVER (PARTITION BY country_name, week ORDER BY region_count DESC)
"""


def latest_term_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's latest rank and all-time best rank per region."""
    return history.latest_term_ranks(get_ranked_facts(Inputs(spark, data_dir)))


LATEST_TERM_RANKS_SQL = f"""
SELECT country_name, region_name_norm, translate, week, refresh_date, rank,
       (6 - rank) * 20 AS popularity, min(rank) OVER place AS best_rank
FROM ({RANKED_FACTS_SQL})
WHERE COLUMNS(['translate', 'week', 'refresh_date']) IS NOT NULL
WINDOW place AS (PARTITION BY country_name, region_name_norm, translate)
QUALIFY 1 = row_number() OVER (place ORDER BY week DESC, refresh_date DESC, rank)
"""


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify week-over-week rank changes per country as entered, left, up, down or same."""
    return history.rank_movement(Inputs(spark, data_dir)["observations"])


RANK_MOVEMENT_SQL = f"""
WITH later AS (
    SELECT country_name, week, translate, min(rank) AS rank FROM ({COERCE_DATES_SQL})
    WHERE rank BETWEEN 1 AND 25 AND COLUMNS(['country_name', 'translate', 'week']) IS NOT NULL
    GROUP BY ALL
), earlier AS (SELECT country_name, week + 7 AS week, translate, rank AS previous_rank FROM later)
SELECT country_name, week, translate, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM (FROM later FULL JOIN earlier USING (country_name, week, translate))
SEMI JOIN later USING (country_name, week)
SEMI JOIN earlier USING (country_name, week)
"""


def term_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive weeks that a term spent in a country's top five."""
    return history.term_streaks(Inputs(spark, data_dir)["observations"])


TERM_STREAKS_SQL = f"""
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT country_name, translate, week, min(rank) AS rank FROM ({TOP_FIVE_SQL})
    WHERE COLUMNS(['country_name', 'translate', 'week']) IS NOT NULL GROUP BY ALL
), chained AS (
    SELECT s.*, s.week AS first_week FROM seen s ANTI JOIN seen p
      ON (p.country_name, p.translate, p.week + 7) = (s.country_name, s.translate, s.week)
    UNION ALL
    SELECT s.*, p.first_week FROM seen s JOIN chained p
      ON (p.country_name, p.translate, p.week + 7) = (s.country_name, s.translate, s.week)
)
SELECT country_name, translate, first_week, max(week) AS last_week, count(*) AS week_count,
       min(rank) AS best_rank
FROM chained GROUP BY ALL
"""


def term_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term group's first top-five week per country and its lag behind the earliest."""
    inputs = Inputs(spark, data_dir)
    return history.term_spread(inputs["observations"], inputs["term_groups"])


TERM_SPREAD_SQL = f"""
SELECT *, (first_week - min(first_week) OVER term)::INT AS days_behind,
       rank() OVER (term ORDER BY first_week)::INT AS arrival, count(*) OVER term AS country_count
FROM (
    SELECT final_term, country_name, min(week) AS first_week
    FROM ({with_term_groups_sql(TOP_FIVE_SQL)})
    WHERE COLUMNS(['final_term', 'country_name', 'week']) IS NOT NULL GROUP BY ALL
)
WINDOW term AS (PARTITION BY final_term)
QUALIFY country_count >= 2
"""


def rank_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the term at each top-five rank, versioned by refresh date."""
    return charts.rank_revision_history(Inputs(spark, data_dir)["observations"])


RANK_REVISION_HISTORY_SQL = f"""
WITH holders AS (
    SELECT country_code, region_name, week, rank, refresh_date AS valid_from, min(term) AS term
    FROM ({TOP_FIVE_SQL})
    WHERE COLUMNS(['country_code', 'region_name', 'week', 'refresh_date', 'term']) IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM holders
    QUALIFY term IS DISTINCT FROM lag(term) OVER (
        PARTITION BY country_code, region_name, week, rank ORDER BY valid_from)
)
SELECT * EXCLUDE (term), lead(valid_from) OVER (
           PARTITION BY country_code, region_name, week, rank ORDER BY valid_from) AS valid_to, term
FROM changes
"""


def country_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Jaccard similarity between countries over their top-five term groups."""
    inputs = Inputs(spark, data_dir)
    return affinity.country_similarity(inputs["observations"], inputs["term_groups"])


COUNTRY_SIMILARITY_SQL = f"""
WITH reached AS (
    SELECT country_name, final_term, count(*) OVER (PARTITION BY country_name) AS terms
    FROM ({with_term_groups_sql(TOP_FIVE_SQL)})
    WHERE country_name IS NOT NULL AND final_term IS NOT NULL GROUP BY country_name, final_term
)
SELECT a.country_name AS country_a, b.country_name AS country_b, a.terms AS terms_a,
       b.terms AS terms_b, count(*) AS shared_terms,
       count(*) / (a.terms + b.terms - count(*)) AS jaccard
FROM reached a JOIN reached b ON a.final_term = b.final_term AND a.country_name < b.country_name
GROUP BY a.country_name, b.country_name, a.terms, b.terms
"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five terms that most often co-occur with each term in a regional top five."""
    return affinity.related_terms(Inputs(spark, data_dir)["observations"])


RELATED_TERMS_SQL = f"""
WITH members AS (
    SELECT (country_code, region_name, week, refresh_date) AS listing, translate,
           count(*) OVER (PARTITION BY translate) AS listings
    FROM ({TOP_FIVE_SQL})
    WHERE COLUMNS(['country_code', 'region_name', 'week', 'refresh_date', 'translate']) IS NOT NULL
    GROUP BY listing, translate
)
SELECT a.translate, b.translate AS related, count(*) AS together,
       count(*) / a.listings AS confidence,
       row_number() OVER (PARTITION BY a.translate ORDER BY count(*) DESC, b.translate)::INT
           AS position
FROM members a JOIN members b ON a.listing = b.listing AND a.translate <> b.translate
GROUP BY a.translate, b.translate, a.listings HAVING together >= 2
QUALIFY position <= 5
"""


def distinctive_region_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five terms with the highest lift relative to its country."""
    return affinity.distinctive_region_terms(get_ranked_facts(Inputs(spark, data_dir)))


DISTINCTIVE_REGION_TERMS_SQL = f"""
SELECT country_name, region_name_norm, translate, region_rows, country_rows,
       (region_rows / region_total) / (country_rows / country_total) AS lift,
       row_number() OVER (PARTITION BY country_name, region_name_norm
           ORDER BY region_rows / country_rows DESC, region_rows DESC, translate)::INT AS position
FROM (
    SELECT country_name, region_name_norm, translate, count(*) AS region_rows,
           sum(count(*)) OVER (PARTITION BY country_name, translate)::BIGINT AS country_rows,
           sum(count(*)) OVER (PARTITION BY country_name, region_name_norm) AS region_total,
           sum(count(*)) OVER (PARTITION BY country_name) AS country_total
    FROM ({RANKED_FACTS_SQL}) WHERE translate IS NOT NULL
    GROUP BY country_name, region_name_norm, translate
) WHERE region_rows >= 3
QUALIFY position <= 5
"""
