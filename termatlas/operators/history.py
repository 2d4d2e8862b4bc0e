"""Week-over-week term ranking metrics.

Every operator first aggregates to one row per term, location and week, so duplicates and refreshes
are removed before any window or join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from termatlas.functions.ranks import CHART_DEPTH, TOP_RANKS, popularity_pct
from termatlas.operators.cleaning import attach_term_groups, coerce_dates
from termatlas.operators.filters import filter_rank_band, filter_rank_one, all_not_null
from termatlas.operators.joins import join_on
from termatlas.operators.ordering import filter_group_max
from termatlas.operators.slices import REGION_KEYS

COUNTRY_WEEK_KEYS = ["country_name", "week"]
TERM_WEEK_KEYS = ["country_name", "translate", "week"]


def filter_valid_observations(
    observations: DataFrame, worst_rank: int = TOP_RANKS
) -> DataFrame:
    """Keep rows ranked 1 to `worst_rank` with a country, a translation and a parseable week."""
    ranked = filter_rank_band(observations, worst=worst_rank)
    return coerce_dates(ranked, ["week"]).filter(all_not_null(*TERM_WEEK_KEYS))


def weekly_group_leaders(df: DataFrame) -> DataFrame:
    """Return the term groups ranked first in the most regions for each country and week.

    `share` is their fraction of the regions that have a rank-one term that week. Ties are kept.
    """
    keys = [*COUNTRY_WEEK_KEYS, "final_term", "region_name_final"]
    rank_one = filter_rank_one(df).filter(all_not_null(*keys)).select(*keys).distinct()
    counts = rank_one.groupBy(*COUNTRY_WEEK_KEYS, "final_term").agg(
        count("*").alias("region_count")
    )
    totals = rank_one.groupBy(*COUNTRY_WEEK_KEYS).agg(
        count_distinct("region_name_final").alias("all")
    )
    leaders = filter_group_max(counts, COUNTRY_WEEK_KEYS, col("region_count"))
    share = col("region_count") / col("all")
    return join_on(leaders, totals, COUNTRY_WEEK_KEYS).select(
        *leaders.columns, share.alias("share")
    )


def latest_term_ranks(facts: DataFrame) -> DataFrame:
    """Return the latest rank and the all-time best rank for each term and region."""
    recency_key = struct("week", "refresh_date", (-col("rank")).alias("merit"))
    rank = -col("latest.merit")
    return (
        facts.filter(all_not_null("translate", "week", "refresh_date"))
        .groupBy(*REGION_KEYS, "translate")
        .agg(F.max(recency_key).alias("latest"), F.min("rank").alias("best_rank"))
        .select(
            *REGION_KEYS,
            "translate",
            "latest.week",
            "latest.refresh_date",
            rank.alias("rank"),
            popularity_pct(rank).alias("popularity"),
            "best_rank",
        )
    )


def rank_movement(observations: DataFrame) -> DataFrame:
    """Classify each term's seven-day rank change per country as entered, left, up, down or same.

    A week is compared only if the country has data on both dates. Each row is also exploded into
    the following week to supply `previous_rank`, which aligns the two weeks without a self-join.
    """
    rank = col("rank")
    previous_rank = col("previous_rank")
    lag_days = col("lag")
    ranks = (
        filter_valid_observations(observations, CHART_DEPTH)
        .withColumn("lag", explode(lit([0, 7])))
        .groupBy("country_name", date_add("week", lag_days).alias("week"), "translate")
        .agg(
            F.min(when(lag_days == 0, rank)).alias("rank"),
            F.min(when(lag_days == 7, rank)).alias("previous_rank"),
        )
    )
    has_both_weeks = (count(rank) > 0) & (count(previous_rank) > 0)
    weeks = (
        ranks.groupBy(*COUNTRY_WEEK_KEYS)
        .agg(has_both_weeks.alias("compared"))
        .filter("compared")
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return join_on(ranks, weeks, COUNTRY_WEEK_KEYS).select(
        *ranks.columns, movement.alias("movement")
    )


def term_streaks(observations: DataFrame) -> DataFrame:
    """Return each streak of consecutive weeks that a term spent in a country's top five.

    Weeks that start on different weekdays form separate streaks.
    """
    weeks = (
        filter_valid_observations(observations)
        .groupBy(*TERM_WEEK_KEYS)
        .agg(F.min("rank").alias("rank"))
        .withColumn("weekday", dayofweek("week"))
    )
    series_keys = ["country_name", "translate", "weekday"]
    row_num = row_number().over(Window.partitionBy(*series_keys).orderBy("week"))
    # Gaps and islands: subtracting `row_num` weeks maps every week of a streak to the same date.
    streaks = weeks.withColumn("run", date_sub("week", 7 * row_num)).groupBy(
        *series_keys, "run"
    )
    return streaks.agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        count("*").alias("week_count"),
        F.min("rank").alias("best_rank"),
    ).drop("weekday", "run")


def term_spread(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the first top-five week per country for term groups that charted in two or more."""
    first_seen = (
        coerce_dates(filter_rank_band(observations), ["week"])
        .filter(all_not_null(*COUNTRY_WEEK_KEYS))
        .groupBy("country_name", "translate")
        .agg(F.min("week").alias("week"))
        .transform(attach_term_groups, groups)
        .filter(all_not_null("final_term"))
        .groupBy("final_term", "country_name")
        .agg(F.min("week").alias("first_week"))
    )
    term_window = Window.partitionBy("final_term").orderBy("first_week")
    full_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return first_seen.select(
        "*",
        datediff("first_week", F.min("first_week").over(full_window)).alias(
            "days_behind"
        ),
        F.rank().over(term_window).alias("arrival"),
        count("*").over(full_window).alias("country_count"),
    ).filter(col("country_count") >= 2)
