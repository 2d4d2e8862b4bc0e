"""Global leaderboard: top terms per country and term group popularity across countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
)

from termatlas.operators.cleaning import attach_term_groups, coerce_dates
from termatlas.operators.filters import filter_rank_one, all_not_null
from termatlas.operators.ordering import (
    filter_group_max,
    add_row_numbers,
    add_group_row_numbers,
)
from termatlas.operators.slices import filter_rankable

PAGE_SIZE = 6


def count_rank_one_terms(df: DataFrame) -> DataFrame:
    """Count rank-one rows per country and translation, including duplicates."""
    keys = ["country_name", "translate"]
    return filter_rank_one(df).filter(all_not_null(*keys)).groupBy(*keys).count()


def filter_top_terms(counts: DataFrame) -> DataFrame:
    """Keep the terms with the highest rank-one count in each country."""
    return filter_group_max(counts, ["country_name"], col("count"))


def top_terms_by_country(counts: DataFrame) -> DataFrame:
    """Return each country's highest rank-one `count`, listing all tied terms in `top_terms`."""
    top_terms = array_join(sort_array(collect_list("translate")), ", ")
    return (
        filter_top_terms(counts)
        .groupBy("country_name")
        .agg(top_terms.alias("top_terms"), F.max("count").alias("count"))
    )


def country_leaderboard(counts: DataFrame) -> DataFrame:
    """Return `top_terms_by_country` with a `position` by descending count, then country name."""
    order = [desc("count"), "country_name"]
    leaderboard = add_row_numbers(top_terms_by_country(counts), "position", order=order)
    return leaderboard.withColumn("position", col("position").cast("int"))


def paginate(leaderboard: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Add the 1-based `page` for each position and the total `page_count`."""
    paged = leaderboard.withColumn("page", ceil(col("position") / size).cast("int"))
    return paged.withColumn("page_count", paged.agg(F.max("page")).scalar())


def get_leaderboard_page(
    leaderboard: DataFrame, page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of the leaderboard, sorted by position."""
    return paginate(leaderboard, size).filter(col("page") == page).orderBy("position")


def term_reach_by_country(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each term group's row `count` per country, with a `position` by ascending count.

    Rows are aggregated before the join to `groups`, so a hot translation joins once per country.
    """
    grouped = observations.filter(all_not_null("country_name")).groupBy(
        "country_name", "translate"
    )
    reach = (
        attach_term_groups(grouped.count(), groups)
        .filter(all_not_null("final_term"))
        .groupBy("final_term", "country_name")
        .agg(F.sum("count").alias("count"))
    )
    term_window = Window.partitionBy("final_term").orderBy("count", "country_name")
    return reach.withColumn("position", row_number().over(term_window))


def map_translations_to_groups(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each distinct translation to its term group."""
    return attach_term_groups(observations.select("translate").distinct(), groups)


def get_sorted_options(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of `column` with their `position` in ascending order."""
    values = df.select(column).filter(all_not_null(column)).distinct()
    return add_row_numbers(values, "position", order=[column]).select(
        "position", column
    )


def build_selector_options(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Build sorted option lists for the term group, country and week selectors."""
    country_weeks = (
        filter_rankable(observations).select("country_name", "week").distinct()
    )
    country_weeks = coerce_dates(country_weeks, ["week"]).withColumn(
        "week", col("week").cast("string")
    )
    options = (
        map_translations_to_groups(observations, groups)
        .unpivot([], ["final_term"], "list_name", "value")
        .unionByName(
            country_weeks.unpivot([], ["country_name", "week"], "list_name", "value")
        )
        .distinct()
        .filter(all_not_null("value"))
    )
    numbered = add_group_row_numbers(
        options, "position", by=["list_name"], order=["value"]
    )
    return numbered.select("list_name", "position", "value")
