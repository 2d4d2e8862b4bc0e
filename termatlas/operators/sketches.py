"""Approximate aggregations using mergeable sketches, whose size does not grow with row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from termatlas.functions.ranks import CHART_DEPTH
from termatlas.operators.cleaning import coerce_dates
from termatlas.operators.filters import filter_rank_band, is_finite, all_not_null
from termatlas.operators.joins import join_on, lookup_join, spread
from termatlas.operators.selections import explode_periods, with_periods
from termatlas.operators.slices import display_term

# 2^14 HyperLogLog registers: at most 16 KiB, with a standard error below 1%.
LOG_REGISTERS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_COUNT_COLUMNS = ("ranked_terms", "rank_one_terms")


def build_term_sketches(observations: DataFrame) -> DataFrame:
    """Build HLL sketches of top-five and rank-1 terms per country, period and display language."""
    ranked = coerce_dates(
        filter_rank_band(observations).filter(all_not_null("country_name")), ["week"]
    )
    ranked = ranked.withColumn("translated", explode(lit([True, False])))
    display_terms = display_term(ranked, col("translated")).filter(
        all_not_null("display_term")
    )
    # Hash terms first, since Spark's HLL sketch would otherwise skip empty strings.
    term_hash = xxhash64("display_term")
    inputs = {
        "ranked_terms": term_hash,
        "rank_one_terms": when(col("rank") == 1, term_hash),
    }
    weekly = display_terms.groupBy("country_name", "week", "translated").agg(
        *(
            hll_sketch_agg(inputs[name], LOG_REGISTERS).alias(name)
            for name in _COUNT_COLUMNS
        )
    )
    by_period = explode_periods(weekly).groupBy("country_name", "period", "translated")
    return by_period.agg(*(hll_union_agg(name).alias(name) for name in _COUNT_COLUMNS))


def estimate_request_metrics(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate distinct term counts for each request's country and weeks.

    Only the output of `build_term_sketches` is needed.
    """
    group_keys = ["country_name", "periods", "translated"]
    normalized = (
        with_periods(requests)
        .fillna({"translated": True})
        .select("request_id", *group_keys)
    )
    # Each group's periods are co-located, so its sketches are merged in the same task as the lookup.
    estimates = (
        spread(normalized.select(*group_keys).distinct(), *group_keys)
        .withColumn("period", explode("periods"))
        .transform(
            lookup_join, sketches, ["country_name", "period", "translated"], "inner"
        )
        .groupBy(*group_keys)
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
    )
    return (
        join_on(normalized, estimates, group_keys, "left")
        .select("request_id", *_COUNT_COLUMNS)
        .fillna(0)
    )


def estimate_frequent_terms(
    observations: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find the translations that account for at least `min_support` of each country's rows.

    Translations below half of `min_support` are never returned. A frequent-items sketch with k
    counters has an error of at most 3.5 / k of the rows. The sketch is sized to keep that error
    below a quarter of `min_support`, and estimates are filtered at three quarters of it.
    """
    max_items = lit(int(2 / min_support))
    num_counters = lit(int(16 / min_support))
    top_k = call_function("approx_top_k", col("translate"), max_items, num_counters)
    estimates = inline("heaviest").alias("translate", "estimated_rows")
    return (
        observations.filter(all_not_null("country_name", "translate"))
        .groupBy("country_name")
        .agg(top_k.alias("heaviest"), count("*").alias("country_rows"))
        .select("country_name", estimates, "country_rows")
        .filter(col("estimated_rows") >= 0.75 * min_support * col("country_rows"))
    )


def estimate_score_quantiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate score `QUANTILES` per country and rank, with relative rank error 1 / `accuracy`."""
    estimates = percentile_approx("score", list(QUANTILES.values()), accuracy)
    return (
        filter_rank_band(observations, worst=CHART_DEPTH)
        .filter(all_not_null("country_name") & is_finite(col("score")))
        .groupBy("country_name", "rank")
        .agg(
            count("*").alias("scored_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
