"""Predict which terms will remain in a country's top five the following week."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    lit,
    log1p,
    unix_date,
    when,
)

from termatlas.models.classifier import (
    ClassificationResult,
    area_under_roc,
    fit_classifier,
)
from termatlas.operators.history import (
    COUNTRY_WEEK_KEYS,
    TERM_WEEK_KEYS,
    filter_valid_observations,
)
from termatlas.operators.joins import join_on
from termatlas.scratch import materialize

log = logging.getLogger(__name__)

FIRST_PREDICTED_WEEK = datetime.date(2025, 3, 9)


def predict_retention(
    observations: DataFrame, first_week: datetime.date = FIRST_PREDICTED_WEEK
) -> ClassificationResult:
    """Return `p_stay` and the label `stayed` per term, country and week from `first_week` onward.

    `stayed` is null if the country has no data for the following week. To avoid leakage, the model
    is trained only on rows whose label was known before `first_week`.
    """
    features = _build_features()
    term_weeks = materialize(
        filter_valid_observations(observations)
        .groupBy(*TERM_WEEK_KEYS)
        .agg(
            count("*").alias("rows"),
            F.min("rank").alias("best"),
            avg("rank").alias("mean"),
        )
    )
    features_df = _with_outcome(_with_context(term_weeks), term_weeks).withColumns(
        features
    )
    examples = materialize(features_df.select(*TERM_WEEK_KEYS, "stayed", *features))

    is_train = isnotnull("stayed") & (date_add("week", 7) < lit(first_week))
    probability = fit_classifier(examples.filter(is_train), list(features), "stayed")
    test_df = examples.filter(col("week") >= lit(first_week))
    predictions = test_df.select(*TERM_WEEK_KEYS, "stayed", probability.alias("p_stay"))
    auc = area_under_roc(predictions, "p_stay", "stayed")
    log.info("Term retention: held-out area under the ROC curve is %s", auc)
    return ClassificationResult(predictions, auc)


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Build a window per country and term, from `start` to `end` days relative to the row's week."""
    window = Window.partitionBy("country_name", "translate").orderBy(unix_date("week"))
    return window.rangeBetween(start, end)


def _with_context(term_weeks: DataFrame) -> DataFrame:
    """Add the weekly row count per country and the weekly country count per term."""
    country_totals = term_weeks.groupBy(*COUNTRY_WEEK_KEYS).agg(
        F.sum("rows").alias("country_rows")
    )
    countries_per_term = term_weeks.groupBy("translate", "week").agg(
        count("*").alias("countries")
    )
    return join_on(
        join_on(term_weeks, country_totals, COUNTRY_WEEK_KEYS),
        countries_per_term,
        ["translate", "week"],
    )


def _with_outcome(df: DataFrame, term_weeks: DataFrame) -> DataFrame:
    labeled_weeks = term_weeks.select(
        "country_name", date_sub("week", 7).alias("week")
    ).distinct()
    joined = join_on(
        df, labeled_weeks.withColumn("followed", lit(True)), COUNTRY_WEEK_KEYS, "left"
    )
    is_retained = count("*").over(_day_range_window(7, 7)) > 0
    return joined.withColumn("stayed", when(col("followed"), is_retained))


def _build_features() -> dict[str, Column]:
    """Build feature expressions that use only data from the row's week or earlier."""
    share = col("rows") / col("country_rows")
    num_prior_weeks = count("*").over(_day_range_window(Window.unboundedPreceding, -1))
    return {
        "log_rows": F.log("rows"),
        "single_row": col("rows") == 1,
        "log_share": F.log(share),
        "best_rank": col("best"),
        "mean_rank": col("mean"),
        "log_countries": F.log("countries"),
        "is_new": num_prior_weeks == 0,
        "log_weeks_before": log1p(num_prior_weeks),
        "seen_last_week": count("*").over(_day_range_window(-7, -7)),
        "of_last_four_weeks": count("*").over(_day_range_window(-28, -1)),
        "momentum": coalesce(
            F.log(share / F.max(share).over(_day_range_window(-7, -7))), lit(0.0)
        ),
    }
