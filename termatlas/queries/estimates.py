"""Sketch-based approximations and ML queries. The ML jobs log their holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from termatlas.models import retention, scores, segments, translation, translation_check
from termatlas.operators import sketches
from termatlas.plans.publishing import publish
from termatlas.queries.shared import get_ranked_facts
from termatlas.scratch import create_temp_folder
from termatlas.sources.inputs import Inputs


def approx_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's distinct term counts from sketches stored per country and week."""
    inputs = Inputs(spark, data_dir)
    term_sketches = sketches.build_term_sketches(inputs["observations"])
    stored_sketches = publish(
        term_sketches, f"{create_temp_folder(spark, 'sketches')}/term_sketches"
    )
    return sketches.estimate_request_metrics(
        inputs["dashboard_requests"], stored_sketches
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find translations in at least 1% of each country's rows, using a bounded-size sketch."""
    return sketches.estimate_frequent_terms(Inputs(spark, data_dir)["observations"])


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate interest score quantiles per country and rank."""
    return sketches.estimate_score_quantiles(Inputs(spark, data_dir)["observations"])


def translate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every distinct term, including terms with no translation in the source data."""
    inputs = Inputs(spark, data_dir)
    return translation.translate_terms(
        inputs["observations"], inputs["translation_reviews"]
    )


def translation_check_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on review labels and predict each proposed translation's probability of correctness."""
    return translation_check.check_translations(
        Inputs(spark, data_dir)["translation_reviews"]
    ).rows


def term_retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent top-five term stays in the top five a week later."""
    return retention.predict_retention(Inputs(spark, data_dir)["observations"]).rows


def impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interest score of every fact row from rank, location and time features."""
    return scores.impute_scores(Inputs(spark, data_dir)["observations"]).rows


def region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the regions of all countries into eight segments by search interest."""
    return segments.cluster_regions(get_ranked_facts(Inputs(spark, data_dir)))
