"""Logistic regression on numeric columns, with ROC AUC evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, isnotnull, lit


@dataclass(frozen=True)
class ClassificationResult:
    """Scored `rows` and the ROC AUC over the labeled ones."""

    rows: DataFrame
    held_out_auc: float | None


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model on a boolean label and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed base rate if either class is missing from the training data.
    """
    positives, negatives = _count_outcomes(train_df, label_col)
    if not positives or not negatives:
        return lit((positives + 1) / (positives + negatives + 2))
    features = [col(name).cast("double") for name in feature_cols]
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples)
    weighted = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(weighted, lit(model.intercept))))


def area_under_roc(
    predictions: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Compute ROC AUC over the labeled rows. Return None if either class is missing."""
    if not all(_count_outcomes(predictions, label_col)):
        return None
    labeled_df = predictions.filter(isnotnull(label_col)).withColumn(
        "label", col(label_col).cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labeled_df
    )


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(count_if(label_col), count_if(~col(label_col))).first())
