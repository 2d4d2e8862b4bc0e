"""Impute missing interest scores from rank, location and week.

The model is additive. Each effect is the group mean of the residuals from earlier effects, shrunk
toward zero for small groups. Fitting takes one aggregation per effect, covering all folds at once.
Effects are kept in distributed tables, so the model scales to any number of regions.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from termatlas.models.folds import FOLDS, term_fold
from termatlas.operators.joins import lookup_join
from termatlas.operators.star import deduplicate_facts
from termatlas.schemas import FACTS
from termatlas.scratch import materialize

log = logging.getLogger(__name__)

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0

# Effect name -> (grouping keys, pseudo-count for shrinkage toward zero), in fitting order.
_EFFECTS = {
    "rank_effect": (["rank"], 0.1),
    "region_effect": (["country_code", "region_name"], 1.0),
    "week_effect": (["country_code", "week"], 50.0),
}


@dataclass(frozen=True)
class ImputationResult:
    """Facts with an `estimate` column, its held-out RMSE, and the RMSE of a rank-only baseline."""

    rows: DataFrame
    held_out_rmse: float | None
    rank_only_rmse: float | None


def impute_scores(observations: DataFrame, num_folds: int = FOLDS) -> ImputationResult:
    """Add an out-of-fold `estimate` to each distinct fact, using no scores from the same term."""
    has_valid_score = col("score").between(LOWEST_SCORE, HIGHEST_SCORE)
    facts = materialize(
        deduplicate_facts(observations).withColumn("fold", term_fold(num_folds))
    )

    effect_cols: list[str] = []
    for name, (keys, shrinkage) in _EFFECTS.items():
        fold_effects = [
            _mean_residual(effect_cols, fold, shrinkage) for fold in range(num_folds)
        ]
        effects = (
            facts.filter(has_valid_score)
            .groupBy(*keys)
            .agg(array(*fold_effects).alias(name))
        )
        facts = lookup_join(facts, materialize(effects), keys, null_safe=True)
        effect_cols.append(name)

    estimate = _estimate(effect_cols, col("fold"))
    clipped = greatest(lit(LOWEST_SCORE), least(lit(HIGHEST_SCORE), estimate))
    baseline = _estimate(["rank_effect"], col("fold"))
    metrics = facts.filter(has_valid_score).agg(_rmse(clipped), _rmse(baseline)).first()
    log.info(
        "Score estimates: held-out error is %s, against %s by rank alone", *metrics
    )
    return ImputationResult(
        facts.select(*FACTS.names, clipped.alias("estimate")), *metrics
    )


def _mean_residual(effect_cols: Sequence[str], fold: int, shrinkage: float) -> Column:
    """Compute a group's regularized mean residual after the given effects, excluding `fold`."""
    residual = when(
        col("fold") != fold, col("score") - _estimate(effect_cols, lit(fold))
    )
    return F.sum(residual) / (count(residual) + shrinkage)


def _estimate(effect_cols: Sequence[str], fold: Column) -> Column:
    """Predict the score from the given effects, fitted with `fold` held out."""
    contributions = (coalesce(get(name, fold), lit(0.0)) for name in effect_cols)
    return sum(contributions, lit((LOWEST_SCORE + HIGHEST_SCORE) / 2))


def _rmse(estimate: Column) -> Column:
    return sqrt(avg((estimate - col("score")) ** 2))
