"""Classify translations as correct or incorrect with a model trained on past reviews.

Most incorrect translations are unrelated, untranslated or truncated, or repeat words. The features
describe text structure rather than vocabulary, so the model generalizes to unseen terms.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    size,
    when,
    zip_with,
)

from termatlas.functions.words import split_on_whitespace, has_non_latin_letters
from termatlas.models.classifier import (
    ClassificationResult,
    area_under_roc,
    fit_classifier,
)
from termatlas.models.folds import FOLDS, term_fold
from termatlas.scratch import materialize
from termatlas.session import run_concurrently

log = logging.getLogger(__name__)


def check_translations(reviews: DataFrame, folds: int = FOLDS) -> ClassificationResult:
    """Predict out-of-fold `p_correct` for every review, pending or not, with folds split by term."""
    features = _build_features()
    texts = reviews.withColumn("fold", term_fold(folds)).fillna(
        "", ["term", "translate"]
    )
    word_columns = {
        f"{name}_words": split_on_whitespace(lower(name))
        for name in ("term", "translate")
    }
    featurized = texts.withColumns(word_columns).withColumns(features)
    examples = materialize(
        featurized.select("review_id", "is_correct", "fold", *features)
    )

    def fit_excluding_fold(fold: int) -> Column:
        training = examples.filter(isnotnull("is_correct") & (col("fold") != fold))
        return fit_classifier(training, list(features), "is_correct")

    models = run_concurrently(
        reviews.sparkSession, *(partial(fit_excluding_fold, n) for n in range(folds))
    )
    out_of_fold_score = get(array(*models), col("fold"))
    scored = examples.select(
        "review_id", "is_correct", out_of_fold_score.alias("p_correct")
    )
    auc = area_under_roc(scored, "p_correct", "is_correct")
    log.info("Translation check: held-out area under the ROC curve is %s", auc)
    return ClassificationResult(scored, auc)


def _build_features() -> dict[str, Column]:
    term = col("term")
    translation = col("translate")
    source = col("term_words")
    target = col("translate_words")
    is_non_latin = has_non_latin_letters(term)
    shared_count = size(array_intersect(source, target))
    word_count_diff = size(target) - size(source)
    log_length_ratio = F.log((length(translation) + 1) / (length(term) + 1))
    is_unchanged = translation == term
    has_non_ascii = translation.rlike(r"[\p{L}&&\P{ASCII}]")
    length_matches = zip_with(source, target, lambda a, b: length(a) == length(b))
    max_word_count = greatest(size(source), size(target), lit(1))
    aligned_ratio = (
        size(F.filter(length_matches, lambda is_match: is_match)) / max_word_count
    )

    def count_duplicates(words: Column) -> Column:
        return size(words) - size(array_distinct(words))

    return {
        "empty": (translation == "") | (term == ""),
        "unchanged": is_unchanged,
        "foreign_letters": has_non_ascii,
        "untranslated": is_unchanged & has_non_ascii,
        "fewer_words": word_count_diff < 0,
        "more_words": word_count_diff > 0,
        "stutters": count_duplicates(target) > count_duplicates(source),
        "shrinks": greatest(-log_length_ratio, lit(0.0)),
        "grows": greatest(log_length_ratio, lit(0.0)),
        "shared_words": shared_count / max_word_count,
        "nothing_shared": (shared_count == 0) & ~is_non_latin,
        "other_script": is_non_latin,
        "aligned_words": aligned_ratio,
        "aligned_across_scripts": when(is_non_latin, aligned_ratio).otherwise(0.0),
    }
