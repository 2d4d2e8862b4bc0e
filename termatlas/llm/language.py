"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three letters, most frequent first. Each text
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from termatlas.llm.batches import (
    add_text_columns,
    broadcast_model,
    slice_by_bytes,
    temp_column_name,
    sanitized_text,
)
from termatlas.operators.ordering import top_n_per_group

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400
# Profiles are broadcast to every task, so the number of languages is capped.
MAX_LANGUAGES = 256
# Texts scoring below this threshold are a poor match for every known language.
MIN_SCORE = 0.25

_LONGEST_GRAM, _LETTER_BITS = 3, 21
_SPACE = ord(" ")
_LETTER_BATCH_SIZE = 2**18


def build_language_profiles(
    docs: DataFrame, profile_size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return the `profile_size` most frequent n-grams per `lang`, ranked by 1-based `position`.

    `gram` packs the n-gram's code points into 21 bits each. Ties are broken by ascending `gram`.
    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return top_n_per_group(totals, ["lang"], [desc("n"), "gram"], profile_size).drop(
        "n"
    )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    profile_size: int = DOCUMENT_PROFILE_SIZE,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language and a score from 0 (no shared n-grams) to 1 (identical ranks).

    Uses only the `text` column, without truncation. The result is `und` with score 0 if the text is
    null or has no letters, or if there are no profiles. Ties are broken by language name. All rows
    are preserved, including duplicates, and existing columns named in `output_cols` are overwritten.
    """
    return _add_language_columns(
        docs, _collect_profiles(profiles), profile_size, output_cols
    )


def filter_known_languages(
    docs: DataFrame, profiles: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows for which `identify_languages` predicts a language scoring at least `min_score`.

    Rows are returned unchanged. With no profiles to score against, any text with a letter is kept.
    """
    model = _collect_profiles(profiles)
    if not len(model.languages):
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    language_col = temp_column_name()
    score_col = temp_column_name()
    predictions = _add_language_columns(
        docs, model, DOCUMENT_PROFILE_SIZE, (language_col, score_col)
    )
    is_known = (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return predictions.filter(is_known).drop(language_col, score_col)


class _Profiles(NamedTuple):
    """Matrix of n-gram ranks by language, with -1 for n-grams missing from a language's profile."""

    languages: np.ndarray
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def nearest(
        self, ngrams: np.ndarray, counts: np.ndarray, profile_size: int
    ) -> tuple[str, float]:
        if not len(ngrams) or not len(self.grams):
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
        rows = np.searchsorted(self.grams, profile) % len(self.grams)
        ranks = self.ranks[rows]
        is_known = (self.grams[rows] == profile)[:, None] & (ranks >= 0)
        penalty = max(self.length, profile_size)
        rank_diffs = np.where(
            is_known, abs(ranks - np.arange(len(profile))[:, None]), penalty
        )
        distances = rank_diffs.sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            penalty * len(profile)
        )


def _add_language_columns(
    docs: DataFrame,
    profiles: _Profiles,
    profile_size: int,
    output_cols: tuple[str, str],
) -> DataFrame:
    load_model = broadcast_model(docs.sparkSession, profiles)

    def predict_batches(batches: Iterator[pa.Array]):
        model = load_model()
        letter_table = _build_letter_table()
        for texts in batches:
            ngram_counts = (
                _count_ngrams(text, letter_table) for text in texts.to_pylist()
            )
            yield zip(
                *(model.nearest(*counts, profile_size) for counts in ngram_counts)
            )

    return add_text_columns(
        docs, f"{output_cols[0]} string, {output_cols[1]} double", predict_batches
    )


def _collect_profiles(profiles: DataFrame) -> _Profiles:
    max_rows = MAX_LANGUAGES * LANGUAGE_PROFILE_SIZE
    table = profiles.select("lang", "gram", "position").limit(max_rows + 1).toArrow()
    languages, columns = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(table) > max_rows or len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Profiles may hold {MAX_LANGUAGES} languages and {max_rows} rows"
        )
    ngrams, rows = np.unique(table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[rows, columns] = table["position"].to_numpy() - 1
    return _Profiles(languages, ngrams, ranks, int(ranks.max(initial=-1)) + 1)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and non-letters to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE)


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased, space-padded words, and their counts."""
    code_points = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE
    code_points = code_points[np.append(is_letter[:-1] | is_letter[1:], True)]

    partial_counts = []
    for start in range(0, len(code_points), _LETTER_BATCH_SIZE):
        batch = code_points[
            start : start + _LETTER_BATCH_SIZE + _LONGEST_GRAM - 1
        ].astype(np.int64)
        unigrams = batch[:_LETTER_BATCH_SIZE]
        bigrams = batch[:-1] << _LETTER_BITS | batch[1:]
        trigrams = (bigrams[:-1] << _LETTER_BITS | batch[2:])[batch[1:-1] != _SPACE]
        ngrams = [unigrams[unigrams != _SPACE], bigrams[:_LETTER_BATCH_SIZE], trigrams]
        partial_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for sub_batch in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            sub_batch["lang"].to_pylist(), sub_batch["text"].to_pylist()
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, ["lang", "gram", "n"])
