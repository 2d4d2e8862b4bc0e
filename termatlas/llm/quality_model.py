"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the average of its feature embeddings, which a softmax layer maps to the two labels.
Both layers are trained with SGD on a bounded sample, and the model then scores every document.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from termatlas.llm.batches import add_text_columns, temp_column_name, sanitized_text
from termatlas.llm.tables import document_key

BUCKET_BITS = 18
DIMENSIONS = 8
MAX_NGRAM_LENGTH = 4
# Maximum size of the training sample, in documents and in bytes of text.
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 24 * 2**20
TRAINING_STEPS = 30_000
MIN_SCORE = 0.7

# Embeddings use a higher learning rate because each gets a small fraction of a document's gradient.
_EMBEDDING_RATE, _OUTPUT_RATE = 30.0, 0.1
_CHARACTER_BATCH_SIZE = 2**20
_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_MIXER = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class QualityModel:
    """Hash bucket embeddings, softmax layer parameters, and training example counts."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    examples: int
    good_examples: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> QualityModel:
    """Train a classifier to predict `labels.quality` from `docs.text`, joined on `doc_id`.

    Whole documents are sampled in `doc_id` hash order until the row or byte limit is reached.
    Null ids and labels other than 0 and 1 are ignored, rows are deduplicated, and a document with
    conflicting labels is labelled 0. With no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").min("quality")
    )
    texts = docs.select(
        "doc_id", document_key().alias("document"), sanitized_text().alias("text")
    )
    sort_keys = [xxhash64("doc_id"), "document"]
    sampled_labels = (
        texts.select("doc_id", "document", octet_length("text").alias("bytes"))
        .distinct()
        .join(valid_labels.toDF("doc_id", "quality"), "doc_id")
        .filter(col("bytes") <= sample_bytes)
        .orderBy(*sort_keys)
        .limit(sample_rows)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("so_far") <= sample_bytes)
        .select("document", "quality")
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled_labels.toArrow(), sampled_labels.schema
    )
    sample = (
        texts.join(broadcast(sampled_labels), "document")
        .drop("document")
        .distinct()
        .toArrow()
    )
    rows = pc.sort_indices(
        sample, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_pylist()
    sorted_texts = (sample["text"][row].as_py() for row in rows)
    return fit(sorted_texts, [sample["quality"][row].as_py() for row in rows], steps)


def fit(
    texts: Iterable[str], labels: Sequence[int], steps: int = TRAINING_STEPS
) -> QualityModel:
    """Run `steps` single-example SGD steps, with shuffled epochs and linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = [_bag_of_features(text) for text in texts]

    epoch_indices = []
    for step in range(steps if feature_bags else 0):
        epoch_indices = epoch_indices or rng.permutation(len(feature_bags)).tolist()
        example_index = epoch_indices.pop()
        lr_scale = 1 - step / steps
        buckets, feature_weights = feature_bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ vectors
        error = _softmax(hidden @ weights + bias)
        error[labels[example_index]] -= 1
        if abs(error[0]) < 1e-4:
            continue
        embeddings[buckets] = vectors - np.outer(
            feature_weights, lr_scale * _EMBEDDING_RATE * weights @ error
        )
        weights -= lr_scale * _OUTPUT_RATE * np.outer(hidden, error)
        bias -= lr_scale * _OUTPUT_RATE * error
    return QualityModel(embeddings, weights, bias, len(feature_bags), sum(labels))


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability of label 1, predicted from the full `text` only.

    Null or blank text has no features, so its score depends only on the bias. All rows are
    preserved, including duplicates, and an existing column with the same name is overwritten.
    """
    # The output layer is linear, so it can be applied to each embedding before averaging.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ model.weights
    )
    bias = model.bias

    def score_batches(batches: Iterator[pa.Array]):
        margins = bucket_logits.value[:, 1] - bucket_logits.value[:, 0]

        def score_text(text: str) -> float:
            margin = sum(
                weight * margins.take(buckets).sum()
                for buckets, weight in _extract_features(text)
            )
            return _softmax(bias + np.array([0.0, margin]))[1]

        for texts in batches:
            yield [[score_text(text) for text in texts.to_pylist()]]

    return add_text_columns(docs, f"{output_col} double", score_batches)


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with a quality score of at least `min_score`, leaving their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _extract_features(text: str) -> Iterator[tuple[np.ndarray, float]]:
    """Yield arrays of hash buckets, each with its per-feature weight in the document average.

    Feature types are weighted equally so that the more numerous n-grams do not dominate the words.
    """
    for start in range(0, len(text), _CHARACTER_BATCH_SIZE):
        chunk = text[start : start + _CHARACTER_BATCH_SIZE]
        feature_groups = [hashes for hashes in _hash_features(chunk) if len(hashes)]
        for hashes in feature_groups:
            weight = len(chunk) / (len(text) * len(feature_groups) * len(hashes))
            yield hashes * _MIXER >> np.uint32(32 - BUCKET_BITS), weight


def _hash_features(text: str) -> Iterator[np.ndarray]:
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).clip(_SPACE)
    in_word = code_points != _SPACE
    word_starts = 1 + np.flatnonzero(in_word[1:] > in_word[:-1])
    if not len(word_starts):
        return

    ngram_hashes = [code_points]
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (
            ngram_hashes[-1][:-1] * _MULTIPLIER + code_points[length - 1 :]
        ) * _MIXER
        ngram_hashes.append(hashes ^ hashes >> np.uint32(15))
    yield from ngram_hashes[1:]

    # A word's hash is the sum of the hashes of the trigrams centred on its characters.
    word_hashes = np.add.reduceat(
        ngram_hashes[2] * in_word[1:-1], word_starts - 1, dtype=np.uint32
    )
    yield word_hashes
    # Subtraction maps all repeated-word bigrams to one bucket, so repetition is learned across words.
    yield word_hashes[1:] - word_hashes[:-1]


def _bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their summed feature weights."""
    features = list(_extract_features(text))
    if not features:
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    buckets, weights = zip(*features)
    unique_buckets, inverse = np.unique(np.concatenate(buckets), return_inverse=True)
    return unique_buckets, np.bincount(
        inverse, np.repeat(weights, list(map(len, buckets)))
    ).astype("f4")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
