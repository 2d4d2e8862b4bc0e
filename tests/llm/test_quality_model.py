"""Tests for quality classifier accuracy on held-out labels and training data selection."""

import numpy as np
import pytest

from termatlas.llm import quality_model, queries
from termatlas.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


def generate_corrupted_text(seed):
    """Generate low-quality text: uppercase with exclamation marks, or heavily repeated words."""
    words = generate_text(seed, 80).split()
    return "!! ".join(words).upper() if seed % 2 else " ".join(sorted(words[:8] * 10))


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [
            generate_text(n, 80) if n < 60 else generate_corrupted_text(n)
            for n in range(80)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    return table(spark, "labels", [(n, int(n < 60), None) for n in range(80)])


@pytest.fixture(scope="module")
def model(docs, labels):
    return quality_model.train_quality_model(docs, labels, steps=3000)


def test_classifies_unseen_documents_using_full_text(spark, model):
    good_texts = [
        generate_text(100, 200),
        generate_text(101, 200_000),
        generate_text(100, 200),
    ]
    bad_texts = [
        generate_corrupted_text(102),
        "zzyzx " * 50,
        f"{generate_text(103, 2000)} {generate_corrupted_text(103) * 2000}",
    ]
    unseen_df = with_clashing_columns(
        create_documents_df(spark, good_texts + bad_texts, [0, None, 0, 3, 4, 5])
    )
    assert_same_rows(
        quality_model.filter_by_quality_score(unseen_df, model),
        unseen_df.filter("nvl(doc_id, 0) = 0"),
    )


def test_edge_case_texts_get_valid_probabilities(spark, model):
    scored_df = quality_model.score_quality(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_TEXTS)), model
    )
    scores = {row["text"]: row["score"] for row in records(scored_df)}
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[""] == scores[" "]


def test_training_ignores_duplicates_and_invalid_labels(spark, docs, labels, model):
    invalid_labels_df = table(
        spark,
        "labels",
        [(None, 0, 0), (1, None, 0), (2, 7, 0), (70, 1, 0), (999, 0, 0)],
    )
    duplicated_df = with_clashing_columns(docs.union(docs)).repartition(5)
    retrained_model = quality_model.train_quality_model(
        duplicated_df, labels.union(labels).union(invalid_labels_df), steps=3000
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_sample_respects_row_and_byte_limits(docs, labels):
    assert (
        quality_model.train_quality_model(docs, labels, sample_rows=9, steps=1).examples
        == 9
    )
    byte_limited_model = quality_model.train_quality_model(
        docs, labels, sample_bytes=2000, steps=1
    )
    assert 0 < byte_limited_model.examples < 6


def test_handles_empty_input(spark, docs, model):
    assert (
        quality_model.score_quality(create_documents_df(spark, []), model).collect()
        == []
    )
    untrained_model = quality_model.train_quality_model(
        docs, table(spark, "labels", [])
    )
    scores_df = (
        quality_model.score_quality(docs, untrained_model).select("score").distinct()
    )
    assert_same_rows(scores_df, [(0.5,)])


def test_held_out_accuracy(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    held_out_df = queries.quality_scores(spark, medium_data).filter("held_out")
    rows = records(held_out_df.join(labels_df, "doc_id"))
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label for row in rows if row["quality"] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
