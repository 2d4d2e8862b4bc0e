"""Tests for quality counts against a Python reference, and for per-group thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from termatlas.llm import quality_rules, queries
from termatlas.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, records

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_markup_text(seed):
    return generate_text(seed, 100).replace(" ", " <")


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    distinct_words = [f"w{n}" for n in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "a a a",
        "a a a a",
        "a b c a b cc a b c",
        "#*$%&|<>^",
    ]
    texts += ["x\n \nx\n \nx\r\n", "a b 1 a b 1\0 a b 1", " ".join(distinct_words[:49])]
    texts += [
        " ".join(distinct_words + distinct_words[:25]),
        " ".join(distinct_words + distinct_words[:26]),
    ]
    evaluated_df = quality_rules.evaluate_quality_rules(
        with_clashing_columns(create_documents_df(spark, texts * 2, [1, None] * 99))
    )
    assert_same_rows(evaluated_df.select("doc_id").distinct(), [(1,), (None,)])
    assert_same_rows(evaluated_df.select(*COUNT_COLUMNS), map(plain_counts, texts * 2))
    assert evaluated_df.where("base_failed AND kept").isEmpty()


def test_thresholds_are_computed_per_language_and_source(spark):
    rows = [(n, generate_text(n, 100), "aa", "news") for n in range(200)]
    rows += [(1000 + n, generate_markup_text(n), "aa", "code") for n in range(55)]
    rows += [(2000 + n, generate_text(n, 100).upper(), None, None) for n in range(55)]
    rows += [
        (-1, generate_markup_text(99), "aa", "news"),
        (-2, generate_text(99, 100).upper(), "aa", "news"),
    ]
    # The "rare" source has too few documents to get its own thresholds.
    rows += [
        (-3, generate_markup_text(98), "aa", "rare"),
        (-4, generate_markup_text(97), None, None),
        (-5, None, "zz", "news"),
    ]
    docs_df = table(spark, "documents", [(*row, None) for row in rows + rows[:1]])
    docs_df = with_clashing_columns(docs_df)
    assert_same_rows(
        quality_rules.filter_by_quality_rules(docs_df), docs_df.where("doc_id >= 0")
    )


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    signals_df = quality_rules.compute_quality_signals(
        create_documents_df(spark, [generate_text(seed, 80) for seed in range(120)])
    )
    even_df, odd_df = (
        signals_df.where(f"document.doc_id % 2 = {parity}") for parity in (0, 1)
    )
    batch_sketches_df = quality_rules.sketch_signals(even_df).union(
        quality_rules.sketch_signals(odd_df)
    )
    expected_df = quality_rules.compute_thresholds(
        quality_rules.sketch_signals(signals_df)
    )
    assert_same_rows(quality_rules.compute_thresholds(batch_sketches_df), expected_df)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(expected_df))


def test_approximate_quartiles_are_within_sketch_accuracy(spark, small_data):
    signals_df = quality_rules.compute_quality_signals(
        read_table(spark, small_data, "documents")
    )
    passed_pdf = signals_df.where("NOT base_failed").toPandas()
    for row in records(
        quality_rules.compute_quartiles(
            quality_rules.sketch_signals(signals_df), ["lang"]
        )
    ):
        values = passed_pdf[passed_pdf.lang == row["lang"]][row["rule"]]
        exact_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        assert [row["first"], row["third"]] == pytest.approx(
            exact_quartiles, rel=quality_rules.SKETCH_ACCURACY
        )


def test_handles_empty_input(spark):
    assert quality_rules.evaluate_quality_rules(
        create_documents_df(spark, [])
    ).isEmpty()


def test_sample_corpus_matches_reference_counts_and_quality_labels(spark, medium_data):
    verdicts_df = queries.rule_verdicts(spark, medium_data)
    docs = records(read_table(spark, medium_data, "documents"))
    expected = [(doc["doc_id"], *plain_counts(doc["text"])) for doc in docs]
    assert_same_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS), expected)
    labels_df = read_table(spark, medium_data, "labels")
    rows = records(verdicts_df.where("NOT base_failed").join(labels_df, "doc_id"))
    confusion_matrix = Counter((row["quality"], row["kept"]) for row in rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
