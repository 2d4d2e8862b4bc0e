"""Tests for repeated span detection against a brute-force sliding-window count."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import pytest

from termatlas.llm import queries, suffix_dedup
from termatlas.llm.suffix_sort import mark_equal_prefixes, multikey_quicksort
from termatlas.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


def reference_suffix_dedup(texts, window):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    texts = [(text or "").encode() for text in texts]
    starts_by_text = [range(len(text) - window + 1) for text in texts]
    window_counts = Counter(
        text[start : start + window]
        for text, starts in zip(texts, starts_by_text)
        for start in starts
    )
    for text, starts in zip(texts, starts_by_text):
        repeat_mask = bytearray(len(text))
        for start in starts:
            if window_counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield [
            match.span() for match in re.finditer(b"\1+", repeat_mask)
        ], remaining_bytes


def assert_matches_reference(spark, texts, ids, window, bucket_size):
    docs_df = with_clashing_columns(create_documents_df(spark, texts, ids))
    annotated_df = suffix_dedup.annotate_repeated_spans(
        docs_df, window, bucket_size
    ).select("doc_id", "spans", "kept")
    assert_same_rows(
        annotated_df,
        [
            (doc_id, *expected)
            for doc_id, expected in zip(ids, reference_suffix_dedup(texts, window))
        ],
    )


def test_multikey_quicksort_matches_bytewise_order():
    rng = random.Random(1)
    suffixes = (
        bytes(rng.choices(b"\0\1\xff", k=rng.randint(0, 5))) for _ in range(3000)
    )
    strings = [b"a" * rng.choice([0, 7, 30]) + suffix for suffix in suffixes]
    sorted_strings = sorted(strings)
    ranks = multikey_quicksort(pa.array(strings))
    assert ranks.tolist() == [bisect_left(sorted_strings, string) for string in strings]


def test_marks_equal_prefixes_across_bucket_boundaries(spark):
    prefixes = [b"a", b"b", b"b", b"c", b"d", b"d", b"d", b"e"]
    rows = [(i, 0, prefix, False) for i, prefix in enumerate(prefixes)]
    schema = "document int, start int, prefix binary, repeated boolean"
    suffixes_df = spark.createDataFrame(rows, schema)
    marked_df = mark_equal_prefixes(suffixes_df, bucket_size=1).select(
        "document", "repeated"
    )
    assert_same_rows(
        marked_df,
        [(i, prefixes.count(prefix) > 1) for i, prefix in enumerate(prefixes)],
    )


def test_injected_duplicates_and_edge_cases_match_reference(spark):
    rng = random.Random(2)
    shared_text = generate_text(1, 120, "cc")
    long_text = generate_text(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text[:30_000]}!{long_text[30_001:50_000]}",
        "ab" * 101,
        "cd" * 100,
    ]
    for length in (199, 200, 201):
        passage = generate_text(length, 100)[:length]
        texts += [
            f"{generate_text(-length, 50, 'bb')}<{passage}>",
            f"[{passage}]",
            passage,
        ]
    # Matches must not span documents: the two halves would duplicate the full text if concatenated.
    full_text = generate_text(3, 100)[:300]
    texts += [full_text[:150], full_text[150:], full_text]
    for i in range(60):
        substring = shared_text[rng.randrange(300) : -rng.randrange(1, 300)]
        texts.append(f"{i}{substring}{i}")
    duplicate_text = generate_text(4, 80)
    ids = [*range(len(texts)), 500, 500, 500, None]
    assert_matches_reference(
        spark,
        [*texts, duplicate_text, duplicate_text, generate_text(5, 80), shared_text],
        ids,
        200,
        bucket_size=300,
    )


def test_random_corpus_matches_reference(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randrange(900))) for _ in range(60)]
    assert_matches_reference(spark, texts, list(range(60)), window=19, bucket_size=3000)


def test_span_removal_keeps_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    # The characters before the passage share their last UTF-8 byte; those after share their first.
    texts = [
        f"one Ā{passage}é two",
        f"three ŀ{passage}è four",
        passage,
        unique_text,
        None,
        "",
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, texts))
    cleaned_df = suffix_dedup.remove_repeated_spans(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_chars"),
        [(0, "one  two", 8), (1, "three  four", 11), (3, unique_text, len(unique_text))]
        + [(4, None, 0), (5, "", 0)],
    )


@pytest.mark.parametrize("texts", [[], [generate_text(1, 100)]])
def test_handles_input_without_repeated_spans(spark, texts):
    assert_matches_reference(
        spark, texts, list(range(len(texts))), window=200, bucket_size=100
    )


def test_sample_corpus_matches_reference(spark, small_data):
    docs = records(read_table(spark, small_data, "documents"))
    expected = []
    for doc, (spans, remaining_bytes) in zip(
        docs, reference_suffix_dedup([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], n_bytes, n_bytes - len(remaining_bytes), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, small_data), expected)
