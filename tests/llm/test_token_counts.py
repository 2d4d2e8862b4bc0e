"""Tests for token counts against the tokenizer libraries run on full texts."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termatlas.llm import queries
from termatlas.llm.tables import read_table
from termatlas.llm.token_counts import MAX_COMMON_WORDS, count_tokens
from termatlas.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


def make_reference_token_counter(name):
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize(
    ("name", "common"),
    [
        (queries.PIECE_MODEL, 0),
        (queries.PIECE_MODEL, 100),
        (queries.BYTE_TOKENIZER, MAX_COMMON_WORDS),
        ("word_bpe_49k.json", MAX_COMMON_WORDS),
    ],
)
def test_counts_match_reference_regardless_of_common_word_limit(spark, name, common):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000, "bb"),
        generate_text(2, 30),
        generate_text(2, 30),
        "other",
        "no id",
    ]
    ids = [*range(len(texts) - 4), 99, 99, 99, None]
    token_counter = make_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text in zip(ids, texts)
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, texts, ids))
    assert_same_rows(
        count_tokens(docs_df, resolve_tokenizer_path(name), common), expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, texts):
    counts_df = count_tokens(
        create_documents_df(spark, texts), resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert_same_rows(counts_df, [(doc_id, 0, 0) for doc_id in range(len(texts))])


def test_sample_corpus_matches_reference(spark, small_data):
    token_counter = make_reference_token_counter(queries.PIECE_MODEL)
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            n_tokens := token_counter(doc["text"]),
            n_tokens > 4096,
        )
        for doc in records(read_table(spark, small_data, "documents"))
    ]
    assert_same_rows(queries.token_counts(spark, small_data), expected)
