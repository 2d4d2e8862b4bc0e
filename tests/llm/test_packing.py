"""Test that sequence packing preserves every document's token IDs with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from termatlas.llm import packing, queries
from termatlas.llm.tables import read_table
from termatlas.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 1 + 12 * seed), k=600)
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 64:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = list(packing.plan_packing_patterns(Counter(lengths), 64).elements())
    assert sorted(map(sum, patterns)) == sorted(pack_sizes)
    assert Counter(length for pattern in patterns for length in pattern) == Counter(
        lengths
    )


def test_packing_plan_size_is_bounded_for_large_counts():
    histogram = {length: 10**12 // length for length in range(1, 1025)}
    assert len(packing.plan_packing_patterns(histogram, 1024)) <= 3 * 1024


def test_sequences_preserve_all_token_ids(spark, path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000, "bb"),
        " a" * 47,
        *["same"] * 40,
        "no id",
    ]
    doc_ids = [*range(len(texts) - 41), *[99] * 40, None]
    chunks_df = packing.chunk_documents(
        with_clashing_columns(create_documents_df(spark, texts, doc_ids)), path, 48
    )
    packed_df = packing.pack_chunks(
        chunks_df.selectExpr("*", "7 AS rank", "'x' AS offset"), 48
    )
    assert max(sequence_lengths(records(packed_df))) == 48

    actual = []
    for sequence in records(packing.assemble_sequences(packed_df, 48, pad_id=7)):
        tokens, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["n_tokens"],
        )
        assert tokens[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (48 - n_tokens)
        )
        for offset, doc_id, start, length in (
            chunk.values() for chunk in sequence["pieces"]
        ):
            actual += [(doc_id, start + i, tokens[offset + i]) for i in range(length)]
    expected = [
        (doc_id, *token)
        for doc_id, text in zip(doc_ids, texts)
        for token in enumerate(ids_of(text))
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_table(spark, path):
    assert packing.pack_chunks(
        packing.chunk_documents(create_documents_df(spark, []), path)
    ).isEmpty()


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="1 to 4 ids"):
        packing.pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 5 AS length"), 4)


def test_sample_corpus_needs_little_padding(spark, medium_data, ids_of):
    chunks = records(queries.packed_pieces(spark, medium_data))
    expected = []
    for doc in records(read_table(spark, medium_data, "documents")):
        token_ids = np.array(ids_of(doc["text"]), "<u4")
        for start in range(0, len(token_ids), 1024):
            chunk_tokens = token_ids[start : start + 1024]
            expected.append(
                (
                    doc["doc_id"],
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                    len(token_ids),
                )
            )
    assert_same_rows([list(chunk.values())[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 1024 and sum(lengths) > 0.98 * 1024 * len(lengths)
