"""Compute exact token counts without materializing each document's token IDs.

Each distinct pre-token in the corpus is encoded once to get its piece count. A document's token
count is the sum of frequency * piece count over its pre-tokens. Word frequencies are heavily
skewed, so the join is split in two: a bounded set of common pre-tokens is broadcast, and only the
rare ones are shuffled. This keeps hot keys out of the shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from termatlas.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slice_by_bytes,
    sanitized_text,
)
from termatlas.llm.vocabulary import (
    Tokenizer,
    encode_pre_tokens,
    lookup_word_indices,
    pre_tokenize,
    distribute_tokenizer,
)
from termatlas.scratch import materialize, short_lived_shuffles, temporary_steps

# Limits on the broadcast table: number of pre-tokens, and bytes per pre-token.
MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using a `.model` or `.json` tokenizer.

    Counts match the tokenizer library's output for the full text, without added special tokens,
    regardless of the broadcast limit `common`. Null or empty text has 0 bytes and 0 tokens.
    Duplicate rows and null IDs are kept, extra columns are ignored, and empty input gives no rows.
    """
    spark = docs.sparkSession
    load = distribute_tokenizer(spark, tokenizer_path)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    texts = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), sanitized_text().alias("text")
    )
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes bigint,"
        " common_tokens bigint, rare array<struct<word: binary, frequency: int>>"
    )

    with short_lived_shuffles(spark), temporary_steps() as keep:
        vocabulary = materialize(piece_counts(texts, load), "zstd")
        common_broadcast = spark.sparkContext.broadcast(
            _collect_common_words(vocabulary, common)
        )
        doc_counts = texts.mapInArrow(
            partial(_count_document_tokens, load=load, common=common_broadcast), schema
        )
        doc_counts = materialize(
            doc_counts.withColumn("row", monotonically_increasing_id()), "zstd"
        )
        rare_counts = (
            doc_counts.select("row", inline("rare"))
            .join(vocabulary.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
        )
        n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
        joined = doc_counts.join(rare_counts, "row", "left")
        return keep(joined.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")))


def piece_counts(texts: DataFrame, load: Callable[[], Tokenizer]) -> DataFrame:
    """Return each distinct pre-token (`word`) with its `occurrences` and number of `pieces`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _pre_tokenize_batches(batches, load()):
            yield pa.record_batch(
                words.value_counts().flatten(), ["word", "occurrences"]
            )

    @arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load()
        for words in batches:
            yield encode_pre_tokens(words, tokenizer).value_lengths().cast(pa.int64())

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word binary, occurrences bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts.withColumn("pieces", count_pieces("word"))


def _pre_tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
            words, doc_offsets = pre_tokenize(
                tokenizer.normalize(batch["text"][row_slice]), tokenizer
            )
            yield batch[row_slice], words.cast(pa.binary()), doc_offsets


def _collect_common_words(vocabulary: DataFrame, word_budget: int) -> pa.Table:
    """Collect the most frequent short pre-tokens, in whole frequency bands, up to `word_budget`."""
    short_words = vocabulary.filter(length("word") <= MAX_COMMON_WORD_BYTES)
    banded_words = short_words.withColumn("band", floor(4 * log2("occurrences")))
    selected_bands = []
    # Safe to collect: there are at most 256 bands.
    for band, num_words in sorted(
        banded_words.groupBy("band").count().collect(), reverse=True
    ):
        if (word_budget := word_budget - num_words) < 0:
            break
        selected_bands.append(band)
    return (
        banded_words.filter(col("band").isin(selected_bands))
        .select("word", "pieces")
        .toArrow()
    )


def _count_document_tokens(
    batches: Iterator[pa.RecordBatch], load: Callable[[], Tokenizer], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for common pre-tokens and frequencies for rare ones."""
    common_pieces = np.append(common.value["pieces"].to_numpy(), -1)
    for batch, words, doc_offsets in _pre_tokenize_batches(batches, load()):
        dict_encoded = words.dictionary_encode()
        num_pieces = common_pieces[
            lookup_word_indices(dict_encoded.dictionary, common.value["word"])
        ]

        row_indices = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
        packed_keys, frequencies = np.unique(
            row_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
        )
        row_indices = packed_keys >> 32
        word_indices = packed_keys & 2**32 - 1
        is_rare = num_pieces[word_indices] < 0
        common_counts = np.bincount(
            row_indices, frequencies * num_pieces[word_indices] * ~is_rare, len(batch)
        )

        fields = [
            dict_encoded.dictionary.take(word_indices[is_rare]),
            frequencies[is_rare].astype(np.int32),
        ]
        rare_words = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices[is_rare], minlength=len(batch))),
            pa.StructArray.from_arrays(fields, ["word", "frequency"]),
        )
        columns = [
            batch["doc_id"],
            batch["n_bytes"],
            common_counts.astype(np.int64),
            rare_words,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "common_tokens", "rare"])
