"""Pack documents into training sequences using shortest-pack-first histogram packing.

Based on Krell et al. (2021). The packing plan uses only the histogram of chunk lengths, so its size
depends on the sequence length rather than the corpus size. Each chunk is then assigned a slot in
the plan by its rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from termatlas.llm.batches import (
    enumerate_runs,
    lengths_to_offsets,
    slice_by_bytes,
    temp_column_name,
    to_binary_array,
    sanitized_text,
)
from termatlas.llm.vocabulary import CachingEncoder, distribute_tokenizer
from termatlas.operators.ordering import add_group_row_numbers
from termatlas.scratch import materialize, short_lived_shuffles, temporary_steps

SEQUENCE_LENGTH = 1024
EOS_ID = 0

_ID_BYTES = 4


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of `max_length` tokens.

    The last chunk may be shorter. Each chunk has a `doc_id`, its `start` offset in the document,
    its `length`, the document's token count `doc_tokens`, and its `ids` as little-endian uint32.
    Null or empty text produces only the EOS id. Duplicate rows and rows with a null `doc_id` are
    chunked like any other. Other input columns are ignored.
    """
    load_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select("doc_id", sanitized_text().alias("text"))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer()
        encode = CachingEncoder(tokenizer)
        for sub_batch in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            ids, offsets = encode(tokenizer.normalize(sub_batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            rows, chunk_indices = enumerate_runs(-(-token_counts // max_length))
            starts = chunk_indices * max_length
            lengths = np.minimum(token_counts[rows] - starts, max_length)
            binary_ids = to_binary_array(
                ids.astype("<u4"), _ID_BYTES * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            columns = [
                sub_batch["doc_id"].take(rows),
                starts,
                lengths,
                token_counts[rows],
                binary_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return texts.mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(chunks: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a 0-based `sequence_id` and an `offset` within that sequence.

    Chunks of equal length are ranked by `doc_id` and `start`. Duplicate rows each get a slot. Input
    columns are preserved, except that an existing `sequence_id` or `offset` is overwritten. Empty
    input produces empty output. Raises `ValueError` if a `length` is not between 1 and `max_length`.
    """
    spark = chunks.sparkSession
    row_id_col = temp_column_name()
    indexed = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized = materialize(indexed, "zstd")
    histogram = dict(
        materialized.groupBy("length").count().limit(max_length + 1).collect()
    )
    if not set(histogram) <= set(range(1, max_length + 1)):
        raise ValueError(f"Pieces must have 1 to {max_length} ids")
    slots = spark.createDataFrame(
        _build_slot_table(plan_packing_patterns(histogram, max_length))
    )

    with short_lived_shuffles(spark), temporary_steps() as materialize_result:
        keys = materialized.select(row_id_col, "length", "doc_id", "start")
        ranked = add_group_row_numbers(
            keys, "rank", ["length"], ["doc_id", "start", row_id_col], start=0
        )
        slot_index = col("rank") - col("first_rank")
        sequence_id = col("first_sequence") + expr("(rank - first_rank) div copies")
        offset = col("first_offset") + slot_index % col("copies") * col("length")
        assignments = materialize_result(
            ranked.join(broadcast(slots), "length")
            .filter((slot_index >= 0) & (slot_index < col("sequences") * col("copies")))
            .select(
                row_id_col, sequence_id.alias("sequence_id"), offset.alias("offset")
            )
        )
    return materialized.join(assignments.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(
    packed_chunks: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = EOS_ID
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, padded `ids`, and chunk metadata in `pieces`.

    A sequence is padded to `max_length`, unless its length is a power of two.
    """
    chunk_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(chunk_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (_ID_BYTES * padded_length).cast("int"), padding).alias("ids"),
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], max_length: int
) -> Counter[tuple[int, ...]]:
    """Return the number of sequences to build for each packing pattern (a tuple of chunk lengths).

    Chunks are assigned longest first, always to the currently shortest packs. If only some packs of
    a pattern are needed, its count is split. Chunks that fit no existing pack start new packs.
    """
    pack_heap: list[tuple[int, tuple[int, ...], int]] = []

    def push_packs(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(pack_heap, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= max_length:
            _, pattern, count = heapq.heappop(pack_heap)
            assigned = min(count, remaining)
            push_packs((*pattern, length), assigned)
            push_packs(pattern, count - assigned)
            remaining -= assigned
        chunks_per_pack = max_length // length
        push_packs((length,) * chunks_per_pack, remaining // chunks_per_pack)
        push_packs((length,) * (remaining % chunks_per_pack), 1)

    pattern_counts = Counter()
    for _, pattern, count in pack_heap:
        pattern_counts[pattern] += count
    return pattern_counts


def _build_slot_table(pattern_counts: Mapping[tuple[int, ...], int]) -> pa.Table:
    """Map chunk rank ranges to sequences and offsets, with one row per pattern and distinct length.

    Each length adds at most three patterns, and a pattern of n tokens has fewer than sqrt(2n)
    distinct lengths. For a sequence length of 1,024, the table has fewer than 140,000 rows.
    """
    column_names = [
        "length",
        "first_rank",
        "copies",
        "sequences",
        "first_sequence",
        "first_offset",
    ]
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, chunks_per_pack in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    chunks_per_pack,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += chunks_per_pack * count
            offset += chunks_per_pack * length
        first_sequence += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
