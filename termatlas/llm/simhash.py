"""Near-duplicate document detection using SimHash, with Golay codes as blocking keys.

Fingerprints are deduplicated first, then bucketed by key. Candidate pairs within each bucket are
verified by Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termatlas.llm.batches import (
    Batches,
    add_text_columns,
    temp_column_name,
    rebatch_by_group,
)
from termatlas.llm.golay import MAX_DISTANCE, GolayCode
from termatlas.llm.tables import document_key
from termatlas.operators.joins import lookup_join, spread
from termatlas.operators.linking import EDGE_SCHEMA, label_components, build_star_edges
from termatlas.scratch import materialize, short_lived_shuffles, temporary_steps

SHINGLE_WORDS = 3
HASH_SEED = 42
# Buckets with more than roughly this many fingerprints are split before pairwise comparison.
BUCKET_SIZE = 2048

_SAMPLES_PER_BUCKET = 32
_SHINGLE_BATCH_SIZE = 2**15
_ENTRY_BATCH_SIZE = 10_000


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit `fingerprint` of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. A null or blank text has a fingerprint of zero.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]):
        for texts in batches:
            text_bytes = texts.cast(pa.large_binary()).to_pylist()
            yield [[_compute_fingerprint(text, shingle_words) for text in text_bytes]]

    return add_text_columns(docs, "fingerprint bigint", fingerprint_batches)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Null and blank texts all share a connected component. Duplicate rows are each returned, in the
    same component. `component_id` is null only if the component has no non-null id. Other columns
    are ignored, and empty input produces empty output.
    """
    return _compute_duplicate_groups(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        col("leader.document.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved. Exact duplicate rows are also deduplicated.
    """
    join_key = temp_column_name()
    groups_df = _compute_duplicate_groups(docs, shingle_words, max_distance)
    representatives_df = groups_df.filter("document = leader.document").select(
        col("document").alias(join_key)
    )
    distinct_df = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return distinct_df.join(representatives_df, join_key, "left_semi").drop(join_key)


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges connecting `fingerprint` values within Hamming distance `max_distance`.

    The result has the same connected components as all matching pairs, with far fewer edges.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances of 0 to {MAX_DISTANCE} bits")
    distinct_df = spread(
        fingerprints_df.select("fingerprint").distinct(), "fingerprint"
    )
    # A sample is enough to choose which buckets to split, as splitting does not affect the result.
    sample_modulus = max(1, bucket_size // _SAMPLES_PER_BUCKET)
    is_sampled = pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    entries_df = _explode_golay_keys(distinct_df)
    sample_df = _explode_golay_keys(distinct_df.filter(is_sampled))

    edge_dfs = []
    while True:
        oversized_df = materialize(
            _find_oversized_buckets(sample_df, bucket_size // sample_modulus)
        )
        edge_dfs.append(
            _verify_candidates(
                lookup_join(entries_df, oversized_df, ["bucket"], "left_anti"),
                max_distance,
            )
        )
        if oversized_df.isEmpty():
            return materialize(reduce(lambda acc, df: acc.union(df), edge_dfs))
        entries_df = materialize(_split_buckets(entries_df, oversized_df))
        sample_df = entries_df.filter(is_sampled)


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    with short_lived_shuffles(docs.sparkSession), temporary_steps() as keep:
        fingerprints_df = add_fingerprints(docs.select("doc_id", "text"), shingle_words)
        fingerprints_df = materialize(
            fingerprints_df.select(document_key().alias("document"), "fingerprint")
        )
        edges_df = link_fingerprints(fingerprints_df, max_distance)
        nulls_last = struct(isnull("document.doc_id").alias("unnamed"), "document")
        members_df = fingerprints_df.withColumns(
            {"node": col("fingerprint"), "claim": nulls_last}
        )
        return keep(
            label_components(members_df, edges_df, "claim").drop("node", "claim")
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        hash_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _explode_golay_keys(fingerprints_df: DataFrame) -> DataFrame:
    """Emit one row per fingerprint and Golay key, with the key as `bucket`."""
    code = GolayCode()

    def explode_keys(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, row_indices = code.keys(fingerprints)
            yield pa.record_batch(
                [keys, fingerprints[row_indices]], ["bucket", "fingerprint"]
            )

    return fingerprints_df.mapInArrow(explode_keys, "bucket bigint, fingerprint bigint")


def _find_oversized_buckets(entries_df: DataFrame, max_size: int) -> DataFrame:
    """Return splittable buckets with over `max_size` fingerprints, and their `varying` bits."""
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets_df = entries_df.groupBy("bucket").agg(
        varying_bits.alias("varying"), count("*").alias("size")
    )
    return buckets_df.filter(
        (col("size") > max_size) & (bit_count("varying") > MAX_DISTANCE)
    )


def _split_buckets(entries_df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    """Split each oversized bucket by assigning its varying bits round-robin to four masks.

    Near-duplicate fingerprints match under at least one mask, so they still share a bucket.
    """

    @arrow_udf("array<bigint>")
    def build_masks(varying_bits: pa.Array) -> pa.Array:
        remaining_bits = varying_bits.to_numpy().copy()
        masks = np.zeros((len(remaining_bits), MAX_DISTANCE + 1), np.int64)
        for i in range(64):
            lowest_bit = remaining_bits & -remaining_bits
            masks[:, i % masks.shape[1]] |= lowest_bit
            remaining_bits ^= lowest_bit
        return pa.array(masks.tolist(), pa.list_(pa.int64()))

    masks_df = materialize(
        oversized_df.select("bucket", explode(build_masks("varying")).alias("mask"))
    )
    sub_bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    joined_df = lookup_join(entries_df, masks_df, ["bucket"], "inner")
    return joined_df.select(sub_bucket.alias("bucket"), "fingerprint")


def _verify_candidates(entries_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within `max_distance` bits, using a sort-merge self-join on `bucket`."""

    def build_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "bucket", _ENTRY_BATCH_SIZE):
            buckets, fingerprints = (column.to_numpy() for column in batch.columns)
            edges = np.empty((2, 0), np.int64)
            active = np.arange(len(batch))
            offset = 0
            while len(active):
                offset += 1
                active = active[active + offset < len(batch)]
                active = active[buckets[active] == buckets[active + offset]]
                pairs = fingerprints[np.array([active, active + offset])]
                is_match = (
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance
                )
                edges = np.hstack([edges, pairs[:, is_match]])
                if edges.shape[1] > 2 * len(batch):
                    edges = np.array(build_star_edges(*edges))
            yield pa.record_batch(list(build_star_edges(*edges)), ["node", "other"])

    return (
        entries_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )
