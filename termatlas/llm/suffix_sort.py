"""A distributed sort of suffixes by their leading bytes, used to find duplicate prefixes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit

from termatlas.llm.batches import flatten
from termatlas.scratch import materialize

BUCKET_SUFFIXES = 40_000


def mark_equal_prefixes(
    suffixes_df: DataFrame, bucket_size: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Set `repeated` on each suffix with a duplicate `prefix`. Expects materialized input.

    Range partitioning on (`prefix`, `document`, `start`) gives evenly sized buckets, so a skewed
    prefix is spread over as many buckets as it needs. Each bucket is sorted independently. Its
    first and last suffixes are then compared across bucket boundaries. Within a bucket, only one
    copy of each prefix is returned, and its duplicates are set to null.
    """
    n_suffixes = suffixes_df.count()
    parallelism = suffixes_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = (
        max(n_suffixes // bucket_size, min(parallelism, 10 * n_suffixes // bucket_size))
        + 1
    )
    # Cast to string so the bytes are not copied for every comparison with the range bounds.
    sort_keys = col("prefix").cast("string"), "document", "start"
    partitioned_df = suffixes_df.repartitionByRange(n_buckets, *sort_keys)
    schema = partitioned_df.withColumn("at_boundary", lit(None).cast("boolean")).schema
    marked_df = materialize(partitioned_df.mapInArrow(_sort_partition, schema), "zstd")

    crosses_boundary = count("*").over(Window.partitionBy("prefix")) > 1
    boundary_df = marked_df.filter("at_boundary").withColumn(
        "repeated", col("repeated") | crosses_boundary
    )
    return (
        marked_df.filter("NOT at_boundary")
        .union(materialize(boundary_df))
        .drop("at_boundary")
    )


def sort_bucket(bucket: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicate prefixes as `repeated`, and the smallest and largest as `at_boundary`."""
    ranks = multikey_quicksort(bucket["prefix"])
    is_first = np.zeros(len(ranks), bool)
    is_first[np.unique(ranks, return_index=True)[1]] = True

    columns = dict(zip(bucket.schema.names, bucket.columns))
    columns["prefix"] = pc.if_else(is_first, bucket["prefix"], None)
    columns["repeated"] = pc.or_(bucket["repeated"], np.bincount(ranks)[ranks] > 1)
    columns["at_boundary"] = is_first & ((ranks == 0) | (ranks == ranks.max(initial=0)))
    return pa.record_batch(columns)


def multikey_quicksort(strings: pa.Array) -> np.ndarray:
    """Rank each byte string by how many sort before it (Bentley and Sedgewick, 1997).

    Each partition is split three ways by comparing eight bytes with a pivot, and strings equal to
    the pivot advance to their next eight bytes. Each step is vectorized across all partitions,
    and a partition is identified by its rank.
    """
    keys = _to_uint64_words(strings)
    n_strings, width = keys.shape
    ranks = np.zeros(n_strings, np.int64)
    pivots = np.empty(n_strings, keys.dtype)
    # The last string in a partition supplies its pivot, so permute the order to randomize pivots.
    active = np.random.default_rng(0).permutation(n_strings)
    depths = np.zeros(n_strings, np.int64)
    while len(active):
        partitions = ranks[active]
        words = keys[active, depths]
        pivots[partitions] = words
        is_less = words < pivots[partitions]
        is_greater = words > pivots[partitions]
        equal_offsets = np.bincount(partitions[is_less], minlength=n_strings)[
            partitions
        ]
        greater_offsets = np.bincount(partitions[~is_greater], minlength=n_strings)[
            partitions
        ]
        partitions += np.where(is_greater, greater_offsets, equal_offsets * ~is_less)
        depths += ~(is_less | is_greater)
        ranks[active] = partitions
        is_unresolved = (np.bincount(partitions)[partitions] > 1) & (depths < width)
        active = active[is_unresolved]
        depths = depths[is_unresolved]
    return ranks


def _to_uint64_words(strings: pa.Array) -> np.ndarray:
    """Encode strings as order-preserving rows of 64-bit words: zero-padded bytes, then length."""
    data, offsets = flatten(strings)
    lengths = np.diff(offsets)
    padded = np.zeros((len(lengths), (lengths.max(initial=0) + 15) // 8 * 8), np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    words = padded.view("<u8").byteswap(inplace=True)
    words[:, -1] = lengths
    return words


def _sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield from pa.Table.from_batches(
            [sort_bucket(pa.concat_batches(all_batches))]
        ).to_batches(10_000)
