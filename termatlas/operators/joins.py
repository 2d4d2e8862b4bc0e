"""Equi-joins that tolerate skewed join keys.

All joins preserve the left side's column order and append the right side's non-key columns.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from termatlas.functions.arrays import factorize_keys
from termatlas.scratch import is_local, materialize

# Per-row and per-field size in a broadcast table, excluding string and array contents.
_ROW_BYTES, _FIELD_BYTES = 16, 8
# Number of rows that one task can sort or aggregate in memory.
ROWS_PER_TASK = 400_000
# Assumed size of a lookup row, and the sampling fraction used to detect hot keys.
_LOOKUP_ROW_BYTES, _KEY_SAMPLE = 100, 0.05
# Buffer size for clustering rows within a partition.
_BUNCH_BYTES = 32 * 2**20


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on columns with the same names. Null-safe by default, to match grouping semantics.

    Use this to join group aggregates back to their source rows. Adaptive query execution (AQE)
    broadcasts the right side if it is small at runtime, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which null-safe keys ensure
    even if one side was just grouped by the same columns.
    """
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(right_key)) if null_safe else col(key) == col(right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup table of any size with an inner, left, semi or anti join.

    The lookup is scanned to estimate its size, so it should be materialized or cheap to compute.
    If its uncompressed size is within the session's broadcast threshold, it is broadcast to avoid
    shuffling `rows`. Otherwise both sides are shuffled, and AQE splits skewed partitions.
    """
    if _fits_broadcast(lookup):
        return join_on(rows, broadcast(lookup), on, how, null_safe)
    for key in () if null_safe else on:
        lookup = lookup.filter(isnotnull(key))
    # Force a sort-merge join: the planner uses compressed size and might otherwise broadcast.
    return join_on(rows, lookup.hint("merge"), on, how)


def reference_join(
    rows: DataFrame, reference: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a fixed-size reference table: countries, boundaries, aliases or words."""
    return join_on(rows, broadcast(reference), on, how, null_safe=False)


def skew_aware_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a null-safe left `lookup_join` that avoids shuffling rows with hot keys.

    If the full lookup is too large to broadcast, only its hot keys are broadcast. `rows` is then
    scanned twice, plus once more to sample its keys; the sample only selects each row's join path.
    The remaining rows are clustered before the shuffle, as their share grows with key cardinality.
    """
    if _fits_broadcast(lookup):
        return join_on(rows, broadcast(lookup), on, "left")
    join = partial(lookup_join, on=on, null_safe=True)
    max_hot_keys = _get_broadcast_threshold(rows) // _LOOKUP_ROW_BYTES
    if max_hot_keys <= 0:
        return join(cluster_within_partitions(rows, *on), lookup)
    key_counts = rows.select(*on).sample(_KEY_SAMPLE, seed=0).groupBy(*on).count()
    hot_keys = materialize(
        key_counts.orderBy(desc("count")).limit(max_hot_keys).select(*on)
    )
    if not _fits_broadcast(hot_keys):
        # The keys are too large to broadcast, so the hot/cold split would itself shuffle all rows.
        return join(cluster_within_partitions(rows, *on), lookup)
    hot_lookup = materialize(join(lookup, hot_keys, how="left_semi"))
    hot_df, cold_df = (
        join(rows, hot_keys, how=how) for how in ("left_semi", "left_anti")
    )
    return join(hot_df, hot_lookup).union(
        join(cluster_within_partitions(cold_df, *on), lookup)
    )


def cluster_within_partitions(df: DataFrame, *by: str) -> DataFrame:
    """Cluster rows with equal `by` values within each partition to improve shuffle compression.

    Shuffle data is compressed in small blocks, so repeated strings compress well only when close
    together. Unlike a full partition sort, this uses a bounded buffer and never spills.
    """

    def cluster_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        return batch.take(
            np.argsort(factorize_keys(*(batch[key] for key in by)), kind="stable")
        )

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= _BUNCH_BYTES:
                yield cluster_buffer(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield cluster_buffer(buffer)

    return df.mapInArrow(cluster_partition, df.schema)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows that have no match in `keys`, to reduce a downstream shuffle.

    The keys are broadcast as a Bloom filter whose size is independent of the number of keys.
    """
    num_words = _get_broadcast_threshold(rows) // (_ROW_BYTES + 2 * _FIELD_BYTES)
    if num_words <= 0:
        return rows
    key_hash = xxhash64(
        *(col(key).cast(rows.schema[key].dataType) for key in keys.columns)
    )
    word_index = pmod(shiftright("_hash", 18), lit(num_words))
    bits = (
        expr(f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))") for n in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bitset = keys.select(key_hash.alias("_hash")).groupBy(word_index).agg(bit_or(mask))
    bloom_filter = broadcast(bitset.toDF("_word", "_bits"))
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return (
        rows.withColumn("_hash", key_hash)
        .join(bloom_filter, might_match)
        .select(*rows.columns)
    )


def estimate_num_partitions(df: DataFrame, rows: int) -> int:
    """Return a partition count for `rows` rows that uses every core and bounds rows per task."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)
    )


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a small DataFrame to parallelize work that is expensive relative to its size."""
    return df.repartition(_get_shuffle_partitions(df), *by)


def _get_shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    # The cluster may still be scaling up, so its current parallelism is unreliable.
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = _get_broadcast_threshold(df)
    if threshold <= 0:
        return False
    # This many rows already exceed the threshold, so a single task can stop scanning there.
    limited_df = df.coalesce(1).limit(
        threshold // (_ROW_BYTES + _FIELD_BYTES * len(df.columns)) + 1
    )
    total_bytes = F.sum(sum(map(_estimate_field_bytes, df.schema), lit(_ROW_BYTES)))
    return (limited_df.agg(total_bytes).collect()[0][0] or 0) <= threshold


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType | BooleanType | DateType):
        return lit(_FIELD_BYTES)
    return _FIELD_BYTES + coalesce(octet_length(col(field.name).cast("string")), lit(0))
