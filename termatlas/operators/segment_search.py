"""Segment-based bucket splitting for `spelling`, for buckets contained in a single task.

The remaining text (`rest`) of all entries is stored in one array of code points. Each entry's
remainder is the `length` code points starting at `begin`, excluding the `size` code points at
offset `cut`. That segment is only removed from the array if the entry is split again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termatlas.functions.arrays import factorize_keys, explode_indices
from termatlas.operators.task_buckets import (
    Entries,
    chosen,
    distinct_pairs,
    portions,
    role_counts,
    row_pairs,
)

CANDIDATE_SCHEMA = "text_a string, text_b string, bucket bigint, anchor boolean"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A bucket up to this multiple of the split threshold is left intact if splitting would not reduce
# its pair count. This happens with misspellings of one text, which keep sharing most segments.
_MAX_SPLIT_ROUNDS = 32
_SPLIT_BATCH_SIZE = 30_000


def search(
    batch: pa.RecordBatch, k: int, split_threshold: int, pairing_limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs that may be within edit distance `k`, given complete buckets.

    The longer text comes first, with ties going to the smaller one. A final bucket with more than
    `pairing_limit` entries in each role is not paired. Its entries are emitted with null `text_b`.
    """
    names = "anchor", "probe", "final", "span"
    entries = {name: batch[name].to_numpy(zero_copy_only=False) for name in names}
    texts, remainders = batch["text"], batch["rest"]
    code_points = np.frombuffer(
        "".join(remainders.to_numpy(False)).encode("utf-32-le"), np.uint32
    )
    length = pc.utf8_length(remainders).to_numpy().astype(np.int64)
    entries |= {
        "row": np.arange(len(batch)),
        "hash": batch["bucket"].to_numpy().view(np.uint64),
        "bucket": factorize_keys(batch["bucket"]),
        "begin": np.cumsum(length) - length,
        "length": length,
        "cut": np.zeros_like(length),
        "size": np.zeros_like(length),
    }
    rank = pc.rank(texts, tiebreaker="dense").to_numpy().astype(np.int64)
    entries["order"] = rank - length * len(batch)
    unigram_masks, bigram_masks = _build_ngram_bitmasks(code_points, length)
    # A row that is both an anchor and a probe produces one entry per role.
    role, rows = np.nonzero([entries["anchor"], entries["probe"]])
    entries = chosen(entries, rows) | {"anchor": role == 0, "probe": role == 1}

    def build_batch(a: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        dtypes = {"text_b": texts.type, "bucket": pa.int64(), "anchor": pa.bool_()}
        null_columns = {name: pa.nulls(len(a), dtype) for name, dtype in dtypes.items()}
        return pa.record_batch({"text_a": texts.take(a)} | null_columns | columns)

    for refined, should_pair, is_oversized in _refine_buckets(
        entries, code_points, k, split_threshold, pairing_limit
    ):
        if is_oversized.any():
            unpaired = chosen(refined, is_oversized)
            yield build_batch(
                unpaired["row"],
                bucket=unpaired["hash"].view(np.int64),
                anchor=unpaired["anchor"],
            )
        for a, b in row_pairs(refined, should_pair):
            # One edit removes at most one unigram and two bigrams from either text.
            for masks, max_missing in ((bigram_masks, 2 * k), (unigram_masks, k)):
                mask_a, mask_b = masks[a], masks[b]
                missing = np.maximum(
                    np.bitwise_count(mask_a & ~mask_b),
                    np.bitwise_count(mask_b & ~mask_a),
                )
                a, b = a[missing <= max_missing], b[missing <= max_missing]
            a, b = distinct_pairs(a, b)
            yield build_batch(a, text_b=texts.take(b))


def _build_ngram_bitmasks(
    code_points: np.ndarray, length: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit masks of the character unigrams and bigrams in each text."""
    text_index, position = explode_indices(length)
    codes = code_points.astype(np.uint64)
    bigram_ends = np.flatnonzero(position)
    bigram_bits = _mix_hash(codes[bigram_ends - 1] << 21 | codes[bigram_ends]) >> 58
    unigram_masks, bigram_masks = np.zeros((2, len(length)), np.uint64)
    np.bitwise_or.at(unigram_masks, text_index, np.uint64(1) << (codes & 63))
    np.bitwise_or.at(bigram_masks, text_index[bigram_ends], np.uint64(1) << bigram_bits)
    return unigram_masks, bigram_masks


def _refine_buckets(
    entries: Entries,
    code_points: np.ndarray,
    k: int,
    split_threshold: int,
    pairing_limit: int,
) -> Iterator[tuple[Entries, np.ndarray, np.ndarray]]:
    """Recursively split large buckets, yielding the entries of each split with two masks.

    The masks select the entries to pair and those in oversized buckets that cannot be split again.
    """
    bucket = entries["bucket"]
    anchor_count, probe_count = role_counts(entries)
    min_count = np.minimum(anchor_count, probe_count)
    is_oversized = entries["final"] & (min_count > pairing_limit)[bucket]
    should_pair = (
        entries["final"] | (min_count <= split_threshold)[bucket]
    ) & ~is_oversized
    rows_to_split = np.flatnonzero(~should_pair & ~is_oversized)
    rows_to_split = rows_to_split[np.argsort(bucket[rows_to_split])]
    sizes = np.unique_counts(bucket[rows_to_split]).counts
    starts = np.append(0, np.cumsum(sizes))
    for batch in portions(sizes, _SPLIT_BATCH_SIZE):
        batch_rows = rows_to_split[starts[batch.start] : starts[batch.stop]]
        children, parent_bucket, child_code_points = _split_buckets(
            chosen(entries, batch_rows), code_points, k
        )
        pair_counts = role_counts(children)[1][children["bucket"]] * (
            children["anchor"] & ~children["final"]
        )
        pairs_after = np.bincount(parent_bucket, pair_counts, minlength=len(min_count))
        skip_split = (pairs_after >= anchor_count * probe_count) & (
            min_count <= _MAX_SPLIT_ROUNDS * split_threshold
        )
        should_pair[batch_rows] = skip_split[bucket[batch_rows]]
        yield from _refine_buckets(
            chosen(children, ~skip_split[parent_bucket]),
            child_code_points,
            k,
            split_threshold,
            pairing_limit,
        )
    yield entries, should_pair, is_oversized


def _split_buckets(
    entries: Entries, code_points: np.ndarray, k: int
) -> tuple[Entries, np.ndarray, np.ndarray]:
    """Split buckets by segment, keeping only child buckets with both an anchor and a probe.

    Return the child entries, the parent bucket of each, and their code point array.
    """
    bucket = entries["bucket"]
    is_anchor = entries["anchor"]
    length = entries["length"] - entries["size"]
    entry_index, position = explode_indices(length)
    skip = np.where(
        position >= entries["cut"][entry_index], entries["size"][entry_index], 0
    )
    code_points = code_points[entries["begin"][entry_index] + position + skip]
    begin = np.cumsum(length) - length
    prefix_len = _common_run_length(code_points, bucket, begin, 1, length)
    affix_len = prefix_len + _common_run_length(
        code_points, bucket, begin + length - 1, -1, length - prefix_len
    )
    begin = begin + prefix_len
    length = length - affix_len
    span = entries["span"] - affix_len

    segments = []
    for i in range(k + 1):
        first = span * i // (k + 1)
        end = span * (i + 1) // (k + 1)
        for shift in range(-i, i + 1):
            valid_shift = np.where(
                is_anchor, shift == 0, abs(length - span - shift) <= k - i
            )
            rows = np.flatnonzero(
                valid_shift & (first + shift >= 0) & (end + shift <= length)
            )
            segment_id = span[rows] * (k + 1) + i
            segments.append(
                [rows, first[rows] + shift, end[rows] - first[rows], segment_id]
            )
    parent, cut, size, segment_id = np.concatenate(segments, axis=1)

    # Compute each segment's polynomial hash as the difference of two prefix sums.
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_MULTIPLIER))
    sums = np.append(np.uint64(0), np.cumsum(code_points * powers[:-1]))
    start = begin[parent] + cut
    segment_hash = (sums[start + size] - sums[start]) * powers[len(code_points) - start]
    hashes = _mix_hash(
        _mix_hash(entries["hash"][parent] + segment_id.astype(np.uint64)) + segment_hash
    )
    children = {
        "bucket": factorize_keys(hashes),
        "anchor": is_anchor[parent],
        "probe": ~is_anchor[parent],
    }
    pairable_rows = np.flatnonzero(
        (np.minimum(*role_counts(children)) > 0)[children["bucket"]]
    )
    children = chosen(
        children | {"hash": hashes, "cut": cut, "size": size}, pairable_rows
    )
    parent = parent[pairable_rows]
    inherited = {
        "row": entries["row"],
        "order": entries["order"],
        "begin": begin,
        "length": length,
    }
    children |= chosen(inherited, parent)
    child_span = span[parent] - children["size"]
    return (
        children | {"span": child_span, "final": child_span <= k},
        bucket[parent],
        code_points,
    )


def _common_run_length(
    code_points: np.ndarray,
    bucket: np.ndarray,
    start: np.ndarray,
    step: int,
    max_length: np.ndarray,
) -> np.ndarray:
    """For each entry, count the consecutive characters from `start` shared by its whole bucket.

    `step` sets the scan direction. Entries must be sorted by bucket.
    """
    first = np.searchsorted(bucket, bucket)
    run_length = max_length.copy()
    np.minimum.at(run_length, first, max_length)
    rows, i = np.arange(len(bucket)), 0
    while len(rows := rows[run_length[first[rows]] > i]):
        differs = (
            code_points[start[rows] + step * i]
            != code_points[start[first[rows]] + step * i]
        )
        run_length[first[rows[differs]]] = i
        i += 1
    return run_length[first]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
