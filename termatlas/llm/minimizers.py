"""Content-defined chunking of text positions into minimizer runs.

A window is the fixed-length byte sequence starting at a position. Its minimizer is the smallest
hash among its `reach` substrings of length `window - reach + 1` (Roberts et al., 2004). A run is a
range of consecutive positions whose windows share a minimizer. Equal windows have equal minimizers,
so duplicate passages are split into the same runs, except at their boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_POSITION_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_MULTIPLIER = 0x9E3779B97F4A7C15


class MinimizerRuns(NamedTuple):
    """Per-run arrays of text row index, start offset in the flat data, window count and minimizer."""

    rows: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    minimizers: np.ndarray


def split_into_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, reach: int
) -> Iterator[MinimizerRuns]:
    """Split the texts delimited by `offsets` in `data` into runs. Each window is in exactly one run."""
    ends = offsets[1:] - window + 1
    bounds = np.sort(np.concatenate([offsets, ends]))
    for batch_start in range(0, len(data) - window + 1, _POSITION_BATCH_SIZE):
        batch_end = min(batch_start + _POSITION_BATCH_SIZE, len(data) - window + 1)
        hashes = _substring_hashes(
            data[batch_start : batch_end + window - 1], window - reach + 1
        )
        # Positions in the low bits break ties leftmost and distinguish repeats of the same minimizer.
        min_keys = _sliding_min(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64), reach
        )

        change_points = batch_start + 1 + np.flatnonzero(min_keys[1:] != min_keys[:-1])
        text_bounds = bounds[slice(*np.searchsorted(bounds, [batch_start, batch_end]))]
        split_points = np.sort(
            np.concatenate([[batch_start, batch_end], change_points, text_bounds])
        )
        run_starts = split_points[:-1]
        window_counts = np.diff(split_points)
        rows = np.searchsorted(offsets, run_starts, "right") - 1
        is_valid = (window_counts > 0) & (run_starts < ends[rows])
        minimizers = hashes[
            min_keys[run_starts[is_valid] - batch_start] & _POSITION_MASK
        ].view(np.int64)
        yield MinimizerRuns(
            rows[is_valid], run_starts[is_valid], window_counts[is_valid], minimizers
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    prefix_length = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(len(data) - prefix_length + 1, "<u8", padded, strides=(1,))
    hashes = (hashes & np.uint64(256**prefix_length - 1)) * np.uint64(_MULTIPLIER)
    hashes ^= hashes >> np.uint64(32)
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes = (
            hashes[:-step] * np.uint64(_MULTIPLIER + 2 * prefix_length) + hashes[step:]
        )
        prefix_length += step
    return hashes * np.uint64(_MULTIPLIER)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
