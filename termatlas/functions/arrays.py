"""Array indexing helpers for processing Arrow batches within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def factorize_keys(*keys: np.ndarray | pa.Array) -> np.ndarray:
    """Return a zero-based group id for each row, grouping by all `keys`. Nulls compare equal."""
    group_ids = None
    for key in keys:
        codes = pc.dictionary_encode(key, "encode").indices.to_numpy().astype(np.int64)
        group_ids = (
            codes
            if group_ids is None
            else factorize_keys(group_ids * len(codes) + codes)
        )
    return group_ids


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list `sizes`, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )
