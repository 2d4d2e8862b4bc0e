"""Helpers for processing a text column with NumPy and Arrow in size-bounded batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model", bound=tuple)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a named tuple of arrays and return a function that loads it within a task."""
    model_cls = type(model)
    broadcast_fields = spark.sparkContext.broadcast(tuple(model))
    return lambda: model_cls(*broadcast_fields.value)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def add_text_columns(
    docs: DataFrame,
    schema_ddl: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
) -> DataFrame:
    """Add the columns in `schema_ddl`. `compute` maps each slice of texts to one array per column.

    Only the text column is serialized to Python. Setup before the loop in `compute` runs once per
    task.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in compute(
            batch[rows] for batch in batches for rows in slice_by_bytes(batch)
        ):
            arrays = [
                pa.array(value, field.type) for value, field in zip(values, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Release unused memory, since this worker may stay idle while others run.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so filter pushdown doesn't duplicate the UDF call.
    return expand_struct(
        docs, arrow_udf(evaluate, schema).asNondeterministic()(sanitized_text())
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` bytes. An oversized text gets its own slice."""
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_group(batches: Batches, key: str, size: int) -> Batches:
    """Rebatch input sorted by an integer `key` to about `size` rows, without splitting groups."""
    pending = []
    for chunk in (
        batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
    ):
        rows = pa.concat_batches([*pending, chunk])
        keys = rows[key].to_numpy()
        last_group_start = keys.searchsorted(keys[-1])
        pending = [rows[last_group_start:]]
        yield rows[:last_group_start]
    yield from pending


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run `lengths`, return each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]
