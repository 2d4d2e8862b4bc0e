"""Per-partition processing of minimizer runs for suffix deduplication.

Each run has a `minimizer`, a `document` key, a byte range (`start`, `length`), those bytes as
`prefix`, and a `repeated` flag that is set when all its windows are known to be repeated. A row
with a null minimizer and prefix only records a repeated range.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termatlas.llm.batches import Batches, flatten, slice_by_bytes, rebatch_by_group
from termatlas.llm.minimizers import MinimizerRuns, split_into_runs
from termatlas.llm.suffix_sort import sort_bucket

_RUN_BATCH_SIZE = 20_000


def list_minimizers(texts: Batches, window: int, reach: int) -> Batches:
    """Yield the `minimizer` and range of window starts (`begin`, `end`) of each run in `text`."""
    for batch in texts:
        data, offsets = flatten(batch["text"])
        for runs in _coalesce_runs(split_into_runs(data, offsets, window, reach)):
            begins = runs.firsts - offsets[runs.rows]
            ranges = np.array([begins, begins + runs.windows], np.int32)
            columns = [runs.minimizers, batch["document"].take(runs.rows), *ranges]
            yield pa.record_batch(columns, ["minimizer", "document", "begin", "end"])


def runs_outside_spans(texts: Batches, window: int, reach: int) -> Batches:
    """Return runs for the windows of each `text` that start outside its `spans`."""

    def extract_segments(chunk: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, starts, segments = [], [], []
        for row_index, (text, spans) in enumerate(
            zip(chunk["text"].tolist(), chunk["spans"].tolist())
        ):
            for begin, end in find_gaps(spans or [], len(text) - window + 1):
                row_indices.append(row_index)
                starts.append(begin)
                segments.append(text[begin : end + window - 1])
        return pa.record_batch(
            {
                "document": chunk["document"].take(pa.array(row_indices, pa.int64())),
                "start": pa.array(starts, pa.int32()),
                "prefix": pa.array(segments, pa.binary()),
                "repeated": np.zeros(len(row_indices), bool),
            }
        )

    chunks = (
        batch[row_slice]
        for batch in texts
        for row_slice in slice_by_bytes(batch["text"])
    )
    return shorter_runs(map(extract_segments, chunks), window, reach)


def shorter_runs(stretches: Batches, window: int, reach: int) -> Batches:
    """Split each text segment into runs.

    Identical runs within a batch, as in highly repetitive text, are deduplicated locally: the
    first is kept, and the rest are emitted as repeated ranges.
    """
    for batch in stretches:
        for runs in _split_into_run_batches(
            _encode_document_keys(batch), window, reach
        ):
            prefix_ids = runs["prefix"].dictionary_encode().indices.to_numpy()
            is_first = np.diff(np.maximum.accumulate(prefix_ids), prepend=-1) > 0
            is_repeated = pc.or_(
                runs["repeated"], np.bincount(prefix_ids)[prefix_ids] > 1
            )
            distinct_runs = _replace_column(runs, "repeated", is_repeated).filter(
                is_first
            )
            yield _restore_document_keys(
                pa.concat_batches(
                    [distinct_runs, _runs_to_ranges(runs.filter(~is_first))]
                ),
                batch,
            )


def settle_edges(
    runs: Batches, window: int, reaches: Sequence[int], at_once: int
) -> Batches:
    """Yield repeated ranges by iteratively splitting and re-sorting runs.

    The input must be sorted by minimizer.
    """
    for batch in rebatch_by_group(runs, "minimizer", at_once):
        unresolved_runs = _filter_unresolved_runs(_encode_document_keys(batch))
        repeated_batches = []
        for reach in reaches:
            if not len(unresolved_runs):
                break
            refined_runs = _filter_unresolved_runs(
                pa.concat_batches(
                    list(_split_into_run_batches(unresolved_runs, window, reach))
                )
            )
            marked_runs = sort_bucket(refined_runs)
            repeated_batches.append(
                marked_runs.filter(
                    pc.and_not(marked_runs["repeated"], refined_runs["repeated"])
                )
            )
            unresolved_runs = _filter_unresolved_runs(
                marked_runs.filter(marked_runs["prefix"].is_valid())
            )
        if repeated_batches:
            yield _restore_document_keys(
                _runs_to_ranges(pa.concat_batches(repeated_batches)), batch
            )


def find_gaps(spans: list[dict], length: int) -> list[tuple[int, int]]:
    """Return the ranges in [0, `length`) not covered by the sorted `spans`."""
    bounds = [0, *(bound for span in spans for bound in span.values()), length]
    return [
        (begin, end) for begin, end in zip(bounds[::2], bounds[1::2]) if begin < end
    ]


def _split_into_run_batches(
    stretches: pa.RecordBatch, window: int, reach: int
) -> Batches:
    data, offsets = flatten(stretches["prefix"])
    buffer = data.tobytes()
    shifts = stretches["start"].to_numpy() - offsets[:-1]
    for runs in _coalesce_runs(split_into_runs(data, offsets, window, reach)):
        lengths = runs.windows + window - 1
        ranges = zip(runs.firsts.tolist(), (runs.firsts + lengths).tolist())
        yield pa.record_batch(
            {
                "minimizer": runs.minimizers,
                "document": stretches["document"].take(runs.rows),
                "start": (runs.firsts + shifts[runs.rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "prefix": pa.array(
                    [buffer[begin:end] for begin, end in ranges], pa.binary()
                ),
                "repeated": stretches["repeated"].take(runs.rows),
            }
        )


def _filter_unresolved_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Keep runs that share a minimizer, unless all of its runs are already marked repeated."""
    minimizer_ids = runs["minimizer"].dictionary_encode().indices.to_numpy()
    run_counts = np.bincount(minimizer_ids)
    repeated_counts = np.bincount(minimizer_ids, np.asarray(runs["repeated"]))
    return runs.filter(
        ((run_counts > 1) & (repeated_counts < run_counts))[minimizer_ids]
    )


def _runs_to_ranges(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge runs into rows of repeated byte ranges. Document keys must be integer-encoded."""
    begins = runs["document"].to_numpy() << 32 | runs["start"].to_numpy()
    begins, ends = np.sort(begins), np.sort(begins + runs["length"].to_numpy())
    is_range_start = begins > np.append(-1, ends)[:-1]
    begins = begins[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    nulls = pa.nulls(len(begins))
    is_repeated = np.ones(len(begins), bool)
    columns = [
        nulls,
        begins >> 32,
        begins.astype(np.int32),
        ends - begins,
        nulls,
        is_repeated,
    ]
    schema = pa.schema(list(runs.schema)[: len(columns)])
    return pa.record_batch(columns, schema.names).cast(schema)


def _coalesce_runs(chunks: Iterator[MinimizerRuns]) -> Iterator[MinimizerRuns]:
    """Concatenate small chunks of runs into larger batches."""
    buffer, n_runs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_runs += len(chunk.rows)
        if n_runs >= _RUN_BATCH_SIZE:
            yield MinimizerRuns(*map(np.concatenate, zip(*buffer)))
            buffer, n_runs = [], 0
    if n_runs:
        yield MinimizerRuns(*map(np.concatenate, zip(*buffer)))


def _encode_document_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each document key with its row index. `_restore_document_keys` reverses this."""
    return _replace_column(batch, "document", pa.array(np.arange(len(batch))))


def _restore_document_keys(
    encoded: pa.RecordBatch, original: pa.RecordBatch
) -> pa.RecordBatch:
    return _replace_column(
        encoded, "document", original["document"].take(encoded["document"])
    )


def _replace_column(
    batch: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    return batch.set_column(batch.schema.get_field_index(name), name, values)
