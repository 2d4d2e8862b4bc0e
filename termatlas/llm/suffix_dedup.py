"""Exact substring deduplication by suffix sorting (based on Lee et al., 2022).

A byte is repeated if it lies in a 200-byte window that also occurs elsewhere. Sorting every
suffix would shuffle 200 times the corpus size, so suffixes are sorted coarse to fine:

1. Positions are split into runs by minimizer. If a minimizer occurs once in the corpus, none of
   its run's windows can be repeated. This prunes most text and shuffles only hashes.
2. The suffix at the start of each remaining run is sorted by the bytes that the run's windows
   cover. If another suffix has the same prefix, all of the run's windows are repeated.
3. A run that shares its minimizer but not its bytes lies at the edge of a repeat. It is split into
   shorter runs, along with one copy of each run with that minimizer, and these are sorted again.
   In the last pass every remaining suffix is its own run. Most minimizers have few runs, which are
   refined in a single task. Runs of a skewed minimizer are sorted across all tasks, as in step 2.

Hashes are used only for pruning. Every repeat is verified by comparing bytes, and none is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from termatlas.llm import suffix_runs
from termatlas.llm.batches import expand_struct, slice_by_bytes, temp_column_name
from termatlas.llm.expressions import let
from termatlas.llm.suffix_sort import BUCKET_SUFFIXES, mark_equal_prefixes
from termatlas.llm.tables import document_key
from termatlas.operators.joins import lookup_join
from termatlas.scratch import materialize, short_lived_shuffles, temporary_steps

WINDOW_BYTES = 200

_SPANS_SCHEMA = "array<struct<begin: int, end: int>>"
# Factor by which runs shrink from one pass to the next.
_REFINEMENT = 13


def find_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_size: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Return maximal repeated byte ranges as sorted `spans`, per `document` key that has any."""
    texts_df = docs.filter(octet_length("text") >= window).select(
        document_key().alias("document"), col("text").cast("binary").alias("text")
    )
    max_reach = 4 * window // 5 + 1
    skew_threshold = bucket_size // _REFINEMENT + 1
    reaches = sorted({max_reach, max_reach // _REFINEMENT + 1, 1}, reverse=True)

    with short_lived_shuffles(docs.sparkSession), temporary_steps() as keep:
        runs_df, repeated_dfs = (
            _find_candidate_runs(texts_df, window, reaches.pop(0)),
            [],
        )
        while True:
            runs_df = materialize(runs_df, "zstd")
            marked_df = mark_equal_prefixes(
                runs_df.filter(isnotnull("minimizer")), bucket_size
            )
            repeated_dfs += [
                runs_df.filter(isnull("minimizer")),
                marked_df.filter("repeated"),
            ]
            if not reaches:
                break

            distinct_df = marked_df.filter(isnotnull("prefix"))
            counts_df = distinct_df.groupBy("minimizer").count()
            skewed_keys_df = materialize(
                counts_df.filter(col("count") > skew_threshold)
            )
            unskewed_runs_df = lookup_join(
                distinct_df, skewed_keys_df, ["minimizer"], "left_anti"
            )
            repeated_dfs.append(
                _resolve_run_edges(
                    unskewed_runs_df, window, tuple(reaches), skew_threshold
                )
            )
            if skewed_keys_df.isEmpty():
                break
            split_runs = partial(
                suffix_runs.shorter_runs, window=window, reach=reaches.pop(0)
            )
            skewed_runs_df = lookup_join(
                distinct_df, skewed_keys_df, ["minimizer"], "left_semi"
            )
            runs_df = skewed_runs_df.mapInArrow(split_runs, runs_df.schema)

        # Duplicate rows produce the same ranges, so deduplicate before grouping by document.
        ranges_df = reduce(lambda acc, df: acc.union(df), repeated_dfs)
        ranges_df = ranges_df.select("document", "start", "length").distinct()
        return keep(
            _merge_ranges(ranges_df, col("start"), col("start") + col("length"))
        )


def annotate_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_size: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Add `spans`, the repeated byte ranges of `text`, and `kept`, the remaining bytes.

    Every occurrence of a repeat is removed, even within one document, and matches never cross
    document boundaries. Null text is treated as empty, and texts shorter than `window` are kept
    whole. Duplicate rows count as repeats of each other, and each is returned. The new columns
    replace any existing columns with the same names.
    """
    result_col = temp_column_name()
    results_df = _with_dedup_result(
        docs, result_col, window, bucket_size, whole_characters=False
    )
    return expand_struct(results_df, col(result_col)).drop(result_col)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by `annotate_repeated_spans`, dropping rows they cover entirely.

    Partially covered characters are also removed, so the text stays valid UTF-8. `n_chars`, if
    present, is updated to match the new text. Rows without repeats, including null and empty
    texts, are returned unchanged.
    """
    result_col = temp_column_name()
    results_df = _with_dedup_result(
        docs, result_col, window, BUCKET_SUFFIXES, whole_characters=True
    )
    has_repeats = size(col(result_col)["spans"]) > 0
    text = col(result_col)["kept"].cast("string")
    updates = {
        name: when(has_repeats, value).otherwise(col(name))
        for name, value in {"text": text, "n_chars": length(text)}.items()
        if name in docs.columns
    }
    return (
        results_df.filter(~has_repeats | (text != ""))
        .withColumns(updates)
        .drop(result_col)
    )


def _find_candidate_runs(texts_df: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the runs whose minimizer occurs more than once."""
    key_ddl = f"document {texts_df.schema['document'].dataType.simpleString()}"
    minimizers_df = texts_df.mapInArrow(
        partial(suffix_runs.list_minimizers, window=window, reach=reach),
        f"minimizer bigint, {key_ddl}, begin int, end int",
    )
    # Carry each unique minimizer's run through the aggregation to avoid a join on skewed keys.
    fields = ["document.doc_id", "document.version", "begin", "end"]
    run_aggs = [F.min(field).alias(field.rpartition(".")[2]) for field in fields]
    unique_runs_df = (
        minimizers_df.groupBy("minimizer")
        .agg(count("*").alias("n"), *run_aggs)
        .filter("n = 1")
    )
    unique_runs_df = unique_runs_df.withColumn("document", struct("doc_id", "version"))
    unique_spans_df = materialize(
        _merge_ranges(unique_runs_df, col("begin"), col("end"))
    )
    return _join_spans(texts_df, unique_spans_df, "document").mapInArrow(
        partial(suffix_runs.runs_outside_spans, window=window, reach=reach),
        f"minimizer bigint, {key_ddl}, start int, length int, prefix binary, repeated boolean",
    )


def _resolve_run_edges(
    runs_df: DataFrame, window: int, reaches: tuple[int, ...], batch_size: int
) -> DataFrame:
    resolve_edges = partial(
        suffix_runs.settle_edges, window=window, reaches=reaches, at_once=batch_size
    )
    sorted_df = runs_df.repartition("minimizer").sortWithinPartitions("minimizer")
    return sorted_df.mapInArrow(resolve_edges, runs_df.schema.toNullable())


def _merge_ranges(ranges_df: DataFrame, begin: Column, end: Column) -> DataFrame:
    """Merge overlapping and adjacent ranges into sorted `spans` per `document`.

    Begins and ends are sorted independently. A span closes wherever the next begin exceeds an end.
    """

    def merge(begins: Column, ends: Column) -> Column:
        span_begins = F.filter(
            begins, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        span_ends = F.filter(
            ends, lambda pos, i: pos < coalesce(get(begins, i + 1), pos + 1)
        )
        return arrays_zip(span_begins, span_ends).cast(_SPANS_SCHEMA)

    begins, ends = (sort_array(collect_list(name)) for name in ("begin", "end"))
    spans = let(begins, lambda begins: let(ends, lambda ends: merge(begins, ends)))
    bounds_df = ranges_df.select("document", begin.alias("begin"), end.alias("end"))
    return (
        bounds_df.repartition("document").groupBy("document").agg(spans.alias("spans"))
    )


def _join_spans(df: DataFrame, spans_df: DataFrame, join_key: str) -> DataFrame:
    """Left join the spans, using a shuffle hash join to avoid sorting the texts."""
    return df.join(spans_df.hint("shuffle_hash"), join_key, "left")


def _with_dedup_result(
    docs: DataFrame,
    result_col: str,
    window: int,
    bucket_size: int,
    whole_characters: bool,
) -> DataFrame:
    """Add a struct column `result_col` with each row's repeated `spans` and `kept` bytes."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        parts = [
            text[begin:end] for begin, end in suffix_runs.find_gaps(spans, len(text))
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in slice_by_bytes(texts):
                pairs = zip(texts[row_slice].to_pylist(), spans[row_slice].to_pylist())
                yield pa.array(
                    [
                        row_spans and remove_spans(text, row_spans)
                        for text, row_spans in pairs
                    ],
                    pa.binary(),
                )

    join_key = temp_column_name()
    spans_col = temp_column_name()
    spans_df = find_repeated_spans(docs, window, bucket_size).toDF(join_key, spans_col)
    text = coalesce(col("text").cast("binary"), lit(b""))
    # Pass null to the UDF for texts without repeats, so they stay in the JVM.
    deduped_text = remove_spans_udf.asNondeterministic()(
        when(isnotnull(spans_col), text), spans_col
    )
    result = struct(
        coalesce(spans_col, array().cast(_SPANS_SCHEMA)).alias("spans"),
        coalesce(deduped_text, text).alias("kept"),
    )
    keyed_df = docs.withColumn(join_key, document_key())
    return (
        _join_spans(keyed_df, spans_df, join_key)
        .withColumn(result_col, result)
        .drop(join_key, spans_col)
    )
