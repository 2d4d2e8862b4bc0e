"""Rule-based quality filtering with thresholds that adapt to each language and source.

Typical word length and uppercase ratio differ between languages and sources, so no rule has a
fixed cutoff. Each signal's quartiles are estimated from a quantile sketch per language and source,
and a document fails a rule if it is an outlier relative to them. Unlike a percentile cutoff, this
rejects nothing from a clean source.

The sketch is DDSketch (Masson et al., 2019), which counts values in bins of equal relative width.
Sketches merge by adding counts, so results never depend on partitioning or task retries. Merging
a language's sketches gives a fallback for sources with few documents, and sketches of stored
batches can be merged with those of a new batch.

This module uses only built-in Spark functions.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from termatlas.llm.batches import temp_column_name
from termatlas.llm.expressions import collect_flags, let
from termatlas.llm.tables import document_key
from termatlas.operators.joins import join_on, lookup_join
from termatlas.scratch import materialize


class QualityRule(NamedTuple):
    """Which bounds to enforce on a signal, and the minimum interquartile range (IQR) to assume.

    The minimum avoids overly tight bounds. For example, most documents have no symbols at all,
    and a single symbol should not be an outlier.
    """

    too_low: bool
    too_high: bool
    least_spread: float


RULES = {
    "mean_word_length": QualityRule(too_low=True, too_high=True, least_spread=0.5),
    "symbols_per_word": QualityRule(too_low=False, too_high=True, least_spread=0.04),
    "duplicate_line_share": QualityRule(too_low=False, too_high=True, least_spread=0.1),
    "repeated_word_share": QualityRule(too_low=False, too_high=True, least_spread=0.08),
    "capital_share": QualityRule(too_low=False, too_high=True, least_spread=0.05),
}
GROUP_KEYS = ["lang", "source"]
# A threshold lies this many interquartile ranges beyond its quartile.
IQR_MULTIPLIER = 4.0
# Minimum number of documents for a group's quartiles to be considered reliable.
MIN_GROUP_SIZE = 50
# Maximum relative error of a quantile estimated from a sketch.
SKETCH_ACCURACY = 0.0025

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BIN_RATIO = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)
_BLANK = r"[\x20\x09-\x0D]"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, language, source, counts and the signals in `RULES`.

    `base_failed` flags a text with fewer than 50 words, or with over half of its words in repeated
    trigrams. A null or blank text has counts of 0 and null signals.
    """
    text = coalesce("text", lit(""))
    without_symbols = reduce(
        lambda acc, symbol: replace(acc, lit(symbol)), _SYMBOLS, text
    )
    counts = struct(
        let(array_remove(split(text, _BLANK), ""), _word_counts).alias("words"),
        let(F.filter(split(text, "\n"), _has_word), _line_counts).alias("lines"),
        (octet_length(text) - octet_length(without_symbols)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    # The inline generator stops Spark from recomputing the counts for each column that uses them.
    counts_df = docs.select(
        document_key().alias("document"), *GROUP_KEYS, inline(array(counts))
    )
    flat_df = counts_df.select(
        "document", *GROUP_KEYS, "words.*", "lines.*", "n_symbols", "n_capitals"
    )
    n_words = col("n_words").cast("long")
    n_repeats = col("n_repeat_words").cast("long")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    return flat_df.select(
        "document",
        *GROUP_KEYS,
        *(col(name).cast("long") for name in _COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        try_divide("word_chars", "n_words").alias("mean_word_length"),
        try_divide("n_symbols", "n_words").alias("symbols_per_word"),
        try_divide("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        try_divide("n_repeat_words", "n_words").alias("repeated_word_share"),
        try_divide("n_capitals", "word_chars").alias("capital_share"),
    )


def sketch_signals(signals_df: DataFrame) -> DataFrame:
    """Count the `documents` that pass the base check per language, source, `rule` and `bin`.

    Bins are logarithmic, and zero values go in the null bin.
    """
    values_df = signals_df.filter("NOT base_failed").unpivot(
        GROUP_KEYS, list(RULES), "rule", "value"
    )
    binned = values_df.groupBy(
        *GROUP_KEYS, "rule", ceil(log(_BIN_RATIO, "value")).alias("bin")
    )
    return binned.agg(count("*").alias("documents"))


def compute_quartiles(sketches_df: DataFrame, by: list[str]) -> DataFrame:
    """Merge sketches per rule and `by` columns, and estimate the `first` and `third` quartiles."""
    merged_df = sketches_df.groupBy(*by, "rule", "bin").agg(
        F.sum("documents").alias("documents")
    )
    # Window partitions stay small: a sketch has a few thousand bins at most.
    sketch_window = Window.partitionBy(*by, "rule")
    rank = F.sum("documents").over(sketch_window.orderBy("bin")) / F.sum(
        "documents"
    ).over(sketch_window)
    bin_value = coalesce(2 * F.pow(_BIN_RATIO, "bin") / (_BIN_RATIO + 1), lit(0.0))
    return (
        merged_df.withColumn("rank", rank)
        .groupBy(*by, "rule")
        .agg(
            F.sum("documents").alias("documents"),
            F.min(when(col("rank") >= 0.25, bin_value)).alias("first"),
            F.min(when(col("rank") >= 0.75, bin_value)).alias("third"),
        )
    )


def compute_thresholds(
    sketches_df: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each rule's `low` and `high` thresholds as `limits`, per language and source.

    `sketches_df` may be a union of sketches from several batches. A group with fewer than
    `min_group_size` documents falls back to the language-level thresholds.
    """

    def compute_limits(by: list[str]) -> DataFrame:
        rule_bounds = (
            F.max(when(col("rule") == name, _outlier_bounds(name, iqr_multiplier)))
            for name in RULES
        )
        limits = struct(
            *(bounds.alias(name) for name, bounds in zip(RULES, rule_bounds))
        )
        grouped = compute_quartiles(sketches_df, by).groupBy(*by)
        return grouped.agg(
            F.max("documents").alias("documents"), limits.alias("limits")
        )

    fallback_df = compute_limits(["lang"]).select("lang", col("limits").alias("wider"))
    limits = when(col("documents") >= min_group_size, col("limits")).otherwise(
        col("wider")
    )
    return join_on(compute_limits(GROUP_KEYS), fallback_df, ["lang"]).select(
        *GROUP_KEYS, limits.alias("limits")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the `compute_quality_signals` columns plus `doc_id`, `failed_rules` and `kept`.

    A row is kept if it passes the base check and every rule; thresholds are inclusive. A null
    language or source forms its own group. Null and empty texts fail the base check.
    Duplicate rows are each counted and returned. Other columns are ignored, and empty input
    produces empty output.
    """
    signals_df = materialize(compute_quality_signals(docs))
    thresholds_df = materialize(
        compute_thresholds(sketch_signals(signals_df), iqr_multiplier, min_group_size)
    )
    violations = {
        name: (col(name) < col(f"limits.{name}.low"))
        | (col(name) > col(f"limits.{name}.high"))
        for name in RULES
    }
    return (
        lookup_join(signals_df, thresholds_df, GROUP_KEYS, null_safe=True)
        .select(
            "document.doc_id",
            *signals_df.columns,
            collect_flags(**violations).alias("failed_rules"),
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def filter_by_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all their columns."""
    join_key = temp_column_name()
    valid_keys_df = (
        evaluate_quality_rules(docs, iqr_multiplier, min_group_size)
        .filter("kept")
        .select(struct("document", *GROUP_KEYS))
    )
    keyed_df = docs.withColumn(
        join_key, struct(document_key().alias("document"), *GROUP_KEYS)
    )
    return keyed_df.join(valid_keys_df.toDF(join_key), join_key, "left_semi").drop(
        join_key
    )


def _outlier_bounds(rule_name: str, iqr_multiplier: float) -> Column:
    rule = RULES[rule_name]
    q1 = col("first")
    q3 = col("third")
    margin = iqr_multiplier * greatest(q3 - q1, lit(rule.least_spread))
    return struct(
        when(lit(rule.too_low), q1 - margin).alias("low"),
        when(lit(rule.too_high), q3 + margin).alias("high"),
    )


def _has_word(line: Column) -> Column:
    return line.rlike(_NOT_BLANK)


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def _word_counts(words: Column) -> Column:
    def build_trigram(pos: Column) -> Column:
        return concat_ws(" ", words[pos], words[pos + 1], words[pos + 2], pos)

    windows = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    n_repeats = when(size(words) > 3, let(windows, _count_repeated_words)).otherwise(0)
    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        n_repeats.alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated trigrams.

    `windows` holds sorted "word word word position" strings, so equal trigrams are adjacent.
    """

    def matches_next(i: Column) -> Column:
        trigram = concat(substring_index(windows[i], " ", 3), lit(" "))
        return windows[i + 1].startswith(trigram)

    def get_word_positions(i: Column) -> Column:
        starts = [
            substring_index(windows[i + step], " ", -1).cast("int") for step in (0, 1)
        ]
        return array(*(start + offset for start in starts for offset in range(3)))

    match_indices = F.filter(sequence(lit(0), size(windows) - 2), matches_next)
    return size(array_distinct(flatten(transform(match_indices, get_word_positions))))
