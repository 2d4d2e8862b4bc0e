"""Word cloud frequency tables, built from term stats so each term is tokenized once per slice."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    first,
    get,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    substring,
    when,
    xxhash64,
)

from termatlas.functions.words import is_number, singularize, tokenize, strip_possessive
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import (
    join_on,
    lookup_join,
    reference_join,
    estimate_num_partitions,
)
from termatlas.operators.ordering import top_n_per_group
from termatlas.operators.phrases import draw_clouds
from termatlas.scratch import materialize

MAX_WORDS = 200
# The log-likelihood ratio (Dunning, 1993) above which a bigram is treated as a phrase.
MIN_PHRASE_SCORE = 30.0
# Slices with more terms than this are aggregated across multiple tasks.
TERMS_PER_TASK = 500_000
_WORDS_PER_TERM = 3


def compute_word_frequencies(
    stats: DataFrame,
    by: Sequence[str],
    stop_words: DataFrame,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return each slice's most frequent lowercase words, with `count` and a `weight` up to 1.

    Numbers and stop words are excluded, and a plural is merged into its singular if the slice has
    both. Grouping by stem and keeping the shorter form avoids a self-join.
    """
    words = (
        stats.select(
            *by, "count", explode(tokenize(col("display_term"))).alias("token")
        )
        .filter(~is_number(strip_possessive(col("token"))))
        .withColumn("word", strip_possessive(lower("token")))
        .transform(reference_join, stop_words.select("word"), ["word"], "left_anti")
        .groupBy(*by, singularize(col("word")).alias("stem"))
        .agg(F.min(length("word")).alias("letters"), F.sum("count").alias("count"))
    )
    word = substring(concat("stem", lit("s")), 1, col("letters"))
    return _top_weighted_entries(
        words.select(*by, word.alias("word"), "count"), by, "word", max_words
    )


def compute_phrase_frequencies(
    stats: DataFrame,
    by: Sequence[str],
    stop_words: DataFrame,
    max_words: int = MAX_WORDS,
    min_score: float = MIN_PHRASE_SCORE,
    task_terms: int = TERMS_PER_TASK,
) -> DataFrame:
    """Return each slice's top words and two-word phrases, in their most common casing.

    A bigram is a phrase if it occurs within terms far more often than expected by chance. A word
    occurrence inside a phrase, or two overlapping phrases, is excluded from its unigram count.
    Each row has the lowercase `word` or phrase, its `display` form, `count` and `weight`.

    Terms are shuffled by slice before tokenization, so each task outputs only final results.
    Only slices with more than `task_terms` terms need a word-level shuffle.
    """
    count = col("count").cast("long")
    terms = stats.filter(all_not_null("display_term")).select(
        *by, "display_term", count
    )
    terms, cloud_args = materialize(terms, "zstd"), (
        by,
        stop_words,
        max_words,
        min_score,
    )
    large_slice_keys = materialize(
        terms.groupBy(*by).count().filter(col("count") > task_terms).select(*by)
    )
    if large_slice_keys.isEmpty():
        return _build_clouds_in_arrow(terms, *cloud_args)
    small_slices, large_slices = (
        join_on(terms, broadcast(large_slice_keys), by, how)
        for how in ("left_anti", "left_semi")
    )
    return _build_clouds_in_arrow(small_slices, *cloud_args).union(
        _build_clouds_distributed(large_slices, *cloud_args)
    )


def _build_clouds_in_arrow(
    stats: DataFrame,
    by: Sequence[str],
    stop_words: DataFrame,
    max_words: int,
    min_score: float,
) -> DataFrame:
    num_partitions = estimate_num_partitions(stats, _WORDS_PER_TERM * stats.count())
    # Most slices are tiny, so hash them into buckets. Several buckets per partition reduce skew.
    bucket = pmod(xxhash64(*by), lit(8 * num_partitions))
    words = (
        stats.withColumn("_lot", bucket)
        .repartition(num_partitions, "_lot")
        .select(
            "*", posexplode_outer(tokenize(col("display_term"))).alias("_nth", "_token")
        )
        .withColumn("_place", monotonically_increasing_id())
        .withColumn("display", strip_possessive(col("_token")))
        .filter(~is_number(col("display")))
        .withColumn("word", lower("display"))
        .transform(reference_join, stop_words.select("word"), ["word"], "left_anti")
        .withColumn("_stem", singularize(col("word")))
        .drop("display_term", "_token")
    )
    schema = words.select(
        *by, "word", "display", "count", lit(1.0).alias("weight")
    ).schema
    build_clouds = partial(
        draw_clouds, by=list(by), max_words=max_words, min_score=min_score
    )
    return words.groupBy("_lot").applyInArrow(
        lambda table: build_clouds(table), schema.toNullable()
    )


def _build_clouds_distributed(
    stats: DataFrame,
    by: Sequence[str],
    stop_words: DataFrame,
    max_words: int,
    min_score: float,
) -> DataFrame:
    tokens = materialize(_tokenize_with_context(stats, by, stop_words))
    counts = materialize(_count_unigrams_and_bigrams(tokens, by))
    unigrams = counts.filter(col("second").isNull()).drop("second")

    bigrams = counts.filter(all_not_null("second"))
    for position in ("first", "second"):
        unigram_counts = unigrams.select(*by, "first", "count").toDF(
            *by, position, f"{position}_count"
        )
        bigrams = join_on(bigrams, unigram_counts, [*by, position])
    bigrams = join_on(
        bigrams, unigrams.groupBy(*by).agg(F.sum("count").alias("total")), by
    )
    score = _collocation_score(
        *map(col, ("count", "first_count", "second_count", "total"))
    )
    phrases = materialize(bigrams.filter(score > min_score).select(*counts.columns))

    phrase_keys = phrases.select(*by, "first", "second")
    for pair_cols in (["first", "second"], ["before", "first"]):
        tokens = lookup_join(
            tokens,
            phrase_keys.toDF(*by, *pair_cols),
            [*by, *pair_cols],
            "left_anti",
            True,
        )
    standalone_counts = tokens.groupBy(*by, "first").agg(F.sum("count").alias("count"))
    standalone_words = join_on(
        standalone_counts, unigrams.drop("count"), [*by, "first"]
    )
    output_cols = [*by, lower("display").alias("word"), "display", "count"]
    return _top_weighted_entries(
        standalone_words.select(*output_cols).union(phrases.select(*output_cols)),
        by,
        "word",
        max_words,
    )


def _tokenize_with_context(
    stats: DataFrame, by: Sequence[str], stop_words: DataFrame
) -> DataFrame:
    """Return each valid token's stem (`first`) and the adjacent stems (`before`, `second`)."""
    tokenized = stats.select(
        *by, "count", tokenize(col("display_term")).alias("tokens")
    )
    tokens = tokenized.select("*", posexplode_outer("tokens").alias("_nth", "_token"))
    stop_word_flags = stop_words.select("word", lit(True).alias("is_stop"))
    for position, offset in {"before": -1, "first": 0, "second": 1}.items():
        is_valid = col("is_stop").isNull() & ~is_number(col("word"))
        text = strip_possessive(get("tokens", col("_nth") + offset))
        tokens = (
            tokens.withColumns({f"{position}_text": text, "word": lower(text)})
            .transform(reference_join, stop_word_flags, ["word"])
            .withColumn(position, when(is_valid, singularize(col("word"))))
            .drop("word", "is_stop")
        )
    return tokens.filter(all_not_null("first")).drop(
        "tokens", "_nth", "_token", "before_text"
    )


def _count_unigrams_and_bigrams(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the `count` and `display` form per unigram (`first`) and bigram (`first`, `second`)."""
    is_bigram = col("is_pair")
    text = concat_ws(" ", "first_text", when(is_bigram, col("second_text")))
    spelling_counts = (
        tokens.withColumn("is_pair", explode(lit([False, True])))
        .filter(~is_bigram | all_not_null("second"))
        .groupBy(
            *by,
            "first",
            when(is_bigram, col("second")).alias("second"),
            text.alias("text"),
        )
        .agg(F.sum("count").alias("count"))
    )
    # Prefer the singular form if present, then the most frequent capitalisation.
    display_form = F.min(struct(length("text"), -col("count"), "text"))["text"]
    return spelling_counts.groupBy(*by, "first", "second").agg(
        display_form.alias("display"), F.sum("count").alias("count")
    )


def _collocation_score(
    bigram_count: Column, first_count: Column, second_count: Column, total: Column
) -> Column:
    """Return a bigram's 2x2 log-likelihood ratio, or null unless the association is positive."""

    def sum_n_log_n(*counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count)).otherwise(0.0) for count in counts
        )

    neither_count = total - first_count - second_count + bigram_count
    cells = sum_n_log_n(
        bigram_count,
        first_count - bigram_count,
        second_count - bigram_count,
        neither_count,
    )
    marginals = sum_n_log_n(
        first_count, total - first_count, second_count, total - second_count
    )
    return when(
        bigram_count / first_count > second_count / total,
        2 * (cells - marginals + sum_n_log_n(total)),
    )


def _top_weighted_entries(
    counts: DataFrame, by: Sequence[str], text_col: str, limit: int
) -> DataFrame:
    order = [desc("count"), text_col]
    # This second window only processes the rows left after the top-N filter.
    max_count = first("count").over(Window.partitionBy(*by).orderBy(*order))
    top_entries = top_n_per_group(counts, by, order, limit)
    return top_entries.select(
        *counts.columns, (col("count") / max_count).alias("weight")
    )
