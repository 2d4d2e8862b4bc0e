"""Translate terms using the translations already present in the data.

A term with existing translations gets the best-supported one. Aligning those pairs by word yields
a glossary for the remaining terms, and aligning them by character yields a transliteration table
for unknown names in non-Latin scripts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from termatlas.functions.similarity import ngrams
from termatlas.functions.words import split_on_whitespace, has_non_latin_letters
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import lookup_join
from termatlas.operators.ordering import first_per_group
from termatlas.scratch import materialize

# Weight of one review, positive or negative, relative to one observed row.
REVIEW_WEIGHT = 3


def translate_terms(observations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one `translate` per distinct non-null term, with its `row_count` and `missing_rows`.

    `method` is `reviewed` or `observed` for a known translation, `glossary` for one built by word
    lookup and transliteration, and `unchanged` if the term needs no translation or none is possible.
    """
    translation = nullif("translate", lit("")).alias("translate")
    pair_counts = materialize(
        observations.filter(all_not_null("term")).groupBy("term", translation).count()
    )
    terms = pair_counts.groupBy("term").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("translate"), col("count")).otherwise(0)).alias(
            "missing_rows"
        ),
    )
    known_pairs = materialize(_select_best_translations(pair_counts, reviews))
    unknown_terms = terms.join(known_pairs, "term", "left_anti").select("term")
    method = when(col("translate") != col("term"), "glossary")
    generated_pairs = _translate_with_glossary(unknown_terms, known_pairs).withColumn(
        "method", method
    )
    return terms.join(known_pairs.unionByName(generated_pairs), "term", "left").select(
        "term",
        coalesce("translate", "term").alias("translate"),
        coalesce("method", lit("unchanged")).alias("method"),
        "row_count",
        "missing_rows",
    )


def fill_translations(observations: DataFrame, translations: DataFrame) -> DataFrame:
    """Fill null or empty `translate` values from `translations`, leaving other rows unchanged."""
    lookup = translations.select("term", col("translate").alias("_found"))
    filled = coalesce(nullif("translate", lit("")), "_found", "translate")
    joined = lookup_join(observations, lookup, ["term"])
    return joined.withColumn("translate", filled).drop("_found")


def _select_best_translations(pair_counts: DataFrame, reviews: DataFrame) -> DataFrame:
    vote = when(col("is_correct"), 1).otherwise(-1)
    review_votes = reviews.filter(all_not_null("is_correct")).select(
        "term", "translate", lit(0), vote
    )
    support = F.sum("count") + REVIEW_WEIGHT * F.sum("verdict")
    is_valid = (col("translate") != "") & ~has_non_latin_letters(col("translate"))
    candidates = (
        pair_counts.withColumn("verdict", lit(0))
        .union(review_votes)
        .filter(all_not_null("term") & is_valid)
        .groupBy("term", "translate")
        .agg(
            support.alias("support"),
            when(F.sum("verdict") > 0, "reviewed")
            .otherwise("observed")
            .alias("method"),
        )
        .filter(col("support") > 0)
    )
    return first_per_group(candidates, ["term"], [desc("support"), "translate"]).drop(
        "support"
    )


def _align_tokens(pairs: DataFrame, sources: Column, targets: Column) -> DataFrame:
    """Align two token arrays by position and map each `source` to its highest-scoring `target`.

    Both arrays are scaled to the same length, and each token pair is weighted by its overlap. The
    more the lengths differ, the less reliable the alignment and the lower its weight.
    """
    source_len = size("sources")
    target_len = size("targets")
    source_idx = col("nth")
    target_idx = col("mth")
    start = source_idx.cast("long") * target_len
    end = (source_idx + 1).cast("long") * target_len
    overlap = least(end, (target_idx + 1) * source_len) - greatest(
        start, target_idx * source_len
    )
    overlap_ratio = overlap / greatest(source_len, target_len)
    scores = (
        pairs.select(sources.alias("sources"), targets.alias("targets"))
        .filter(target_len > 0)
        .select("*", posexplode("sources").alias("nth", "source"))
        .withColumn(
            "mth",
            explode(sequence(floor(start / source_len), ceil(end / source_len) - 1)),
        )
        .groupBy("source", get("targets", target_idx.cast("int")).alias("target"))
        .agg(F.round(F.sum(overlap_ratio * overlap_ratio), 9).alias("count"))
    )
    best_matches = first_per_group(scores, ["source"], [desc("count"), "target"])
    return materialize(best_matches.drop("count"))


def _translate_with_glossary(terms: DataFrame, known_pairs: DataFrame) -> DataFrame:
    glossary = _align_tokens(
        known_pairs, *(split_on_whitespace(lower(c)) for c in ("term", "translate"))
    )
    non_latin = glossary.filter(has_non_latin_letters(col("source")))
    char_map = _align_tokens(
        non_latin, ngrams(col("source"), 1), ngrams(col("target"), 1)
    )
    char_map = char_map.filter(has_non_latin_letters(col("source"))).toDF(
        "letter", "written_as"
    )

    word, segment = col("word"), col("piece")
    # Preserve case if a word translates to itself. Transliterate unknown words by character.
    translated = when(col("target") == col("source"), word).otherwise(col("target"))
    segments = when(all_not_null("target"), array(translated)).otherwise(
        ngrams(word, 1)
    )
    segments = array_append(segments, " ")
    transliterated = when(segment == col("letter"), col("written_as")).otherwise(
        upper("written_as")
    )
    indexed_segment = struct(
        "word_no", "piece_no", coalesce(transliterated, segment).alias("text")
    )
    sorted_segments = sort_array(collect_list(indexed_segment))["text"]
    return (
        terms.select(
            "term",
            posexplode(split_on_whitespace(col("term"))).alias("word_no", "word"),
        )
        .withColumn("source", lower(word))
        .transform(lookup_join, glossary, ["source"])
        .select("term", "word_no", posexplode(segments).alias("piece_no", "piece"))
        .withColumn("letter", lower(segment))
        .transform(lookup_join, char_map, ["letter"])
        .groupBy("term")
        .agg(rtrim(array_join(sorted_segments, "")).alias("translate"))
    )
