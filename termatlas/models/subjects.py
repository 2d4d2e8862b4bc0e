"""Cluster translations by subject, regardless of phrasing.

Two translations are linked if

* their IDF-weighted word sets are similar. Rare words identify the topic of a search, and `when
  is the oslo marathon` and `oslo marathons 2025` differ only in common ones;
* both are well-supported translations of the same term; or
* their language model embeddings have high cosine similarity.

A subject is a connected component of the resulting graph, labelled from the curated term groups.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from termatlas.functions.words import is_number, singularize, tokenize, strip_possessive
from termatlas.operators.blocking import candidate_pairs
from termatlas.operators.directions import link_directions
from termatlas.operators.filters import all_not_null
from termatlas.operators.joins import join_on, spread
from termatlas.operators.linking import label_components
from termatlas.operators.ordering import first_per_group
from termatlas.operators.term_groups import flatten_term_groups
from termatlas.scratch import materialize
from termatlas.session import run_concurrently

MIN_WORD_COSINE = 0.8
MIN_VECTOR_COSINE = 0.9
# Minimum row count and share of a term's rows for a translation to count as well supported.
MIN_SUPPORT, MIN_SHARE = 3, 0.25


def semantic_term_clusters(
    observations: DataFrame, groups: DataFrame, vectors: DataFrame | None = None
) -> DataFrame:
    """Return the `normalized_term` and `row_count` for each distinct translation.

    `basis` is the source of the label: `curated` if `groups` lists the translation, `subject` if it
    lists another variant of the same subject, and otherwise `wording` (the most frequent variant).
    """
    subjects, flat_groups = run_concurrently(
        observations.sparkSession,
        lambda: assign_subjects(observations, vectors),
        lambda: flatten_term_groups(groups),
    )
    curated = flat_groups.select("translate", col("normalized_term").alias("curated"))
    labelled = materialize(subjects.join(curated, "translate", "left"))
    votes = labelled.filter(all_not_null("curated")).groupBy(
        "subject", col("curated").alias("voted")
    )
    votes = votes.agg(F.sum("row_count").alias("votes"))
    top_labels = first_per_group(votes, ["subject"], [desc("votes"), "voted"])
    basis = when(all_not_null("curated"), "curated").when(
        all_not_null("voted"), "subject"
    )
    return join_on(labelled, top_labels, ["subject"], "left").select(
        "translate",
        coalesce("curated", "voted", "subject").alias("normalized_term"),
        basis.otherwise("wording").alias("basis"),
        "row_count",
    )


def assign_subjects(
    observations: DataFrame,
    vectors: DataFrame | None = None,
    min_word_cosine: float = MIN_WORD_COSINE,
    min_vector_cosine: float = MIN_VECTOR_COSINE,
) -> DataFrame:
    """Return each translation's `row_count` and `subject` (its cluster's most frequent variant)."""
    translated = observations.filter(all_not_null("translate"))
    pair_counts = materialize(translated.groupBy("term", "translate").count())
    translation_counts = pair_counts.groupBy("translate").agg(
        F.sum("count").alias("row_count")
    )
    variants = materialize(
        translation_counts.withColumn("node", monotonically_increasing_id())
    )
    nodes = variants.drop("row_count")

    edge_builders = [
        partial(_links_by_words, nodes, min_word_cosine),
        partial(_links_by_term, nodes, pair_counts),
    ]
    if vectors is not None:
        node_vectors = vectors.join(nodes, "translate")
        edge_builders.append(partial(link_directions, node_vectors, min_vector_cosine))
    edge_dfs = run_concurrently(pair_counts.sparkSession, *edge_builders)
    edges = materialize(reduce(lambda acc, df: acc.union(df), edge_dfs))

    ranked = variants.withColumn("claim", struct(-col("row_count"), "translate"))
    subject = col("leader.translate").alias("subject")
    return label_components(ranked, edges, "claim").select(
        "translate", "row_count", subject
    )


def _links_by_term(nodes: DataFrame, uses: DataFrame) -> DataFrame:
    valid_pairs = uses.filter(all_not_null("term") & (col("translate") != ""))
    totals = valid_pairs.groupBy("term").agg(F.sum("count").alias("total"))
    supported = (
        join_on(valid_pairs.filter(col("count") >= MIN_SUPPORT), totals, ["term"])
        .filter(
            (col("count") >= MIN_SHARE * col("total")) & (col("count") < col("total"))
        )
        .transform(join_on, nodes, ["translate"])
    )
    # MIN_SHARE bounds the size of each collected list.
    nodes_by_term = supported.groupBy("term").agg(collect_list("node").alias("nodes"))
    return nodes_by_term.select(
        explode("nodes").alias("node"), array_min("nodes").alias("other")
    )


def _links_by_words(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Link nodes whose word sets are identical or have cosine similarity of at least `min_cosine`.

    Uses prefix filtering: each set in a matching pair shares at least `min_cosine` squared of its
    weight with the other, so their rarest shared word sorts early in both and is a blocking key.
    """
    tokens = tokenize(lower("translate"))
    stems = transform(tokens, lambda word: singularize(strip_possessive(word)))
    words = sort_array(array_distinct(F.filter(stems, lambda word: ~is_number(word))))
    tokenized = materialize(spread(nodes).select("node", words.alias("words")))
    tokenized = tokenized.filter(size("words") > 0)
    word_sets = materialize(tokenized.groupBy("words").agg(F.min("node").alias("text")))

    exploded_words = word_sets.select("text", explode("words").alias("word"))
    weight = F.pow(log1p(word_sets.count() / count("*")), 2).alias("weight")
    rarest_first = sort_array(collect_list(struct("weight", "word")), asc=False)
    weighted_sets = materialize(
        join_on(exploded_words, exploded_words.groupBy("word").agg(weight), ["word"])
        .groupBy("text")
        .agg(rarest_first.alias("rest"), F.sum("weight").alias("total"))
    )
    min_overlap = min_cosine**2 * col("total") - 1e-6
    # Carry the full word set on each entry so pairs can be filtered before they are shuffled.
    payload = struct("text", "total", "rest")
    entries = _split_by_word(
        weighted_sets.withColumns(
            {"bucket": lit(0), "needs": min_overlap, "text": payload}
        )
    )
    a, b = col("text_a"), col("text_b")
    cosine = _total_weight(array_intersect(a["rest"], b["rest"])) / sqrt(
        a["total"] * b["total"]
    )
    similar_pairs = (
        candidate_pairs(entries, _split_by_word)
        .filter(F.round(cosine, 9) >= min_cosine)
        .selectExpr("text_a.text AS text_a", "text_b.text AS text_b")
        .distinct()
    )
    exact_matches = join_on(tokenized, word_sets, ["words"]).filter("node != text")
    return exact_matches.selectExpr("node", "text AS other").union(
        similar_pairs.select("text_a", "text_b")
    )


def _split_by_word(entries: DataFrame) -> DataFrame:
    """Assign each entry to a sub-bucket for every word that could be the next shared with a match."""
    skipped = col("skipped")
    required_overlap = col("needs") - col("next.weight")
    suffix = F.slice("rest", skipped + 2, size("rest"))
    return (
        entries.select("*", posexplode("rest").alias("skipped", "next"))
        .filter(_total_weight(suffix) >= required_overlap)
        .select(
            xxhash64("bucket", "next.word").alias("bucket"),
            "text",
            lit(True).alias("anchor"),
            lit(True).alias("probe"),
            (required_overlap <= 0).alias("final"),
            suffix.alias("rest"),
            required_overlap.alias("needs"),
        )
    )


def _total_weight(words: Column) -> Column:
    return aggregate(words, lit(0.0), lambda acc, entry: acc + entry.weight)
