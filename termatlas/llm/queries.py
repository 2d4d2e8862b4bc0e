"""Queries that run each corpus operator over a full table. Each takes (spark, data_dir)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    try_element_at,
)

from termatlas.llm import (
    embedding_dedup,
    language,
    packing,
    pieces,
    quality_model,
    quality_rules,
    simhash,
    suffix_dedup,
)
from termatlas.llm.tables import in_fold, read_table
from termatlas.llm.token_counts import count_tokens
from termatlas.llm.vocabulary import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = packing.chunk_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions_df = language.identify_languages(
        docs, language.build_language_profiles(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's SentencePiece ids and decoded text, and count tokens and bytes spanned."""
    docs = read_table(spark, data_dir, "documents")
    spanned_bytes = try_element_at("ends", lit(-1)) - try_element_at("begins", lit(1))
    return pieces.encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(spanned_bytes, lit(0)).cast("long").alias("spanned_bytes"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a hash of the remaining bytes."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return suffix_dedup.annotate_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and rule results for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results_df = quality_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the model's context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels_df = read_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = quality_model.score_quality(
        docs, quality_model.train_quality_model(docs, labels_df)
    )
    predicted = (col("score") >= quality_model.MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group and whether to keep it."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
