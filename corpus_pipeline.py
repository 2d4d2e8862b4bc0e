"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from termatlas.llm import language, packing, quality_model, simhash, suffix_dedup
from termatlas.llm.queries import BYTE_TOKENIZER
from termatlas.llm.tables import read_table
from termatlas.llm.vocabulary import resolve_tokenizer_path
from termatlas.scratch import release, temporary_steps


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or match no language labelled in `docs`.

    If `docs` has no language labels, no profiles can be built and all texts with letters are kept.
    """
    return language.filter_known_languages(docs, language.build_language_profiles(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents in `labels` and drop low-scoring documents.

    Filtering is skipped unless the training data has both positive and negative examples.
    """
    model = quality_model.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    has_both_classes = 0 < model.good_examples < model.examples
    return (
        quality_model.filter_by_quality_score(docs, model) if has_both_classes else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte span and drop documents that are left empty."""
    return suffix_dedup.remove_repeated_spans(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps() as persist_result:
            previous_docs, docs = docs, persist_result(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
