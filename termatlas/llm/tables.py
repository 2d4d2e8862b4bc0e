"""Corpus table schemas and helpers. Each table is stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, struct, when, xxhash64

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns. `SCHEMAS` lists the columns the operators require."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row's `doc_id` hashes to `fold`. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build the key used to join results back to documents.

    The key is never null and distinguishes different texts that share a `doc_id`.
    """
    # Keep this nullable to match stored fields, so joins need no cast and can reuse partitioning.
    version = when(isnotnull("text"), xxhash64("text"))
    return struct(col("doc_id").alias("doc_id"), version.alias("version"))
