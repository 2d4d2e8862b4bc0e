"""List or watch directories of text files, or read them as one (file_name, content) row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in `folder` as a (file_name, content) row."""
    return _as_documents(spark.read.text(folder, wholetext=True))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` of each non-empty file in `folder` without reading its contents."""
    return spark.read.format("binaryFile").load(folder).select(source_file_name())


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the `path` of each file that arrives in `folder`, deduplicated by file name."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, fileNameOnly=True
    )
    # The default maxFileAge would skip files a week older than the latest file seen.
    reader = (
        reader.option("maxFileAge", "36500d")
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(folder).select("path")


def source_file_name() -> Column:
    """Return the decoded name of each row's source file."""
    # Spark URI-encodes the name. Escape literal plus signs, which url_decode turns into spaces.
    encoded = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")


def _as_documents(text_df: DataFrame) -> DataFrame:
    return text_df.select(source_file_name(), col("value").alias("content"))
