"""File utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches part files, partition directories, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|\w+=|_SUCCESS|_temporary|\.(part-|_SUCCESS|spark-staging)"
)


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if `folder` contains anything but Spark output."""
    names = (path.rpartition("/")[2] for path in glob(df.sparkSession, folder, "*"))
    unexpected_name = next(
        (name for name in names if not _SPARK_OUTPUT_PATTERN.match(name)), None
    )
    if unexpected_name:
        raise FileExistsError(
            f"Not replacing {folder}, since it holds {unexpected_name}"
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def read_back(df: DataFrame, folder: str) -> DataFrame:
    """Read the Parquet table that `df` was written to, using its schema."""
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of `df` is under `folder`."""
    fs, path = _get_filesystem_and_path(df.sparkSession, folder)
    prefix = fs.makeQualified(path).toUri().getRawPath() + "/"
    return any(urlsplit(file).path.startswith(prefix) for file in df.inputFiles())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including its file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a Hadoop glob pattern."""
    fs, path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters. Spark treats paths as literals on write but as globs on read."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file. It cannot be partially written, so it can serve as a commit marker."""
    fs, path = _get_filesystem_and_path(spark, file)
    fs.create(path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only for directories this run named and created."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
