"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from termatlas.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_application_folders: dict[tuple[str, str], str] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dataframes: ContextVar[list[DataFrame] | None] = ContextVar(
    "block_steps", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termatlas-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder in shared storage that is deleted when the application exits."""
    folder = _new_temp_path(spark, prefix)
    files.make_folder(spark, folder)
    return folder


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    This truncates its lineage, avoids recomputation on reuse, and gives the planner its actual
    size instead of an estimate.
    """
    folder = _new_temp_path(df.sparkSession, "step")
    df.write.option(_SUCCESS_MARKER_CONF, False).parquet(
        folder, compression=compression
    )
    materialized_df = files.read_back(df, folder)
    _materialized_folders[materialized_df] = folder
    if (scoped_dfs := _scoped_dataframes.get()) is not None:
        scoped_dfs.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Ignore other DataFrames."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            files.remove_own_folder(df.sparkSession, folder)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all DataFrames materialized within this context on exit.

    Yields a function that materializes a DataFrame in the outer scope, so that it remains
    available after this context exits.
    """
    outer_dfs = _scoped_dataframes.get()
    scoped_dfs = []

    def materialize_in_outer_scope(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        scoped_dfs.remove(materialized_df)
        if outer_dfs is not None:
            outer_dfs.append(materialized_df)
        return materialized_df

    token = _scoped_dataframes.set(scoped_dfs)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_dataframes.reset(token)
        release(*scoped_dfs)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit input partition size so that tasks can sort compressed input in memory."""
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_CONF)
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, "16m")
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, previous_value)


def _new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's temp folder (created lazily, deleted on exit)."""
    cache_key = spark.sparkContext.applicationId, get_checkpoint_folder(spark)
    if cache_key not in _application_folders:
        folder = f"{cache_key[1]}/termatlas-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, folder)
        _application_folders[cache_key] = folder
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"
