"""Top-N per group and consecutive row numbering, without shuffling a whole group to one task."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from termatlas.operators.joins import (
    cluster_within_partitions,
    join_on,
    estimate_num_partitions,
)
from termatlas.scratch import materialize

SortOrder = Sequence[Column | str]

# Below this row count, shuffling directly is faster than clustering first.
_BUNCH_FROM_ROWS = 1_000_000


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    For limits up to 1,000, Spark applies the group limit within each input partition before the
    shuffle, so a skewed group shuffles at most `limit` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    df: DataFrame, by: Sequence[Column | str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group, with the same pre-shuffle limit as `top_n_per_group`."""
    row_num = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_nth", row_num).filter(col("_nth") == 1).drop("_nth")


def flag_group_max(df: DataFrame, by: Sequence[str], measure: Column) -> DataFrame:
    """Add `is_leader`, flagging rows whose `measure` equals the group maximum, including ties."""
    group_max = df.groupBy(*by).agg(F.max(measure).alias("_highest"))
    flagged = join_on(df, group_max, by).withColumn(
        "is_leader", measure == col("_highest")
    )
    return flagged.drop("_highest")


def filter_group_max(df: DataFrame, by: Sequence[str], measure: Column) -> DataFrame:
    """Keep rows whose `measure` equals the group maximum, including ties."""
    with_measure = df.withColumn("_measure", measure)
    group_max = with_measure.groupBy(*by).agg(F.max("_measure").alias("_measure"))
    return join_on(with_measure, group_max, [*by, "_measure"], "left_semi").drop(
        "_measure"
    )


def in_ranges(
    df: DataFrame, *by: Column | str, recurring: Sequence[str] = ()
) -> DataFrame:
    """Range-partition on `by`, with a bounded number of rows per partition.

    Grouping by a superset of these columns then needs no further shuffle. For mostly distinct rows,
    this avoids a map-side hash aggregation over each input split that would reduce little data.
    Large inputs are first clustered within partitions by the string columns in `recurring`.
    """
    row_count = df.count()
    if recurring and row_count >= _BUNCH_FROM_ROWS:
        df = cluster_within_partitions(df, *recurring)
    return df.repartitionByRange(estimate_num_partitions(df, row_count), *by)


def add_row_numbers(
    df: DataFrame,
    name: str,
    order: SortOrder = (),
    start: int = 1,
    compression: str | None = None,
) -> DataFrame:
    """Add a bigint column `name` of consecutive numbers from `start`, following `order` if given.

    Each partition numbers its rows locally, offset by the row count of the preceding partitions.
    """
    materialized, stats = _materialize_partition_runs(df, [], order, compression)
    partition_ids = []
    offsets = []
    last_number = start - 1
    # Collects only one row per partition.
    for partition_id, row_count, last_id in sorted(stats.collect()):
        last_number += row_count
        partition_ids.append(partition_id)
        offsets.append(last_number - last_id)
    table = pa.table(
        {
            "_part": pa.array(partition_ids, "int32"),
            "_shift": pa.array(offsets, "int64"),
        }
    )
    with_offsets = materialized.join(
        broadcast(df.sparkSession.createDataFrame(table)), "_part"
    )
    return with_offsets.select(*df.columns, (col("_id") + col("_shift")).alias(name))


def add_group_row_numbers(
    df: DataFrame, name: str, by: Sequence[str], order: SortOrder, start: int = 1
) -> DataFrame:
    """Number rows like `add_row_numbers`, restarting per group. Groups may span partitions."""
    materialized, stats = _materialize_partition_runs(df, by, order)
    last_number = F.sum("rows").over(Window.partitionBy(*by).orderBy("_part")) + (
        start - 1
    )
    offsets = stats.select(*by, "_part", (last_number - col("last_id")).alias("_shift"))
    with_offsets = join_on(materialized, offsets, [*by, "_part"])
    return with_offsets.select(*df.columns, (col("_id") + col("_shift")).alias(name))


def _materialize_partition_runs(
    df: DataFrame, by: Sequence[str], order: SortOrder, compression: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with consecutive IDs per partition, and statistics per group and partition.

    The statistics are the row count and last ID. Rows are materialized before counting, so
    recomputation after an executor loss cannot invalidate the counts.
    """
    sorted_df = df.orderBy(*by, *order) if order else df
    id_columns = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    materialized = materialize(sorted_df.withColumns(id_columns), compression)
    agg_exprs = count("*").alias("rows"), F.max("_id").alias("last_id")
    return materialized, materialized.groupBy(*by, "_part").agg(*agg_exprs)
