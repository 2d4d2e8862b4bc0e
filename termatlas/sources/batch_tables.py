"""Parquet tables updated in numbered batches with exactly-once semantics.

Each batch is written to its own directory, followed by a commit marker. Readers only see committed
directories, so a partially written batch is invisible and safe to retry, and an already committed
batch is skipped. Committed files are immutable. Each table supports a single writer at a time.
The writer lists all of the table's directories once, then only those of each batch it writes.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from termatlas.operators.joins import lookup_join
from termatlas.operators.ordering import first_per_group
from termatlas.schemas import LONG, columns
from termatlas.sources import files

# Batch ID of a table's initial load. Sorts before any 32-bit batch ID.
INITIAL_BATCH = -(2**32)

# Takes the existing rows affected by a batch and the incoming rows, and returns the rows to write.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

_COMMIT_MARKER = "_COMMITTED"
_BATCH_FOLDER_PATTERN = re.compile(r"/batch=(initial|-?\d+)/[^/]+\Z")


@dataclass(frozen=True, eq=False)
class AppendTable:
    """An append-only table containing the rows of all committed batches.

    `partition` must map each row to a non-null integer of bounded cardinality, such as its month.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition: Column | None = None
    # Cache of partitions by committed batch ID, populated on this instance's first write.
    _known: dict[int, list[int]] = field(default_factory=dict, init=False, repr=False)

    def append(self, batch_id: int, rows: DataFrame, arranged: bool = False) -> None:
        """Append `rows`, skipping the batch if it is already committed.

        Rows are rebalanced by partition. Set `arranged` to skip that shuffle when each task
        already holds only a few table partitions.
        """
        if batch_id in self.batches():
            return
        rows = rows.select(*self.schema.names)
        folder = self.folder(batch_id)
        if self.partition is None:
            rows = rows.withColumn("part", lit(0))
        else:
            rows = rows.withColumn("part", self.partition)
            rows = rows if arranged else rows.hint("rebalance", "part")
        files.get_overwrite_writer(rows, folder).partitionBy("part").parquet(folder)
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        self._known.update(
            self._list(folder.rpartition("/")[2] if self._known else "batch=*")
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to `partitions`."""
        return self.read_pieces(self.pieces(partitions))

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values in `rows`."""
        if self.partition is None:
            return {0}
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def batches(self) -> set[int]:
        """Return the committed batch IDs."""
        return set(self._known or self._list("batch=*"))

    def pieces(
        self, partitions: Collection[int] | None = None
    ) -> list[tuple[int, int]]:
        """Return the committed, non-empty (batch ID, partition) pairs, oldest first."""
        return sorted(
            (batch_id, part)
            for batch_id, parts in (self._known or self._list("batch=*")).items()
            for part in parts
            if partitions is None or part in partitions
        )

    def read_pieces(self, batch_parts: Collection[tuple[int, int]]) -> DataFrame:
        """Read the given (batch ID, partition) pairs."""
        if not batch_parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        folders = (files.escape_glob(self.folder(*pair)) for pair in batch_parts)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def folder(self, batch_id: int, part: int | None = None) -> str:
        """Return the directory of a batch or one of its partitions."""
        folder = f"{self.location}/batch={'initial' if batch_id == INITIAL_BATCH else batch_id}"
        return folder if part is None else f"{folder}/part={part}"

    def is_next(self, batch_id: int) -> bool:
        """Return whether the batch is uncommitted. Raise if a new batch arrives out of order."""
        committed = self.batches()
        if batch_id not in committed and batch_id < max(committed, default=batch_id):
            raise ValueError(
                f"Batch {batch_id} arrives after batch {max(committed)} was applied"
            )
        return batch_id not in committed

    def _list(self, pattern: str) -> dict[int, list[int]]:
        markers = files.glob(self.spark, self.location, f"{pattern}/{_COMMIT_MARKER}")
        committed = {_parse_batch_number(marker): [] for marker in markers}
        for folder in files.glob(self.spark, self.location, f"{pattern}/part=*"):
            committed.get(_parse_batch_number(folder), []).append(
                int(folder.rpartition("=")[2])
            )
        return committed


class MergeTable:
    """A copy-on-write table in which each batch replaces only the partitions it affects."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: Column | None = None,
    ):
        self.schema = schema
        self._versions = AppendTable(spark, location, schema, partition)

    def replace(self, batch_id: int, rows: DataFrame) -> bool:
        """Replace the partitions present in `rows`. Return False if already committed."""
        is_new_batch = self._versions.is_next(batch_id)
        self._versions.append(batch_id, rows)
        return is_new_batch

    def merge(self, batch_id: int, rows: DataFrame, combine_fn: CombineFn) -> None:
        """Merge `rows` into the existing rows of the affected partitions using `combine_fn`."""
        if not self.exists():
            self.replace(batch_id, combine_fn(self.read(), rows))
        elif self._versions.is_next(batch_id):
            with _cached(rows):
                self.replace(
                    batch_id,
                    combine_fn(self.read(self._versions.partitions_of(rows)), rows),
                )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`."""
        return self._versions.read_pieces(self._current(partitions))

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._versions.batches())

    def partitions_written_by(self, batch_id: int) -> set[int]:
        """Return the partitions replaced by a committed batch."""
        return {
            part
            for committed_id, part in self._versions.pieces()
            if committed_id == batch_id
        }

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to archive."""
        superseded = sorted(set(self._versions.pieces()) - set(self._current()))
        return [self._versions.folder(*pair) for pair in superseded]

    def _current(
        self, partitions: Collection[int] | None = None
    ) -> list[tuple[int, int]]:
        latest_batch_ids = {
            part: batch_id for batch_id, part in self._versions.pieces(partitions)
        }
        return [(batch_id, part) for part, batch_id in latest_batch_ids.items()]


class UpsertTable:
    """A merge-on-read table with one row per `key`, for updates that partitioning cannot isolate.

    Each batch writes only its own keys, and reads return the latest row per key. To bound the
    history that readers scan, the table is compacted by a full rewrite every `rewrite_every`
    batches. That value must not change during the table's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        rewrite_every: int = 20,
    ):
        self.schema = schema
        self.key = key
        self.rewrite_every = rewrite_every
        self._changes = AppendTable(spark, location, columns(schema, written_by=LONG))

    def merge(self, batch_id: int, rows: DataFrame, combine_fn: CombineFn) -> None:
        """Upsert `rows`, which must be unique by key, combining them with existing rows."""
        if not self._changes.is_next(batch_id):
            return
        batch_count = len(self._changes.batches())
        if batch_count % self.rewrite_every == 0:
            self._write(batch_id, combine_fn(self.read(), rows))
            return
        with _cached(rows):
            keys = rows.select(*self.key)
            matched_df = lookup_join(
                self._history(), keys, self.key, "left_semi", null_safe=True
            )
            self._write(batch_id, combine_fn(self._latest(matched_df), rows))

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._latest(self._history())

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by a committed batch, which cover at least the keys it upserted."""
        batch_parts = [pair for pair in self._changes.pieces() if pair[0] == batch_id]
        return self._changes.read_pieces(batch_parts).drop("written_by")

    def _history(self) -> DataFrame:
        batch_ids = sorted(self._changes.batches())
        last_rewrite_id = max(batch_ids[:: self.rewrite_every], default=INITIAL_BATCH)
        batch_parts = [
            pair for pair in self._changes.pieces() if pair[0] >= last_rewrite_id
        ]
        return self._changes.read_pieces(batch_parts)

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return first_per_group(history_df, self.key, [desc("written_by")]).drop(
            "written_by"
        )

    def _write(self, batch_id: int, rows: DataFrame) -> None:
        self._changes.append(
            batch_id, rows.withColumn("written_by", lit(batch_id).cast("long"))
        )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache a batch for reuse, which also gives the planner its size statistics."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


def _parse_batch_number(path: str) -> int:
    name = _BATCH_FOLDER_PATTERN.search(path).group(1)
    return INITIAL_BATCH if name == "initial" else int(name)
