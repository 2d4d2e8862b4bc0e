"""The warehouse: a catalog database containing the wide table and the four star schema tables.

Four tables cannot be overwritten atomically, so a load never modifies published data. It appends
rows to `<table>_loads` under a new `load_id`, then publishes by inserting one row into
`published_loads`. Readers query the `countries`, `regions`, `terms` and `trends` views, which all
expose the latest published load. A partial load is therefore invisible and safe to retry.
"""

import re
import time
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from termatlas.schemas import LONG, STAR_TABLES, columns
from termatlas.scratch import small_splits
from termatlas.sources import files

# Directory for dimension rows rejected during a load.
QUARANTINE_TABLE = "quarantine"

# Partition the fact table by week, since the regional view filters on it.
_PARTITION_COLUMNS = {"trends": ["week"]}
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database stored under `location`. Concurrent loads are not supported."""

    spark: SparkSession
    location: str
    database: str = "termatlas"
    wide_table: str = "wide"

    def __post_init__(self) -> None:
        # The wide table's name is also the name of the directory that a load overwrites.
        is_reserved = self.wide_table in (
            *STAR_TABLES,
            QUARANTINE_TABLE,
        ) or self.wide_table.endswith("_loads")
        if is_reserved or not re.fullmatch(r"[a-z0-9_]+", self.wide_table):
            raise ValueError(f"The wide table cannot be named {self.wide_table!r}")

    def replace_wide_table(self, df: DataFrame) -> DataFrame:
        """Overwrite the wide table, creating the database if needed, and read it back."""
        self._create_database()
        writer = df.write.options(
            path=self._folder(self.wide_table), compression=_COMPRESSION
        )
        writer.saveAsTable(
            self._name(self.wide_table), format="parquet", mode="overwrite"
        )
        return self.table(self.wide_table)

    def begin_load(self) -> int:
        """Generate a load ID unused by earlier attempts and greater than all published IDs."""
        return max(time.time_ns() // 1000, (self.published_load() or 0) + 1)

    def stage(self, load_id: int, name: str, df: DataFrame) -> None:
        """Stage one table of a load without making it visible to readers.

        Each task writes one file per week it holds, so facts should be range-partitioned by week.
        """
        staged_df = df.withColumn("load_id", lit(load_id)).select(
            *self.table(f"{name}_loads").columns
        )
        with small_splits(self.spark) if name in _PARTITION_COLUMNS else nullcontext():
            staged_df.write.insertInto(self._name(f"{name}_loads"))

    def publish(self, load_id: int) -> None:
        """Atomically switch all four views to a staged load."""
        self.spark.sql(
            f"INSERT INTO {self._name('published_loads')} VALUES ({load_id:d})"
        )

    def published_load(self) -> int | None:
        """Return the latest published load ID, or None if nothing has been published."""
        self._register_star()
        self.spark.catalog.refreshTable(self._name("published_loads"))
        return self.table("published_loads").agg(F.max("load_id")).first()[0]

    def star(self, load_id: int | None = None) -> dict[str, DataFrame]:
        """Return the star schema tables pinned to one load, by default the latest published."""
        load_id = self.published_load() if load_id is None else load_id
        if load_id is None:
            raise LookupError(f"No load has been published in {self.database}")
        return {
            name: self.table(f"{name}_loads")
            .filter(col("load_id") == load_id)
            .select(*schema.names)
            for name, schema in STAR_TABLES.items()
        }

    def table(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self._name(name))

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def _folder(self, table: str = "") -> str:
        # The catalog would resolve a relative path against Spark's own warehouse directory.
        return files.qualify_path(self.spark, f"{self.location}/{table}")

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
            f" LOCATION {_quote_literal(self._folder())}"
        )

    def _register_star(self) -> None:
        """Create the database, star schema tables and views if they do not exist."""
        self._create_database()
        self._register("published_loads", columns(load_id=LONG), [])
        for name, schema in STAR_TABLES.items():
            partition_cols = ["load_id", *_PARTITION_COLUMNS.get(name, [])]
            self._register(
                f"{name}_loads", columns(schema, load_id=LONG), partition_cols
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._name(name)} AS"
                f" SELECT {', '.join(schema.names)} FROM {self._name(f'{name}_loads')}"
                f" WHERE load_id = (SELECT max(load_id) FROM {self._name('published_loads')})"
            )

    def _register(
        self, table: str, schema: StructType, partition_cols: list[str]
    ) -> None:
        if self.spark.catalog.tableExists(self._name(table)):
            return
        folder = self._folder(table)
        files.make_folder(self.spark, folder)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._name(table)} ({schema.toDDL()}) USING parquet {partition_clause}"
            f" OPTIONS (compression {_quote_literal(_COMPRESSION)}) LOCATION {_quote_literal(folder)}"
        )
        if partition_cols and files.glob(self.spark, folder, "load_id=*"):
            # Without a metastore, a new session must recover partitions written by earlier ones.
            self.spark.catalog.recoverPartitions(self._name(table))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
