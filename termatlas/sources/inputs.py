"""Read input tables from a data directory, each stored as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termatlas import schemas
from termatlas.sources import files

SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "observation_updates": schemas.OBSERVATION_UPDATES,
    "csv_files": schemas.DOCUMENTS,
    "term_groups": schemas.TERM_GROUPS,
    "term_vectors": schemas.TERM_VECTORS,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "translation_reviews": schemas.TRANSLATION_REVIEWS,
    "country_reference": schemas.COUNTRY_REFERENCE,
    "region_aliases": schemas.REGION_ALIASES,
    "boundary_files": schemas.DOCUMENTS,
    "stop_words": schemas.STOP_WORDS,
}

# Approximate micro-batch size when processing a backlog, to limit reprocessing after a restart.
STREAM_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Inputs:
    """Reads input tables by name with their declared schemas, e.g. `inputs["observations"]`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return (
            self[name]
            if files.glob(self.spark, self.folder, f"{name}.parquet")
            else None
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES).parquet(pattern)
