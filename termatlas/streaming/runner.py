"""Base class for streaming jobs that write to batch tables.

Spark replays an interrupted micro-batch from its checkpoint with the same batch ID, and batch
table writes are idempotent per ID. Together they give exactly-once writes across restarts.
No job sets a watermark, since the source republishes weeks more than a year later.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from termatlas.scratch import temporary_steps


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one `location`."""

    output_mode = "append"

    def __init__(self, location: str):
        self.location = location

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before `apply`. Stateful jobs aggregate here."""
        return stream_df

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch and clean up its intermediate tables."""
        with temporary_steps():
            self.apply(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` or, if unset, with `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.take_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
