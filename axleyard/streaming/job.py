"""Base class for streaming jobs, with a checkpoint and output folder and two trigger modes.

Jobs don't use watermarks because late records must never be dropped. Replaying a batch is safe
because all table writes are idempotent per batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates to one task; aggregating combines them map-side.
    Every batch, even on replay, must fully consume the result or the state isn't committed.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint in its folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply streaming transformations before ``process``; a no-op by default."""
        return source

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggered at ``interval`` (e.g. '5 minutes') or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(source)
            .writeStream.foreachBatch(self.process)
            .trigger(**trigger)
        )
        return writer.start(
            outputMode="update", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all new input since the last run, then return the result."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
