"""Streaming ingestion of current archives from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.scaling.jobs import run_concurrently
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.batches import BatchLog, KeyedTable
from axleyard.sources.archives import MEMBER_KEY, UnpackedArchives
from axleyard.sources.landing import select_current_archives
from axleyard.sources.stacked import TABLE_KEY
from axleyard.streaming.job import StreamJob

# Each archive arrives in exactly one batch, so even distinct archive counts are additive.
_TOTAL_AGGREGATIONS = {
    "archives": F.sum,
    "members": F.sum,
    "objects": F.sum,
    "skipped_elements": F.sum,
    "last_modified_at": F.max,
}


class ArchiveIngestion(StreamJob):
    """Appends each loadable member's objects to ``records`` and keeps running totals per table.

    Archives and members that can't be loaded are listed in ``skipped_files``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = BatchLog(spark, f"{folder}/records")
        self.skipped_files = BatchLog(spark, f"{folder}/skipped_files")
        self._totals = KeyedTable(spark, f"{folder}/totals", TABLE_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Select the current archives from a stream of landing files."""
        return select_current_archives(source)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Unpack the batch's archives once, then write the records, skipped files and totals."""
        with ScratchSpace(self.spark) as scratch:
            unpacked = UnpackedArchives.stage(batch, scratch, as_text=True)
            members = scratch.store(unpacked.members())
            unloadable = members.where(F.col("status") != "loadable")
            records = unpacked.without(unloadable, scratch).records()
            skipped = unloadable.where(F.col("status") != "folder").select(
                *MEMBER_KEY, "dataset", "file_name", "member_name", "status"
            )
            batch_totals = (
                members.where(F.col("status") == "loadable")
                .groupBy(*TABLE_KEY)
                .agg(
                    F.count_distinct("file_id").alias("archives"),
                    F.count("*").alias("members"),
                    F.sum("objects").alias("objects"),
                    F.sum(F.col("elements") - F.col("objects")).alias(
                        "skipped_elements"
                    ),
                    F.max("modified_at").alias("last_modified_at"),
                )
            )
            jobs = [
                lambda: self.records.append(batch_id, records),
                lambda: self.skipped_files.append(batch_id, skipped),
                lambda: self._totals.accumulate(
                    batch_id, batch_totals, _TOTAL_AGGREGATIONS
                ),
            ]
            run_concurrently(self.spark, jobs)

    def result(self) -> DataFrame:
        """Return running totals per dataset and table; resent members are counted again."""
        return self._totals.read()
