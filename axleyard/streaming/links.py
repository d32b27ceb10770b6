"""Streaming jobs for link changes that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.operators.link_changes import LINK_KEY, is_valid_change
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.batches import BatchLog, KeyedTable
from axleyard.streaming.job import StreamJob, deduplicate_stream


class LinkState(StreamJob):
    """Tracks the latest change per link, retaining deletes as ``is_deleted`` tombstones.

    Changes that can't be applied are written to ``invalid_changes``.
    """

    _VALUES = ("vehicle_id", "config_id", "source")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.invalid_changes = BatchLog(spark, f"{folder}/invalid")
        self._links = KeyedTable(spark, f"{folder}/links", LINK_KEY, LINK_KEY)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Deduplicate a stream of link changes."""
        return deduplicate_stream(source)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into the stored state, keeping the latest change per link."""
        is_deleted = F.col("change_type") == "delete"
        values = [F.when(~is_deleted, F.col(name)).alias(name) for name in self._VALUES]
        change = F.struct(
            "changed_at", "change_id", is_deleted.alias("is_deleted"), *values
        )
        with ScratchSpace(self.spark) as scratch:
            new_changes = scratch.store(batch)
            self.invalid_changes.append(batch_id, new_changes.where(~is_valid_change()))
            valid_changes = new_changes.where(is_valid_change()).select(
                *LINK_KEY, change.alias("winner"), F.lit(1).alias("changes")
            )
            self._links.accumulate(
                batch_id, valid_changes, {"winner": F.max, "changes": F.sum}
            )

    def result(self) -> DataFrame:
        """Return one row per link with its latest change and count of distinct ``changes``."""
        links = self._links.read().select("*", "winner.*")
        change_columns = ("change_id", "changed_at", "is_deleted", *self._VALUES)
        return links.select(*LINK_KEY, *change_columns, "changes")


class ChangesByMake(StreamJob):
    """Counts upserts, late upserts and their distinct vehicles per day, make and branch.

    Stateful deduplication emits each change once, and each vehicle once per day and branch. The
    counts are therefore additive, so no batch has to reread earlier changes.
    """

    _GROUP = ("changed_day", "make_id", "branch")
    _COUNTS = ("changes", "vehicles", "late_changes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hub: DataFrame,
        late_after_hours: int = 24,
    ) -> None:
        super().__init__(spark, folder)
        by_vehicle = hub.groupBy(F.col("id").alias("vehicle_id"))
        self._makes = by_vehicle.agg(F.min("make_id").alias("make_id"))
        self._grace = F.make_dt_interval(hours=F.lit(late_after_hours))
        self._counts = KeyedTable(
            spark, f"{folder}/counts", self._GROUP, ["changed_day"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        """Convert a stream of link changes into deduplicated change and vehicle events."""
        upserts = source.where(is_valid_change() & (F.col("change_type") == "upsert"))
        is_late = F.col("received_at") > F.col("changed_at") + self._grace
        # Explode each upsert into a change event and a vehicle event (null ``change``).
        change = F.struct("change_id", is_late.alias("is_late"))
        events = upserts.select(
            F.col("changed_at").cast("date").alias("changed_day"),
            "branch",
            "vehicle_id",
            F.explode(F.array(change, F.lit(None))).alias("change"),
        )
        return deduplicate_stream(events)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch's events to the stored counts."""
        is_change = F.col("change").isNotNull()
        per_vehicle = batch.groupBy("changed_day", "branch", "vehicle_id").agg(
            F.count_if(is_change).alias("changes"),
            F.count_if(~is_change & F.col("vehicle_id").isNotNull()).alias("vehicles"),
            F.count_if("change.is_late").alias("late_changes"),
        )
        with ScratchSpace(self.spark) as scratch:
            counts = lookup_join(
                scratch.store(per_vehicle), self._makes, ["vehicle_id"], "left"
            )
            self._counts.accumulate(
                batch_id, counts, dict.fromkeys(self._COUNTS, F.sum)
            )

    def result(self) -> DataFrame:
        """Return the counts, with late changes attributed to their event date."""
        return self._counts.read()
