"""Schema drift detection between consecutive files of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.scaling.joins import lookup_join, union_all
from axleyard.scaling.ordering import first_per_key, with_previous_row
from axleyard.scaling.scratch import ScratchSpace
from axleyard.sinks.batches import KeyedTable
from axleyard.sources.json_files import get_loadable_files
from axleyard.sources.stacked import TABLE_KEY
from axleyard.streaming.job import StreamJob

_ORDER = ("received_at", "file_id")


class SchemaChanges(StreamJob):
    """Records each loadable file whose column set differs from that of its table's previous file.

    In-order files need only the table's latest schema. A table's schema history is read only when
    one of its files arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._layouts = KeyedTable(
            spark, f"{folder}/layouts", [*TABLE_KEY, "file_id"], TABLE_KEY
        )
        self._newest = KeyedTable(spark, f"{folder}/newest", TABLE_KEY, TABLE_KEY)
        self._changes = KeyedTable(spark, f"{folder}/changes", ["file_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a batch of JSON files; a late file also corrects the next file's result."""
        columns = F.sort_array("column_names").alias("columns")
        self._layouts.upsert(
            batch_id, get_loadable_files(batch).select(*TABLE_KEY, *_ORDER, columns)
        )
        new_files = self._layouts.written_by(batch_id)
        if not self._changes.holds(batch_id):
            self._record_changes(new_files, batch_id)
        # Write the latest schemas last so a replay still compares against the pre-batch state.
        schemas = new_files.select(
            *TABLE_KEY, F.struct(*_ORDER, "columns").alias("layout")
        )
        self._newest.accumulate(batch_id, schemas, {"layout": F.max})

    def _record_changes(self, new_files: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark) as scratch:
            affected = self._affected_by(new_files, scratch)
            rechecked = with_previous_row(affected, TABLE_KEY, _ORDER, scratch).where(
                "is_affected"
            )
            changes = rechecked.where("columns != previous.columns").select(
                "file_id",
                *TABLE_KEY,
                F.col("previous.file_id").alias("previous_file_id"),
                F.array_except("columns", "previous.columns").alias("added"),
                F.array_except("previous.columns", "columns").alias("removed"),
            )
            self._changes.upsert(batch_id, changes, cleared=rechecked)

    def _affected_by(self, new_files: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return each table's files from its earliest new file onward, plus the preceding file."""
        sort_key = F.struct(*_ORDER)
        start_keys = new_files.groupBy(*TABLE_KEY).agg(F.min(sort_key).alias("start"))
        files = lookup_join(
            self._with_neighbours(new_files, start_keys, scratch), start_keys, TABLE_KEY
        )
        files = files.withColumn("is_affected", sort_key >= F.col("start")).drop(
            "start"
        )
        preceding = first_per_key(
            files.where("NOT is_affected"), TABLE_KEY, [sort_key.desc()]
        )
        return files.where("is_affected").unionByName(preceding)

    def _with_neighbours(
        self, new_files: DataFrame, start_keys: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the schemas of the new files and of stored files that may be adjacent to them."""
        if not self._newest.next_batch():
            return self._layouts.read()
        keys = list(TABLE_KEY)
        latest = self._newest.rows_of(start_keys.select(keys)).select(*keys, "layout.*")
        preceding = latest.join(start_keys, keys).where(
            F.struct(*_ORDER) < F.col("start")
        )
        preceding = scratch.store(preceding.drop("start"))
        in_order = lookup_join(new_files, preceding.select(keys), keys, "left_semi")
        history = self._layouts.rows_of(
            start_keys.join(preceding, keys, "left_anti").select(keys)
        )
        return scratch.store(union_all([preceding, in_order, history]))

    def result(self) -> DataFrame:
        """Return the files with schema changes and their ``added`` and ``removed`` columns."""
        return self._changes.read()
