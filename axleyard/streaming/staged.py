"""Streaming jobs that load and monitor staged records while their files are still uploading.

Both monitoring jobs track received records in bitmaps, with one 64-bit word per row. Each batch
recomputes only the affected result rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.functions.bitmaps import (
    FULL_WORD,
    WORD_BITS,
    bit_mask,
    lowest_clear_bit,
    word_no,
)
from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import extract_record_columns, with_record
from axleyard.operators.staged_load import (
    RECORD_KEY,
    records_of,
    reject_reason,
    with_validity,
)
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import spread
from axleyard.sinks.batches import BatchLog, KeyedTable
from axleyard.streaming.job import StreamJob, deduplicate_stream

# State columns for each bitmap word of a file, and the aggregates that merge them across batches.
_RECEIPT_AGGREGATIONS = {
    "seen": F.bit_or,
    "received": F.sum,
    "highest_no": F.max,
    "first_staged_at": F.min,
    "last_staged_at": F.max,
}


class DistinctLoad(StreamJob):
    """Loads one table's records by column name and deduplicates the resulting rows.

    The table's records that aren't JSON objects are written to ``rejects``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table_name: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.rejects = BatchLog(spark, f"{folder}/rejects")
        self._rows = BatchLog(spark, f"{folder}/rows")
        self._table_name = table_name
        self._columns = columns

    def prepare(self, source: DataFrame) -> DataFrame:
        """Parse a stream of staged records into deduplicated ``row`` and ``reject`` structs."""
        is_object = F.col("record").isNotNull()
        parsed = with_record(records_of(source, self._table_name)).select(
            F.when(is_object, F.struct(*extract_record_columns(self._columns))).alias(
                "row"
            ),
            F.when(~is_object, F.struct(*RECORD_KEY, "record_text")).alias("reject"),
        )
        return deduplicate_stream(parsed)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append the batch's rows and rejects."""
        with ScratchSpace(self.spark) as scratch:
            new_records = scratch.store(batch)
            rejects = new_records.where("reject IS NOT NULL").select("reject.*")
            self.rejects.append(batch_id, rejects.select("*", reject_reason()))
            self._rows.append(
                batch_id, new_records.where("reject IS NULL").select("row.*")
            )

    def result(self) -> DataFrame:
        """Return the table's distinct rows."""
        return self._rows.read()


class RejectRates(StreamJob):
    """Tracks the fraction of records that aren't JSON objects, per table and staging date."""

    _GROUP = ("table_name", "staged_day")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        word_key = [*self._GROUP, "file_name", "word_no"]
        self._words = KeyedTable(spark, f"{folder}/words", word_key, self._GROUP)
        self._rates = KeyedTable(spark, f"{folder}/rates", self._GROUP)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into the bitmaps and recompute the rates for the affected days."""
        bitmaps = with_validity(spread(batch)).select(
            extract_table_name("file_name").alias("table_name"),
            F.col("staged_at").cast("date").alias("staged_day"),
            "file_name",
            word_no("record_no"),
            bit_mask("record_no").alias("seen"),
            F.when(F.col("is_object"), 0)
            .otherwise(bit_mask("record_no"))
            .alias("rejected"),
        )
        self._words.accumulate(
            batch_id, bitmaps, {"seen": F.bit_or, "rejected": F.bit_or}
        )
        record_count = F.sum(F.bit_count("seen"))
        reject_count = F.sum(F.bit_count("rejected"))
        rates = (
            self._words.groups_changed_by(batch_id, self._GROUP)
            .groupBy(*self._GROUP)
            .agg(
                record_count.alias("records"),
                reject_count.alias("rejected"),
                (reject_count / record_count).alias("reject_share"),
                F.count_distinct("file_name").alias("files"),
            )
        )
        self._rates.upsert(batch_id, rates)

    def result(self) -> DataFrame:
        """Return record, reject and file counts per table and day; resent records count once."""
        return self._rates.read()


def _compute_file_statuses(bitmaps: DataFrame) -> DataFrame:
    # The first gap is in word 0 or right after a full word, even if that word has no stored row.
    word_index = F.col("word_no")
    is_full = F.col("seen") == FULL_WORD
    candidate_word = F.when(is_full, word_index + 1).otherwise(0).alias("word_no")
    empty_words = bitmaps.select("file_name", candidate_word, F.lit(0).alias("seen"))
    padded = (
        bitmaps.unionByName(empty_words, allowMissingColumns=True)
        .groupBy("file_name", "word_no")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _RECEIPT_AGGREGATIONS.items()
            )
        )
    )
    offset = word_index * WORD_BITS
    seen_count = F.bit_count("seen")
    max_record_no = F.max("highest_no")
    first_gap = F.min(
        F.when((word_index >= 0) & ~is_full, offset + lowest_clear_bit("seen"))
    )
    non_negative_count = F.sum(F.when(word_index >= 0, seen_count).otherwise(0))
    return padded.groupBy("file_name").agg(
        F.sum(seen_count).alias("records"),
        (F.sum("received") - F.sum(seen_count)).alias("resent"),
        max_record_no.alias("highest_no"),
        F.greatest(max_record_no - non_negative_count + 1, F.lit(0)).alias("missing"),
        F.when(first_gap < max_record_no, first_gap).alias("first_missing_no"),
        F.min("first_staged_at").alias("first_staged_at"),
        F.max("last_staged_at").alias("last_staged_at"),
    )


class FileCompleteness(StreamJob):
    """Tracks each staged file's received record count and first missing record number."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._words = KeyedTable(
            spark, f"{folder}/words", ["file_name", "word_no"], ["file_name"]
        )
        self._statuses = KeyedTable(spark, f"{folder}/statuses", ["file_name"])

    def prepare(self, source: DataFrame) -> DataFrame:
        """Select only the record key and staging time to avoid reading the record text."""
        return source.select(*RECORD_KEY, "staged_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into the bitmaps and recompute the status of the affected files."""
        updates = batch.select(
            "file_name",
            word_no("record_no"),
            bit_mask("record_no").alias("seen"),
            F.lit(1).alias("received"),
            F.col("record_no").alias("highest_no"),
            F.col("staged_at").alias("first_staged_at"),
            F.col("staged_at").alias("last_staged_at"),
        )
        self._words.accumulate(batch_id, updates, _RECEIPT_AGGREGATIONS)
        affected_bitmaps = self._words.groups_changed_by(batch_id, ["file_name"])
        self._statuses.upsert(batch_id, _compute_file_statuses(affected_bitmaps))

    def result(self) -> DataFrame:
        """Return one row per file; files with ``missing`` above 0 need to be resent."""
        return self._statuses.read()
