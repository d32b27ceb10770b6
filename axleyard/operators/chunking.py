"""Split staged files into small gzip chunks that can be loaded in parallel."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from axleyard.functions.bitmaps import WORD_BITS, bit_mask, count_bits_below, word_no
from axleyard.functions.strict_json import is_json_object_native
from axleyard.operators.staged_load import (
    RECORD_KEY,
    StagedLoad,
    describe_rejects,
    load_staged_files,
    with_validity,
)
from axleyard.scaling.folders import qualify_path
from axleyard.scaling.joins import flag_matches, lookup_join
from axleyard.scaling.ordering import with_prefix_sum
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import (
    hint_hash_join_if_small,
    shuffle_partitions,
    spread,
    task_count,
)
from axleyard.sinks.audit import quarantine, save_report
from axleyard.sinks.gzip_files import with_line_count, with_text, write_gzip_files
from axleyard.sinks.warehouse import Warehouse

_CHUNK_KEY = ("file_name", "chunk_no")


def _validate_records(
    warehouse: Warehouse, records: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Materialize records with an ``is_object`` flag; quarantine non-objects in REJECTED_RECORDS."""
    raw_records = spread(records.select(*RECORD_KEY, "record_text"))
    prechecked = scratch.store(
        raw_records.withColumn(
            "is_object", is_json_object_native(raw_records.record_text)
        )
    )
    # Only records that fail the native check use the Python fallback, which very large ones need.
    rechecked = scratch.store(with_validity(prechecked.where("NOT is_object")))
    quarantine(
        warehouse,
        "REJECTED_RECORDS",
        describe_rejects(rechecked.where("NOT is_object")),
    )
    return prechecked.where("is_object").unionByName(rechecked)


def _build_record_bitmaps(objects: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Encode record numbers as bitmap words, each with the count of earlier records in its file."""
    word_bits = F.bit_or(bit_mask("record_no")).alias("kept")
    bitmaps = scratch.store(
        objects.groupBy("file_name", word_no("record_no")).agg(word_bits)
    )
    return scratch.store(
        with_prefix_sum(bitmaps, ["file_name"], "word_no", F.bit_count("kept"))
    )


def _explode_record_numbers(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap word into one row per set bit, with its ``record_no``."""
    explode_sql = f"explode(sequence(word_no * {WORD_BITS}, word_no * {WORD_BITS} + {WORD_BITS - 1}))"
    exploded = bitmaps.withColumn("record_no", F.expr(explode_sql))
    return exploded.where(F.col("kept").bitwiseAND(bit_mask("record_no")) != 0)


def _group_by_chunk(records: DataFrame, records_per_chunk: int) -> GroupedData:
    """Group records by chunk. Each record must already be joined to its bitmap word.

    A record's rank is the number of valid records before it in its file. Computing it from the
    bitmap avoids sorting the file and gives duplicates the same rank.
    """
    ranked = records.withColumn(
        "rank", F.col("total_before") + count_bits_below("kept", "record_no")
    )
    return ranked.withColumn(
        "chunk_no", F.expr(f"rank DIV {records_per_chunk}")
    ).groupBy(*_CHUNK_KEY)


def _build_chunk_path(spark: SparkSession, bucket: Column, folder: str) -> Column:
    """Build a chunk's path, hashing the source file name because it may contain any characters."""
    parts = (
        F.lit(qualify_path(spark, folder)),
        bucket,
        F.sha2("file_name", 256),
        "chunk_no",
    )
    return F.format_string("%s/shelf=%d/%s-%d.txt.gz", *parts).alias("path")


def _write_files(chunks: GroupedData, bucket: Column, folder: str) -> None:
    """Write one gzip file per chunk."""
    # In valid JSON, a raw line break can only be whitespace between tokens.
    line = F.expr("replace(replace(record_text, chr(13), ' '), chr(10), ' ') AS line")
    lines = F.sort_array(F.collect_set(F.struct("record_no", line)))["line"]
    contents = chunks.agg(F.concat_ws("\n", lines, F.lit("")).alias("text"))
    write_gzip_files(
        contents.select(
            _build_chunk_path(contents.sparkSession, bucket, folder), "text"
        )
    )


def _list_chunk_files(
    chunks: GroupedData, bucket: Column, folder: str, num_partitions: int
) -> DataFrame:
    """Return each chunk's record number range, ``path`` and actual record count (``records``).

    The query fails if a file's record count differs from the expected count.
    """
    ranges = chunks.agg(
        F.min("record_no").alias("first_record_no"),
        F.max("record_no").alias("last_record_no"),
        (F.max("rank") - F.min("rank") + 1).alias("given"),
    )
    expected = ranges.select(
        "*", _build_chunk_path(ranges.sparkSession, bucket, folder)
    )
    actual = with_line_count(expected.repartition(num_partitions))
    error_message = F.format_string(
        "chunk %d of %s was not written whole", "chunk_no", "file_name"
    )
    verified_count = F.when(F.col("lines") == F.col("given"), F.col("lines"))
    manifest = actual.withColumn(
        "records", verified_count.otherwise(F.raise_error(error_message))
    )
    return manifest.drop("lines", "given")


def _write_chunk_files(
    warehouse: Warehouse, objects: DataFrame, size: int, scratch: ScratchSpace
) -> DataFrame:
    if size < 1:
        raise ValueError("a chunk must hold at least one record")
    folder = warehouse.folder(f"chunks/{uuid4().hex}")
    bucket = F.pmod(F.hash(*_CHUNK_KEY), shuffle_partitions(warehouse.spark))
    bitmaps = _build_record_bitmaps(objects, scratch)
    with_word_no = objects.select("*", word_no("record_no"))
    joined = lookup_join(
        with_word_no, hint_hash_join_if_small(bitmaps), ["file_name", "word_no"]
    )
    _write_files(_group_by_chunk(joined, size), bucket, folder)
    manifest = _list_chunk_files(
        _group_by_chunk(_explode_record_numbers(bitmaps), size),
        bucket,
        folder,
        task_count(objects),
    )
    return save_report(
        warehouse, "CHUNKS", manifest.withColumn("folder", F.lit(folder))
    )


def write_chunks(
    warehouse: Warehouse, records: DataFrame, records_per_chunk: int = 500
) -> DataFrame:
    """Write each file's JSON objects, in order, as gzip files with one record per line.

    Returns the CHUNKS audit table, a manifest verified by reading the chunk files back. Each
    attempt writes to a new ``folder`` and replaces CHUNKS last, so readers never see a duplicate
    or partial chunk. Non-object records are quarantined in REJECTED_RECORDS.

    Chunks are hash-bucketed into ``shelf=N`` subfolders, one per shuffle partition. Paths are
    derived from chunk keys, so no directory listing is needed. Tasks must be able to access the
    warehouse through Arrow.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        objects = _validate_records(warehouse, records, scratch).where("is_object")
        return _write_chunk_files(warehouse, objects, records_per_chunk, scratch)


def read_chunks(manifest: DataFrame) -> DataFrame:
    """Read the files listed in CHUNKS as records in the schema ``load_staged_files`` expects.

    Original record numbers aren't stored per line, so ``record_no`` preserves the order within a
    file but not the gaps within a chunk.
    """
    num_partitions = max(
        1, min(manifest.count(), shuffle_partitions(manifest.sparkSession))
    )
    files = with_text(
        manifest.select("file_name", "first_record_no", "path").repartition(
            num_partitions
        )
    )
    record_texts = F.split(F.btrim("text", F.lit("\n")), "\n")
    lines = files.select(
        "*", F.posexplode(record_texts).alias("line_no", "record_text")
    )
    return lines.selectExpr(
        "file_name", "first_record_no + line_no AS record_no", "record_text"
    )


def load_through_chunks(
    warehouse: Warehouse, records: DataFrame, folder: str, records_per_chunk: int
) -> StagedLoad:
    """Like ``load_staged_files``, but files larger than a chunk are loaded from gzip chunks.

    The chunks remain in the warehouse as a compressed copy of those files. Regardless of file
    size, invalid records appear in both ``skipped`` and REJECTED_RECORDS with their original
    record numbers.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        validated = _validate_records(warehouse, records, scratch)
        record_counts = validated.groupBy("file_name").count()
        large_files = scratch.store(
            record_counts.where(F.col("count") > records_per_chunk).drop("count")
        )
        flagged = flag_matches(validated, large_files, "is_large")
        is_chunked = F.col("is_large") & F.col("is_object")
        manifest = _write_chunk_files(
            warehouse, flagged.where(is_chunked), records_per_chunk, scratch
        )
        chunked = scratch.store(read_chunks(manifest))
        unchunked = flagged.where(~is_chunked).select(chunked.columns)
        return load_staged_files(unchunked.union(chunked), folder)
