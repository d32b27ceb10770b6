"""Read zip archives of JSON array files.

Members are extracted in blocks of about 1 MB, which are shuffled before parsing. This lets a
member exceed executor memory and distributes a large archive across the whole cluster.
Blocks already mark element boundaries, so each record is parsed once, without also parsing the
enclosing array.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.functions.evaluation import with_computed_column
from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import decode_record
from axleyard.functions.strict_json import get_json_type
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import (
    fits_broadcast,
    shuffle_partitions,
    spread,
    task_count,
)
from axleyard.sources.blocks import extract_simple_elements, with_unparsed_texts
from axleyard.sources.json_files import array_status, is_object_element
from axleyard.sources.unzip import (
    BLOCK_BYTES,
    expand_archives,
    member_blocks,
    member_digests,
)

MEMBER_KEY = ("file_id", "member_no")

# An input this small may be a single Parquet row group, which one task would have to unzip.
_SMALL_INPUT_BYTES = 1 << 30
_MEMBER_FIELDS = "status string, member_no int, member_name string"
_ELEMENT_ORIGIN = ("dataset", "table_name", *MEMBER_KEY)
_MEMBER_DETAILS = ("file_name", "modified_at", "member_name", "status")
_BLOCK_COUNTS = ("first_element", "elements", "objects")


def _distribute_archives(archives: DataFrame) -> tuple[DataFrame, int]:
    """Return the archives distributed across tasks, and the partition count for their blocks."""
    if "path" not in archives.columns:
        return spread(archives, _SMALL_INPUT_BYTES), task_count(archives)
    # The size of a file listing doesn't reflect the size of the listed files.
    num_partitions = shuffle_partitions(archives.sparkSession)
    return archives.repartition(num_partitions), num_partitions


def list_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive with its ``status``, and one per member of each intact archive.

    The status is 'ok', 'missing' or 'damaged'. Member rows have a null status and populate
    ``member_no``, ``member_name``, ``size_bytes`` and ``sha256`` instead.
    """
    fields = f"{_MEMBER_FIELDS}, size_bytes bigint, sha256 string"
    return expand_archives(_distribute_archives(archives)[0], member_digests, fields)


def _records_section(dataset: Column, table_name: Column) -> Column:
    return F.md5(F.concat_ws("/", dataset, table_name))


def _blocks(archives: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` (null if it can't be JSON), with its records' ``section``."""
    read_blocks = partial(member_blocks, block_bytes=block_bytes)
    fields = f"{_MEMBER_FIELDS}, first_element bigint, block binary"
    archives, num_partitions = _distribute_archives(archives)
    repartitioned = expand_archives(archives, read_blocks, fields).repartition(
        num_partitions, *MEMBER_KEY, "first_element"
    )
    blocks = repartitioned.withColumn("table_name", extract_table_name("member_name"))
    return blocks.withColumn(
        "section", _records_section(F.col("dataset"), F.col("table_name"))
    )


def _parse_elements(blocks: DataFrame) -> DataFrame:
    """Parse the elements not handled by the fast path, numbered from ``place`` 1.

    Each block also gets a summary row at ``place`` 0 that holds its first object.
    """
    unparsed_texts = F.array_compact("texts")
    objects = F.filter(unparsed_texts, is_object_element)
    text = F.col("record_text")
    fast_path_count = F.array_size("texts") - F.array_size(unparsed_texts)
    with_counts = with_unparsed_texts(blocks).select(
        "*",
        F.array_size("texts").cast("bigint").alias("elements"),
        (F.array_size(objects) + fast_path_count).cast("bigint").alias("objects"),
    )
    texts = F.array_prepend(F.coalesce("texts", F.array()), F.get(objects, 0))
    elements = with_counts.select(
        "*", F.posexplode(texts).alias("place", "record_text")
    )
    elements = elements.where("place = 0 OR record_text IS NOT NULL")
    is_non_object = ~get_json_type(F.when(~is_object_element(text), text)).isin(
        "missing", "malformed"
    )
    parsed = F.struct(
        decode_record(text).alias("record"), is_non_object.alias("is_stray")
    )
    return with_computed_column(elements, "parsed", parsed).select("*", "parsed.*")


def _build_section_rows(blocks: DataFrame, as_text: bool = False) -> DataFrame:
    """Build staging rows for block summaries, non-object elements and parsed records.

    A malformed element produces a block row with null counts, which marks its member as invalid.
    """
    is_summary = F.col("place") == 0
    is_non_object = F.col("is_stray")
    is_block = is_summary | (F.col("record").isNull() & ~is_non_object)
    section = (
        F.when(is_block, "blocks")
        .when(is_non_object, "strays")
        .otherwise(F.col("section"))
    )
    return _parse_elements(blocks).select(
        *_ELEMENT_ORIGIN,
        *(F.when(is_block, F.col(name)).alias(name) for name in _MEMBER_DETAILS),
        *(F.when(is_summary, F.col(name)).alias(name) for name in _BLOCK_COUNTS),
        F.when(is_summary, F.array_distinct(F.reverse("record.names"))).alias(
            "column_names"
        ),
        (F.col("first_element") + F.col("place") - 1).alias("element_no"),
        F.when(~is_block if as_text else is_non_object, F.col("record_text")).alias(
            "record_text"
        ),
        *([] if as_text else [F.when(~is_summary, F.col("record")).alias("record")]),
        section.alias("section"),
    )


def _summarise_members(blocks: DataFrame) -> DataFrame:
    object_block_offset = F.when(F.col("objects") > 0, F.col("first_element"))
    is_single_block = F.count("*") == 1
    is_valid = F.every(F.col("elements").isNotNull()) & (
        is_single_block | (F.min("elements") > 0)
    )
    members = blocks.groupBy(*_ELEMENT_ORIGIN, *_MEMBER_DETAILS).agg(
        is_valid.alias("is_sound"),
        F.sum("elements").alias("elements"),
        F.sum("objects").alias("objects"),
        F.min_by("column_names", object_block_offset).alias("column_names"),
    )
    # If an archive turns out to be damaged, keep only the row that reports that status.
    archive_window = Window.partitionBy("file_id")
    with_archive_status = members.select(
        "*",
        F.max("status").over(archive_window).alias("verdict"),
        F.max("member_no").over(archive_window).alias("last_member_no"),
    )
    members = with_archive_status.where("status <=> verdict").drop("verdict")
    member_status = (
        F.when(F.col("member_name").endswith("/"), "folder")
        .when(F.col("is_sound"), array_status())
        .otherwise("malformed")
    )
    return members.withColumn("status", F.coalesce("status", member_status)).drop(
        "is_sound"
    )


def inspect_members(archives: DataFrame) -> DataFrame:
    """Return a row per member with ``table_name``, ``elements``, ``objects`` and ``column_names``.

    A member's ``status`` is 'folder', 'malformed' (not a strict UTF-8 JSON array), 'empty',
    'no_columns' or 'loadable'. A 'missing' or 'damaged' archive produces one row with no member.
    """
    sections = _build_section_rows(_blocks(archives, BLOCK_BYTES))
    return _summarise_members(sections.where(F.col("section") == "blocks"))


@dataclass(frozen=True)
class UnpackedArchives:
    """Archives extracted once into a staging table partitioned by ``section``.

    Elements are staged before their member is validated, so a load should first check
    ``members`` and then call ``without`` to exclude those it can't use.
    """

    staged: DataFrame
    excluded: DataFrame | None = None

    @classmethod
    def stage(
        cls,
        archives: DataFrame,
        scratch: ScratchSpace,
        block_bytes: int = BLOCK_BYTES,
        as_text: bool = False,
    ) -> UnpackedArchives:
        """Extract the archives into the scratch space.

        Each object is stored as a decoded ``record`` or, if ``as_text`` is set, as its raw
        ``record_text``.
        """
        # Both sides of the union reuse the same shuffle output, so nothing is unzipped twice.
        blocks = _blocks(archives, block_bytes)
        simple_df = extract_simple_elements(
            blocks, [*_ELEMENT_ORIGIN, "section"], as_text
        )
        df = _build_section_rows(blocks, as_text).unionByName(
            simple_df, allowMissingColumns=True
        )
        return cls(scratch.store(df, "section"))

    def members(self) -> DataFrame:
        """Return the same member summary as ``inspect_members``, using the staged data."""
        return _summarise_members(self.staged.where(F.col("section") == "blocks"))

    def without(self, members: DataFrame, scratch: ScratchSpace) -> UnpackedArchives:
        """Return a copy that excludes the elements of the given ``members``."""
        member_numbers = (
            "if(member_no IS NULL, sequence(0, last_member_no), array(member_no))"
        )
        staged_members = members.where("elements > 0 OR member_no IS NULL")
        keys = staged_members.selectExpr(
            "file_id", f"explode({member_numbers}) AS member_no"
        )
        return replace(
            self, excluded=keys if fits_broadcast(keys) else scratch.store(keys)
        )

    def strays(self) -> DataFrame:
        """Return the elements that aren't JSON objects."""
        return self._elements(F.col("section") == "strays", "record_text")

    def records(self) -> DataFrame:
        """Return the elements that are JSON objects."""
        return self._objects(~F.col("section").isin("blocks", "strays"))

    def records_of(self, dataset: str, table_name: str) -> DataFrame:
        """Return one table's object elements, pruning the partitions of other tables."""
        section = _records_section(F.lit(dataset), F.lit(table_name))
        return self._objects(F.col("section") == section)

    def _objects(self, condition: Column) -> DataFrame:
        is_decoded = "record" in self.staged.columns
        return self._elements(condition, "record" if is_decoded else "record_text")

    def _elements(self, condition: Column, content_col: str) -> DataFrame:
        df = self.staged.where(condition).selectExpr(
            *_ELEMENT_ORIGIN, "element_no", content_col
        )
        if self.excluded is None:
            return df
        return lookup_join(df, self.excluded, MEMBER_KEY, "left_anti")
