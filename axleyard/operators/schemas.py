"""Infer table schemas from JSON records and report the keys dropped during a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.functions.bitmaps import bit_mask, word_no
from axleyard.functions.evaluation import with_computed_column
from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import decode_objects, field_value
from axleyard.functions.strict_json import parse_json_entries
from axleyard.scaling.sizing import spread
from axleyard.sources.json_files import explode_elements, get_loadable_files


def infer_first_record_columns(files: DataFrame) -> DataFrame:
    """Infer an all-string schema for each loadable file from the keys of its first object."""
    columns = F.posexplode("column_names").alias("column_no", "column_name")
    file_columns = get_loadable_files(files).select("file_id", "table_name", columns)
    return file_columns.select(
        "file_id",
        "column_no",
        "table_name",
        "column_name",
        F.lit("STRING").alias("column_type"),
    )


def find_dropped_keys(files: DataFrame) -> DataFrame:
    """Find keys missing from each file's first object and count the values dropped on load."""
    elements = explode_elements(
        get_loadable_files(files), "file_id", "table_name", "column_names"
    )
    extra_key = F.explode(F.array_except("record.names", "column_names"))
    return (
        decode_objects(elements)
        .withColumn("key_name", extra_key)
        .groupBy("file_id", "key_name", "table_name")
        .agg(
            F.count("*").alias("records"),
            F.count(field_value(F.col("key_name"))).alias("lost_values"),
            F.min("element_no").alias("first_element_no"),
        )
    )


def _count_by_shape(records: DataFrame) -> DataFrame:
    """Count each file's objects by shape: their raw ``keys`` and non-null flags (``filled``)."""
    parsed = with_computed_column(
        spread(records), "entries", parse_json_entries(F.col("record_text"))
    )
    shape = [
        F.map_keys("entries").alias("keys"),
        F.transform(F.map_values("entries"), lambda value: value.isNotNull()).alias(
            "filled"
        ),
    ]
    return (
        parsed.where(F.col("entries").isNotNull())
        .groupBy("file_name", *shape, word_no("record_no"))
        .agg(F.bit_count(F.bit_or(bit_mask("record_no"))).alias("records"))
        .groupBy("file_name", "keys", "filled")
        .agg(F.sum("records").alias("records"))
    )


def _columns_of_shape() -> Column:
    """Return each upper-cased key's case variants and whether its last value is non-null."""
    entries = F.arrays_zip("keys", "filled")

    def describe_column(name: Column) -> Column:
        matches = F.filter(entries, lambda entry: F.upper(entry["keys"]) == name)
        return F.struct(
            name.alias("column_name"),
            matches["keys"].alias("spellings"),
            F.try_element_at(matches, F.lit(-1))["filled"].alias("is_filled"),
        )

    names = F.array_distinct(F.transform("keys", lambda key: F.upper(key)))
    # Add a null sentinel name to every shape; its count gives the table's total record count.
    return F.transform(
        F.array_append(names, F.lit(None).cast("string")), describe_column
    )


def infer_union_schema(records: DataFrame) -> DataFrame:
    """List all top-level keys in each table's staged records, with frequency and case variants.

    Records are pre-aggregated by shape before their keys are exploded, so only a few rows per file
    are shuffled rather than one per key per record.
    """
    table_name = extract_table_name("file_name").alias("table_name")
    keys = _count_by_shape(records).select(
        table_name, "file_name", "records", F.inline(_columns_of_shape())
    )
    columns = keys.groupBy("table_name", "column_name").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("is_filled"), F.col("records")).otherwise(0)).alias(
            "filled"
        ),
        F.count_distinct("file_name").alias("files"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias(
            "spellings"
        ),
    )
    total = F.max("records").over(Window.partitionBy("table_name"))
    return columns.withColumn("table_records", total).where(
        F.col("column_name").isNotNull()
    )
