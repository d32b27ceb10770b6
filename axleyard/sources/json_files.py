"""Parse JSON files that each hold one array of records, with the full file text in ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.evaluation import with_computed_column
from axleyard.functions.paths import extract_table_name
from axleyard.functions.records import extract_column_names
from axleyard.functions.strict_json import (
    parse_json_entries,
    get_json_type,
    get_element_type,
    with_array_elements,
)
from axleyard.scaling.sizing import spread

UNREADABLE_STATUSES = ("missing", "malformed", "not_array")


def is_object_element(element: Column) -> Column:
    """Return whether an element of a valid JSON array is an object."""
    return element.startswith("{")


def split_arrays(files: DataFrame) -> DataFrame:
    """Add the element ``texts``, the ``elements`` and ``objects`` counts, and ``column_names``.

    Column names come from the first object. All four are null unless ``body`` is a strictly valid
    JSON array.
    """
    objects = F.filter("texts", is_object_element)
    with_counts = with_array_elements(files, "texts", F.col("body")).select(
        "*",
        F.array_size("texts").cast("bigint").alias("elements"),
        F.array_size(objects).cast("bigint").alias("objects"),
    )
    df = with_computed_column(with_counts, "column_names", F.get(objects, 0))
    return with_computed_column(
        df, "column_names", extract_column_names(F.col("column_names"))
    )


def array_status() -> Column:
    """Classify a valid, already split array as 'empty', 'no_columns' or 'loadable'."""
    return (
        F.when(F.col("elements") == 0, "empty")
        .when(F.array_size("column_names") > 0, "loadable")
        .otherwise("no_columns")
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Split each file into elements, and add its ``table_name`` and validation ``status``."""
    unparsed_body = F.when(F.col("texts").isNull(), F.col("body"))
    status = (
        F.when(F.col("body").isNull(), "missing")
        .when(F.col("texts").isNotNull(), array_status())
        .when(get_json_type(unparsed_body).isin("missing", "malformed"), "malformed")
        .otherwise("not_array")
    )
    metadata_cols = {"table_name": extract_table_name("file_path"), "status": status}
    return split_arrays(spread(files)).withColumns(metadata_cols).drop("body")


def get_loadable_files(files: DataFrame) -> DataFrame:
    """Return the ``inspect_files`` rows for files whose first object has at least one key."""
    return inspect_files(files).where(F.array_size("column_names") > 0)


def explode_elements(df: DataFrame, *columns: str) -> DataFrame:
    """Explode ``texts`` into ``element_no`` and ``record_text``, keeping the given columns."""
    elements = df.select(
        *columns, F.posexplode("texts").alias("element_no", "record_text")
    )
    return elements.withColumn("element_no", F.col("element_no").cast("bigint"))


def describe_elements(files: DataFrame) -> DataFrame:
    """Return one row per top-level array element, with its type and, for objects, its keys."""
    split_files = with_array_elements(spread(files), "texts", F.col("body"))
    element = F.col("record_text")
    keys = F.array_distinct(F.map_keys(parse_json_entries(element)))
    return explode_elements(split_files, "file_id").select(
        "file_id",
        "element_no",
        get_element_type(element).alias("kind"),
        F.when(is_object_element(element), keys).alias("key_names"),
        element.alias("element"),
    )
