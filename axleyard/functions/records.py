"""Map JSON records to table rows by column name.

A decoded *record* is a struct of upper-cased ``names`` and their ``values``. Both arrays are in
reverse document order, so looking up a duplicate key returns its last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.evaluation import let, with_computed_column
from axleyard.functions.strict_json import parse_json_entries


def _uppercase_keys(entries: Column) -> Column:
    return F.transform(F.map_keys(entries), lambda key: F.upper(key))


def decode_record(text: Column) -> Column:
    """Decode a JSON object into a record struct. Return null for any other input."""

    def to_record(entries: Column) -> Column:
        names = F.reverse(_uppercase_keys(entries))
        values = F.reverse(F.map_values(entries))
        return F.when(
            entries.isNotNull(), F.struct(names.alias("names"), values.alias("values"))
        )

    return let(parse_json_entries(text), to_record)


def with_record(df: DataFrame) -> DataFrame:
    """Decode ``record_text`` into the column ``record``."""
    return with_computed_column(df, "record", decode_record(F.col("record_text")))


def decode_objects(df: DataFrame) -> DataFrame:
    """Like ``with_record``, but keep only the rows that contain a JSON object."""
    return with_record(df).where(F.col("record").isNotNull())


def extract_column_names(text: Column) -> Column:
    """Return the distinct upper-cased keys in document order, or null if not a JSON object."""
    return F.array_distinct(_uppercase_keys(parse_json_entries(text)))


def field_value(upper_name: Column) -> Column:
    """Look up a field in ``record`` by its upper-case name. Return null if it is missing."""
    return F.get(
        "record.values", F.array_position("record.names", upper_name).cast("int") - 1
    )


def extract_record_columns(column_names: Sequence[str]) -> list[Column]:
    """Extract only the named fields of ``record``, ignoring case. Missing fields are null."""
    return [field_value(F.upper(F.lit(name))).alias(name) for name in column_names]


def extract_record_cells() -> Column:
    """Like ``extract_record_columns``, as an array, using the row's upper-case ``column_names``."""
    return F.transform("column_names", field_value)
