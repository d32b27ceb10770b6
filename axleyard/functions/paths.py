"""Names derived from file paths and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Return the text after the path's last slash, which is empty for a folder."""
    return F.substring_index(path, "/", -1)


def extract_table_name(path: Column | str) -> Column:
    """Return a file's target table name: its base name up to the first dot, upper-cased."""
    return F.upper(F.substring_index(base_name(path), ".", 1))


def strip_extension(path: Column | str) -> Column:
    """Remove the last file extension from the path."""
    return F.regexp_replace(path, r"\.[^./]*\z", "")


def format_date_stamp(date_col: Column | str) -> Column:
    """Format a date as ``yyyyMMdd`` for snapshot names and version labels."""
    return F.date_format(date_col, "yyyyMMdd")
