"""Parsing and normalisation of string columns, and identifier quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark treats dots, spaces and keywords literally."""
    return "`" + name.replace("`", "``") + "`"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast the trimmed string if it fully matches the pattern, otherwise return null."""
    trimmed = F.trim(text)
    return F.when(fully_matches(trimmed, pattern), trimmed.try_cast(data_type))


def normalize_id(text: Column | str) -> Column:
    """Trim an id and strip its leading zeros. An all-zero id becomes '0'."""
    return F.regexp_replace(F.trim(text), r"(?s)\A0+(?=.)", "")


def normalize_label(text: Column | str) -> Column:
    """Trim and lower-case a label for comparison."""
    return F.lower(F.trim(text))
