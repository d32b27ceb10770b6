"""Deterministic train/test split, so that every run is evaluated on unseen data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ids that end in one of these digits are held out, giving a test set of about 20%.
_TEST_ID_SUFFIXES = ("0", "5")


def assign_split(id_col: str, label_col: str) -> Column:
    """Assign 'test' or 'train' by the id's last character, or 'unlabelled' if the label is null."""
    is_held_out = F.right(F.col(id_col), F.lit(1)).isin(*_TEST_ID_SUFFIXES)
    return (
        F.when(F.col(label_col).isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
