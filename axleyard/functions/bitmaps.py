"""Bitmaps of record numbers, stored as 64-bit words.

Setting a bit is idempotent, so ``bit_or`` deduplicates resent records. It also reduces the row
count by up to 64x before a shuffle or write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
FULL_WORD = -1


def word_no(number_col: str) -> Column:
    """Return the index of the word that contains the number's bit."""
    return F.shiftright(number_col, 6).alias("word_no")


def bit_mask(number_col: str) -> Column:
    """Return the mask for the number's bit within its word."""
    return F.expr(f"shiftleft(1L, int({number_col} & 63))")


def count_bits_below(word_col: str, number_col: str) -> Column:
    """Count the set bits below the number's bit within its word."""
    return F.expr(f"bit_count({word_col} & ~shiftleft(-1L, int({number_col} & 63)))")


def lowest_clear_bit(word_col: str) -> Column:
    """Return the index of the lowest unset bit, or ``WORD_BITS`` if all bits are set."""
    return F.length(F.regexp_extract(F.bin(word_col), "1*+$", 0))
