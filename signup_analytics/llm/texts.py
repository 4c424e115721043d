"""Column expressions on document texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than space, tab, newline, vertical tab, form feed and
# carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_key(source: Column) -> Column:
    """A non-null text that is unique per source, the null source included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def uniform(*columns: Column) -> Column:
    """A number above 0 and below 1, drawn by hashing ``columns``; the same on every run."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
