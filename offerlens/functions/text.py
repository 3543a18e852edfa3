"""Column expressions on text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def trimmed(text: Column | str) -> Column:
    """``text`` without Unicode white space at either end; ``trim`` only removes U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """``text``, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def parse_unsigned_int(text: Column) -> Column:
    """The value of one to nine ASCII digits, and null for any other text."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def format_timestamp(moment: Column) -> Column:
    """A time like ``2025-01-31 18:05:09``, with six decimals unless they are all zero."""
    text = moment.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
