"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, carriage returns, no-break and ideographic spaces included)
# and the separators U+001C..U+001F, as stripped from both ends of a published line.
_EDGE_SPACE = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$"


def strip_unicode_space(c: Column | str) -> Column:
    """Remove white space from both ends of the text; the inside is untouched."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def row_digest(*columns: str) -> Column:
    """16 bytes that tell rows of any values apart, as the start of their SHA-256.

    Every value follows its length in bytes and a null has the length -1, so that values
    which only stand in other columns, or are split otherwise, give another digest.
    """
    texts = [F.col(c).cast("string") for c in columns]
    row = F.concat_ws(" ", *[part for t in texts for part in (F.coalesce(F.octet_length(t), F.lit(-1)), t)])
    return F.substring(F.unhex(F.sha2(row, 256)), 1, 16)
