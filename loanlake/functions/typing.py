"""Permissive typing of raw text fields.

Intake files arrive as text. A field that fails its type becomes null and the row is kept,
so one bad value never drops or rejects a whole record. Nothing is trimmed: ``" 5000"`` is
not a number and ``" approved"`` is not ``"approved"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign followed by ASCII digits only (no '+', spaces, fractions, exponents or line ends).
INTEGER_TEXT = r"\A-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text, the text unchanged otherwise (white space is kept)."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional '-' followed by ASCII digits."""
    return _col(c).rlike(INTEGER_TEXT)


def parse_int32(c: Column | str) -> Column:
    """Integer text that fits 32 bits as ``int``, else null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """Integer text that fits 64 bits as ``bigint``, else null."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_bool(c: Column | str) -> Column:
    """``true``/``false`` in any letter case as a boolean, anything else null."""
    low = F.lower(_col(c))
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))
