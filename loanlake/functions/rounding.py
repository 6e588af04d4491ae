"""Aggregate expressions with exact rounding.

Summaries report means rounded half away from zero. Rounding a floating-point mean can
land on the wrong side of a half (300.025 is stored as 300.02499...), so the means here
are computed from exact integer or decimal sums and rounded with integer arithmetic.
Each function returns an aggregate Column for ``groupBy(...).agg(...)``; the sums are
partial aggregates, so hot groups are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _half_away(total_sql: str, count_sql: str, digits: int) -> Column:
    """round(total / count, digits) half away from zero, exactly, for a decimal(38,0) total."""
    scale = 10 ** digits
    # The sign is applied to the integer quotient, so a mean that rounds to zero is 0.0,
    # never -0.0.
    return F.expr(
        f"CAST(CASE WHEN {total_sql} < 0 THEN -1 ELSE 1 END "
        f"* ((abs({total_sql}) * {2 * scale} + {count_sql}) div (2 * {count_sql})) AS DOUBLE) / {scale}"
    )


def rounded_mean_of_sums(total: str, count: str, digits: int) -> Column:
    """round(total / count) half away from zero, from an exact integer total and a count
    kept in columns (for summaries merged from partial sums); null when count is 0."""
    return F.when(F.col(count) > 0, _half_away(f"CAST(`{total}` AS DECIMAL(38,0))", f"`{count}`", digits))


def rounded_int_mean(column: str, digits: int = 2) -> Column:
    """Exact mean of an integer column rounded half away from zero; null when no value."""
    total = f"CAST(sum(`{column}`) AS DECIMAL(38,0))"
    return _half_away(total, f"count(`{column}`)", digits)


def rounded_ratio_mean(column: str, digits: int = 4) -> Column:
    """Mean of a double column, each value taken to 12 decimals, rounded half away from
    zero to ``digits``. Decimal sums do not depend on the order rows are added in."""
    total = f"CAST(sum(CAST(`{column}` AS DECIMAL(22,12))) * 1000000000000 AS DECIMAL(38,0))"
    count = f"(CAST(count(`{column}`) AS DECIMAL(38,0)) * 1000000000000)"
    return _half_away(total, count, digits)


def exact_double_mean(column: str) -> Column:
    """Unrounded mean of an integer column: its exact sum divided once by its count."""
    return F.expr(f"CAST(sum(`{column}`) AS DOUBLE) / count(`{column}`)")


def mean_of_rounded_means(column: str) -> Column:
    """Plain mean of already rounded 2-decimal values: exact decimal sum over count."""
    return F.expr(f"CAST(sum(CAST(`{column}` AS DECIMAL(12,2))) AS DOUBLE) / count(`{column}`)")
