"""Column expressions shared by the jobs. All are built-in Spark expressions (no UDFs)."""

from loanlake.functions.typing import blank_to_null, parse_bool, parse_int32, parse_int64
from loanlake.functions.times import (
    event_date, event_month, hour_of_day, parse_iso_timestamp, parse_timestamp, STRICT_TIME_PATTERN,
)
from loanlake.functions.decisions import approval_ratio, decision_flags, risk_band
from loanlake.functions.rounding import (
    exact_double_mean, mean_of_rounded_means, rounded_int_mean, rounded_ratio_mean,
)
from loanlake.functions.text import row_digest, strip_unicode_space

__all__ = [
    "blank_to_null", "parse_bool", "parse_int32", "parse_int64",
    "event_date", "event_month", "hour_of_day", "parse_iso_timestamp", "parse_timestamp",
    "STRICT_TIME_PATTERN", "approval_ratio", "decision_flags", "risk_band",
    "exact_double_mean", "mean_of_rounded_means", "rounded_int_mean", "rounded_ratio_mean",
    "row_digest", "strip_unicode_space",
]
