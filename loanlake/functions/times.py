"""Time parsing and calendar buckets. The session is expected to run in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted layout of intake and call times.
STRICT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
#: A date and time with 'Z' or an offset. Spark's own cast also takes times without a date as today's.
ISO_TIME = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, pattern: str = STRICT_TIME_PATTERN) -> Column:
    """Strict parse of ``pattern``; impossible dates, a 'T', fractions, one-digit fields,
    bare dates and trailing text give null instead of failing the job."""
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with 'Z' or an offset, as a UTC instant; null when unparsable."""
    return F.when(_col(c).rlike(ISO_TIME), F.try_to_timestamp(_col(c)))


def event_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def event_month(ts: Column | str) -> Column:
    """The month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0..23 of a timestamp."""
    return F.hour(_col(ts))
