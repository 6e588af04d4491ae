"""Values that only look like numbers or times give null."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlake.functions.times import parse_iso_timestamp
from loanlake.functions.typing import parse_int32, parse_int64


def test_numbers_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("5000",), ("-7",), ("5000\n",), ("5000\r",), ("\n5",)], "t string")
    got = rows.select(parse_int32("t").alias("a"), parse_int64("t").alias("b")).collect()
    assert [tuple(r) for r in got] == [(5000, 5000), (-7, -7), (None, None), (None, None), (None, None)]


def test_iso_times_need_date_and_zone(spark):
    texts = ["2026-05-01T10:20:30Z", "2026-05-01T13:20:30+03:00", "10:20:30", "2026", "2026-05-01", "2026-05-01T10:20:30",
             "2026-13-01T10:20:30Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(F.date_format(parse_iso_timestamp("t"), "HH:mm")).collect()]
    assert got == ["10:20", "10:20", None, None, None, None, None]
