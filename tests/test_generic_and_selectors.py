"""Named views, counts, ordered limits and single selections."""

from __future__ import annotations

import datetime as dt
import re

from loanlake.operators import dashboard
from loanlake.operators.generic import count_rows, greatest_rows, limit_rows, sql_over_views


def test_views_counts_and_limits(spark):
    df = spark.createDataFrame([(3, "b"), (1, None), (2, "a")], "k int, v string")
    assert sql_over_views(spark, {"t_small": df}, "SELECT sum(k) AS s FROM t_small").collect()[0].s == 6
    assert count_rows(df, "rows_count").collect()[0].rows_count == 3
    assert [r.v for r in limit_rows(df, 2, ["v"]).collect()] == [None, "a"]
    assert limit_rows(df, 2).count() == 2


def test_greatest_row_of_each_key(spark):
    rows = [("a", 1, "x", 5), ("a", 2, None, 9), ("a", 2, "f", 1), ("a", 2, "f", 3), ("a", 2, "f", None),
            ("b", None, None, 7), ("b", None, None, 7), (None, 1, "x", 1), (None, None, "z", 2)]
    found = greatest_rows(spark.createDataFrame(rows, "k string, day int, name string, v int"), ["k"], ["day", "name"])
    assert found.columns == ["k", "day", "name", "v"]
    assert {tuple(r) for r in found.collect()} == {("a", 2, "f", 3), ("b", None, None, 7), (None, 1, "x", 1)}
    # The rows are dealt by key with each of their columns once, also with those that order them.
    compared = re.search(r"max\(struct\((.*?)\)\)", found._jdf.queryExecution().optimizedPlan().toString())[1]
    assert re.findall(r"(\w+)#", compared) == ["day", "name", "v"]


def test_single_selection_skips_missing_columns(spark):
    monthly = spark.createDataFrame([("2026-05", "DE-BY", "bnpl", 3), ("2026-05", "DE-HE", "bnpl", 1)],
                                    "event_month string, region_code string, product_type string, applications_count bigint")
    kept = dashboard.apply_selectors(monthly, regions=["DE-BY"], risks=["low"], decisions=["approved"],
                                     date_from=dt.date(2030, 1, 1))
    assert [r.region_code for r in kept.collect()] == ["DE-BY"]
    daily = spark.createDataFrame([(dt.date(2026, 5, 1), "DE-BY"), (dt.date(2026, 5, 3), None)],
                                  "event_date date, region_code string")
    assert dashboard.apply_selectors(daily, date_to=dt.date(2026, 5, 2)).count() == 1
    assert dashboard.apply_selectors(daily, regions=[]).count() == 2
