"""Saved-selection rules on small summaries built here (selections are made up)."""

from __future__ import annotations

import datetime as dt

from loanlake.operators import dashboard

DAILY = "event_date date, region_code string, product_type string, risk_level string, decision_status string, applications_count bigint"
FILTERS = ("filter_id bigint, regions array<string>, products array<string>, risks array<string>, "
           "decisions array<string>, date_from date, date_to date")


def test_selection_rules(spark):
    d1, d2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    daily = spark.createDataFrame([
        (d1, "DE-BY", "cash_loan", "low", "approved", 3),
        (d2, "DE-BY", "bnpl", "high", "rejected", 2),
        (d2, None, "bnpl", "high", "rejected", 1),
        (None, "de-by", "bnpl", "high", "approved", 4),
    ], DAILY)
    filters = spark.createDataFrame([
        (1, None, None, None, None, None, None),           # no selector: everything
        (2, [], ["bnpl", "bnpl"], [], None, None, None),   # empty lists are no selector
        (3, ["DE-BY"], None, None, None, d2, None),        # exact region, open end
        (4, None, None, None, None, d2, d1),               # reversed range: nothing
        (5, ["de-BY", "DE-XX"], None, None, None, None, None),  # wrong case: nothing
        (6, [None], None, None, None, None, None),         # only a null value: nothing
        (7, ["de-by"], None, None, ["approved"], None, None),
    ], FILTERS)
    kept = {}
    for r in dashboard.selection_rows(daily, filters).collect():
        kept.setdefault(r.filter_id, []).append((r.region_code, r.product_type))
    assert len(kept[1]) == 4
    assert sorted(kept[2], key=str) == sorted([("DE-BY", "bnpl"), (None, "bnpl"), ("de-by", "bnpl")], key=str)
    assert kept[3] == [("DE-BY", "bnpl")]
    assert 4 not in kept and 5 not in kept and 6 not in kept
    assert kept[7] == [("de-by", "bnpl")]
    dec = {(r.filter_id, r.decision_status): r.applications_count
           for r in dashboard.selection_decisions(daily, filters).collect()}
    assert dec[(1, "approved")] == 7 and dec[(1, "rejected")] == 3 and (4, "approved") not in dec


def test_event_summary_selection_ignores_products_and_dates(spark):
    summary = spark.createDataFrame([("DE-BY", "low", "approved", 5), ("DE-HE", None, "approved", 2)],
                                    "region_code string, risk_level string, decision_status string, count bigint")
    filters = spark.createDataFrame([(1, None, ["x"], ["low"], None, dt.date(2030, 1, 1), None),
                                     (2, ["DE-HE"], None, None, ["approved"], None, None)], FILTERS)
    got = sorted((r.filter_id, r.region_code, r["count"]) for r in
                 dashboard.selection_event_summary(summary, filters).collect())
    assert got == [(1, "DE-BY", 5), (2, "DE-HE", 2)]
