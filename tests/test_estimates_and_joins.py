"""Approximate reports within their error bounds; the cross-flow join against a direct count."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from loanlake.plans import reports
from tests import events_bruteforce as bf
from tests.compare import duckdb_views
from tests.conftest import table_root

ROOT = table_root("sf0.01")
ODD = table_root("odd")


def _within_rank(values, estimate, q):
    """True when ``estimate`` has a rank within 0.01 n of ceil(q n) in the sorted values."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.fixture(scope="module")
def con():
    return duckdb_views(ROOT)


@pytest.mark.parametrize("root", [ROOT, ODD])
def test_processing_time_quantiles(spark, root):
    con = duckdb_views(root)
    clean = con.execute(open_statement("applications_clean") + " ").fetchall()
    cols = [d[0] for d in con.description]
    ch, pt = cols.index("channel"), cols.index("processing_time_sec")
    groups = defaultdict(list)
    for r in clean:
        if r[pt] is not None:
            groups[r[ch]].append(r[pt])
    got = {r.channel: r for r in reports.approx_processing_time_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for channel, values in groups.items():
        row = got[channel]
        assert row.rows_count == len(values)
        for q, est in ((0.5, row.p50_sec), (0.9, row.p90_sec), (0.99, row.p99_sec)):
            assert _within_rank(values, est, q), (channel, q, est)


@pytest.mark.parametrize("root", [ROOT, ODD])
def test_call_duration_quantiles(spark, root):
    rows = duckdb_views(root).execute(open_statement("calls_keyed_load")).fetchall()
    groups = defaultdict(list)
    for r in rows:
        if r[5] == "answered" and r[7] is not None:
            groups[r[4]].append(r[7])
    got = {r.campaign_type: r for r in reports.approx_call_duration_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for campaign, values in groups.items():
        assert got[campaign].calls_count == len(values)
        assert _within_rank(values, got[campaign].p50_sec, 0.5)
        assert _within_rank(values, got[campaign].p95_sec, 0.95)


@pytest.mark.parametrize("root", [ROOT, ODD])
def test_distinct_customers_daily(spark, root):
    con = duckdb_views(root)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT event_date, region_code, count(DISTINCT customer_id) FROM (" + open_statement("applications_clean")
        + ") c GROUP BY ALL").fetchall())
    got = {(r.event_date, r.region_code): r.customers_estimate
           for r in reports.approx_distinct_customers_daily(spark, root).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.02 * v for k, v in exact.items())
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_customers_across_flows(spark, con):
    apps = defaultdict(lambda: [0, 0, None])
    for cust, approved, ts in con.execute(
            "SELECT customer_id, is_approved, event_ts FROM (" + open_statement("applications_clean") + ") c").fetchall():
        if cust is None:
            continue
        a = apps[cust]
        a[0] += 1
        a[1] += approved
        a[2] = ts if a[2] is None or ts > a[2] else a[2]
    evs = defaultdict(lambda: [0, None])
    for r in spark.read.parquet(f"{ROOT}/loan_event_messages.parquet").collect():
        f, _ = bf.parse(r.msg_value)
        if f["customer_id"] is None:
            continue
        e = evs[f["customer_id"]]
        e[0] += 1
        ts = f["submitted_ts"]
        e[1] = ts if e[1] is None or (ts is not None and ts > e[1]) else e[1]
    want = {c: (a[0], a[1], evs[c][0], a[2], evs[c][1]) for c, a in apps.items() if c in evs}
    got = {r.customer_id: (r.applications_count, r.approved_applications, r.events_count, r.last_event_ts,
                           r.last_submitted_ts) for r in reports.customers_across_flows(spark, ROOT).collect()}
    assert got == want


def open_statement(name):
    from loanlake.plans.duckdb_sql import statement
    return statement(name)
