"""Loan-event reports against the plain-Python statement of the parsing rules."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from loanlake.plans import merges, reports
from tests import events_bruteforce as bf
from tests.compare import diff, norm_rows, spark_rows
from tests.conftest import table_root

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def topic(request, spark):
    root = table_root(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    rows = spark.read.parquet(f"{root}/loan_event_messages.parquet").collect()
    return root, rows


def _parsed_expected(rows):
    out = []
    for r in rows:
        f, _ = bf.parse(r.msg_value)
        out.append((r.msg_partition, r.msg_offset, *[f[c] for c in bf.FIELDS]))
    return out


def test_parsed(spark, topic):
    root, rows = topic
    got = spark_rows(reports.loan_events_parsed(spark, root))
    want = norm_rows(_parsed_expected(rows))
    assert Counter(got) == Counter(want), diff(got, want)


def test_flat_and_summary(spark, topic):
    root, rows = topic
    flat = [fr for r in rows for fr in bf.flat_rows((r.msg_partition, r.msg_offset), r.msg_value)]
    got = spark_rows(reports.loan_events_flat(spark, root))
    assert Counter(got) == Counter(norm_rows(flat)), diff(got, norm_rows(flat))
    counts = Counter((f[5], f[9], f[12]) for f in flat)
    want = norm_rows([(*k, n) for k, n in counts.items()])
    got = spark_rows(reports.loan_events_summary(spark, root))
    assert Counter(got) == Counter(want)
    assert Counter(spark_rows(reports.chart_event_summary_table(spark, root))) == Counter(want)
    preview = sorted(flat, key=lambda f: (f[0], f[1], -1 if f[2] is None else f[2]))[:20]
    assert spark_rows(reports.loan_events_preview(spark, root)) == norm_rows(preview)


def test_bad_messages(spark, topic):
    root, rows = topic
    want = norm_rows([(r.msg_partition, r.msg_offset, bf.bad_reason(r.msg_value), r.broker_ts, r.msg_value)
                      for r in rows if bf.bad_reason(r.msg_value)])
    got = spark_rows(reports.loan_event_bad_messages(spark, root))
    assert Counter(got) == Counter(want), diff(got, want)


def test_republished_copies(spark, topic):
    root, rows = topic
    groups = defaultdict(list)
    for r in rows:
        if r.msg_value:
            groups[bytes(r.msg_value)].append(r.broker_ts)
    want = norm_rows([(v, bf.parse(v)[0]["application_id"], len(ts), min(ts), max(ts))
                      for v, ts in groups.items() if len(ts) >= 2])
    got = spark_rows(reports.republished_event_copies(spark, root))
    assert Counter(got) == Counter(want)


def test_latest_event(spark, topic):
    root, rows = topic
    best = {}
    for r in rows:
        f, _ = bf.parse(r.msg_value)
        if f["application_id"] is None:
            continue
        k = (r.broker_ts, r.msg_partition, r.msg_offset)
        if f["application_id"] not in best or k > best[f["application_id"]][0]:
            best[f["application_id"]] = (k, r, f)
    want = norm_rows([(r.msg_partition, r.msg_offset, *[f[c] for c in bf.FIELDS], r.broker_ts)
                      for _, r, f in best.values()])
    got = spark_rows(merges.loan_application_latest_event(spark, root))
    assert Counter(got) == Counter(want), diff(got, want)


def test_document_and_application_counts(spark, topic):
    root, rows = topic
    docs, apps, days = defaultdict(lambda: [0, set(), set()]), defaultdict(lambda: [set(), 0]), defaultdict(lambda: [0, set(), None])
    for r in rows:
        f, dl = bf.parse(r.msg_value)
        for d in dl or []:
            key = d if d is not None else (None, None)
            g = docs[key]
            g[0] += 1
            g[1].add((r.msg_partition, r.msg_offset))
            if f["application_id"] is not None:
                g[2].add(f["application_id"])
        a = apps[(f["region_code"], f["risk_level"], f["decision_status"])]
        a[1] += 1
        if f["application_id"] is not None:
            a[0].add(f["application_id"])
        day = f["submitted_ts"].date() if f["submitted_ts"] else None
        s = days[(day, f["decision_status"])]
        s[0] += 1
        if f["application_id"] is not None:
            s[1].add(f["application_id"])
        if f["documents_count"] is not None:
            s[2] = (s[2] or 0) + f["documents_count"]
    want = norm_rows([(*k, n, len(m), len(a)) for k, (n, m, a) in docs.items()])
    assert Counter(spark_rows(reports.documents_by_type_status(spark, root))) == Counter(want)
    want = norm_rows([(*k, len(a), n) for k, (a, n) in apps.items()])
    assert Counter(spark_rows(reports.loan_events_application_summary(spark, root))) == Counter(want)
    want = norm_rows([(*k, n, len(a), s) for k, (n, a, s) in days.items()])
    assert Counter(spark_rows(reports.loan_events_by_submission_day(spark, root))) == Counter(want)


def test_approx_distinct_customers(spark, topic):
    root, rows = topic
    exact = defaultdict(lambda: [set(), 0])
    for r in rows:
        f, _ = bf.parse(r.msg_value)
        g = exact[f["region_code"]]
        g[1] += 1
        if f["customer_id"] is not None:
            g[0].add(f["customer_id"])
    got = {r.region_code: (r.customers_estimate, r.messages_count)
           for r in reports.approx_distinct_event_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for region, (customers, n) in exact.items():
        est, messages = got[region]
        assert messages == n
        assert abs(est - len(customers)) <= 0.05 * len(customers)


def test_json_encode_round_trip(spark, topic):
    root, rows = topic
    got = {(r.msg_partition, r.msg_offset): r.event_json
           for r in reports.loan_event_json_encode(spark, root).collect()}
    expected_keys = set()
    for r in rows:
        f, docs = bf.parse(r.msg_value)
        if f["application_id"] is None:
            continue
        key = (r.msg_partition, r.msg_offset)
        expected_keys.add(key)
        text = got[key]
        again, again_docs = bf.parse(text.encode("utf-8"))
        assert again == f and again_docs == docs
        assert "\\u" not in text or all(ord(ch) < 128 for ch in json.loads(text)["application_id"])
    assert set(got) == expected_keys


def test_event_files(spark):
    root = table_root("sf0.01")
    rows = spark.read.parquet(f"{root}/event_files.parquet").collect()
    lines = sorted((r.file_name, r.line_no, bf.strip_line(r.line)) for r in rows if bf.strip_line(r.line))
    from loanlake.plans.jobs import event_file_publish
    got = spark_rows(event_file_publish(spark, root))
    assert got == norm_rows(lines)
    flat = [fr for (f, n, text) in lines for fr in bf.flat_rows((f, n), text.encode("utf-8"))]
    got = spark_rows(reports.events_from_files_flat(spark, root))
    assert Counter(got) == Counter(norm_rows(flat)), diff(got, norm_rows(flat))


def test_broker_delay(spark, topic):
    root, rows = topic
    days = defaultdict(lambda: [0, 0, None])
    for r in rows:
        f, _ = bf.parse(r.msg_value)
        ts = f["submitted_ts"]
        g = days[ts.date() if ts else None]
        g[0] += 1
        if ts is not None:
            broker = r.broker_ts.replace(tzinfo=None) if r.broker_ts.tzinfo else r.broker_ts
            delay = int((broker - ts).total_seconds() // 1)
            g[1] += delay > 3600
            g[2] = delay if g[2] is None else max(g[2], delay)
    want = norm_rows([(d, n, late, mx) for d, (n, late, mx) in days.items()])
    got = spark_rows(reports.event_broker_delay(spark, root))
    assert Counter(got) == Counter(want), diff(got, want)
