"""The decision history and the review backlog against plain loops. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from loanlake.operators.history import review_backlog
from loanlake.plans import merges, reports
from tests import events_bruteforce as bf
from tests.conftest import table_root

START = dt.datetime(2026, 5, 1)


def plain_history(messages):
    """Versions of (partition, offset, value, time) messages by a loop over each application."""
    parsed = [(bf.parse(m[2])[0], m[3], m[0], m[1]) for m in messages]
    events = sorted((f["application_id"], ts, p, o, f["decision_status"], f["customer_id"], f["region_code"])
                    for f, ts, p, o in [(x[0], *x[1:]) for x in parsed] if f["application_id"] is not None)
    out = []
    for key, rows in groupby(events, key=lambda e: e[0]):
        runs = [list(run) for _, run in groupby(rows, key=lambda e: e[4])]
        for i, run in enumerate(runs):
            out.append((key, i + 1, run[0][4], run[0][5], run[0][6], run[0][1], runs[i + 1][0][1] if i + 1 < len(runs) else None, len(run)))
    return out


def made_up_messages(n=150):
    draw = random.Random(11)
    out = []
    for i in range(n):
        body = {"application_id": draw.choice(["hot", "hot", "hot", "b", "c", None]), "decision_status": draw.choice(["approved", "manual_review", "x"]),
                "customer": {"customer_id": f"cust_{i}", "region": draw.choice(["DE-BY", "DE-HE"])}}
        out.append((draw.randrange(3), i, json.dumps(body).encode(), START + dt.timedelta(hours=draw.randrange(60))))
    return out


def frame(spark, messages):
    rows = [("loan-applications", p, o, bytearray(v), ts) for p, o, v, ts in messages]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_value binary, broker_ts timestamp")


def order(row):
    return row[0], row[1]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_batching_gives_the_same_history(spark, scratch, seed):
    messages = made_up_messages()
    random.Random(seed).shuffle(messages)
    for batch in (messages[:70], messages[70:80], messages[60:], messages[:10]):
        got = merges.merge_decisions(frame(spark, batch), scratch)
    assert sorted((tuple(r) for r in got.collect()), key=order) == sorted(plain_history(messages), key=order)


def test_history_of_the_topic(spark):
    root = table_root("sf0.001")
    rows = spark.read.parquet(f"{root}/loan_event_messages.parquet").collect()
    want = plain_history([(r.msg_partition, r.msg_offset, bytes(r.msg_value) if r.msg_value is not None else None, r.broker_ts) for r in rows])
    history = merges.loan_application_history(spark, root)
    assert sorted((tuple(r) for r in history.collect()), key=order) == sorted(want, key=order)
    last = {r.application_id: r.decision_status for r in history.where("valid_to is null").collect()}
    assert last == {r.application_id: r.decision_status for r in merges.loan_application_latest_event(spark, root).collect()}


def test_backlog_covers_every_day_and_region(spark):
    day = [START + dt.timedelta(days=i, hours=5) for i in range(6)]
    rows = [("a", "manual_review", "N", day[1], day[3]), ("b", "manual_review", "N", day[1], None), ("c", "manual_review", None, day[2], day[2]),
            ("d", "approved", "S", day[0], None), ("e", "rejected", "N", day[5], None)]
    history = spark.createDataFrame(rows, "application_id string, decision_status string, region_code string, valid_from timestamp, valid_to timestamp")
    got = {(r.backlog_date.day, r.region_code): tuple(r)[2:] for r in review_backlog(history).collect()}
    want = {}
    for i in range(6):
        for region in ("N", None):
            mine = [(f.date(), t and t.date()) for _, d, g, f, t in rows if d == "manual_review" and g == region]
            today = day[i].date()
            want[(i + 1, region)] = (sum(f == today for f, _ in mine), sum(t == today for _, t in mine),
                                     sum(f <= today and (t is None or t > today) for f, t in mine))
    assert got == want


def test_backlog_without_reviews(spark):
    schema = "application_id string, decision_status string, region_code string, valid_from timestamp, valid_to timestamp"
    assert review_backlog(spark.createDataFrame([], schema)).count() == 0


def test_volume_counts_every_row_of_both_feeds(spark):
    root = table_root("sf0.001")
    got = reports.events_vs_applications_volume(spark, root).collect()
    assert sum(r.applications_count for r in got) == reports.applications_clean(spark, root).count()
    rows = spark.read.parquet(f"{root}/loan_event_messages.parquet").collect()
    want = {}
    for r in rows:
        fields = bf.parse(bytes(r.msg_value) if r.msg_value is not None else None)[0]
        key = (fields["submitted_ts"] and fields["submitted_ts"].date(), fields["region_code"])
        want[key] = want.get(key, 0) + 1
    assert {(r.event_date, r.region_code): r.messages_count for r in got if r.messages_count} == want
    assert all(r.messages_per_application == (r.messages_count / r.applications_count if r.applications_count else None) for r in got)
