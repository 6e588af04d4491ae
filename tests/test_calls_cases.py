"""Hand-worked cases of the call rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from loanlake.operators import calls
from tests.rows import call, calls_frame


def loaded(spark, rows):
    return calls.keyed_load_with_reasons(calls_frame(spark, rows))


def test_keyed_load_reasons(spark):
    rows = [call(1, call_id="c1"), call(2, call_id=None), call(3, call_id=""),
            call(4, call_id="c2"), call(5, call_id="c2"),
            call(6, call_id="c3", duration_sec="-1"), call(7, call_id="c4", duration_sec="4294967296"),
            call(8, call_id="c5", duration_sec="4294967295"), call(9, call_id="c6", duration_sec="12.5"),
            call(10, call_id="c7", duration_sec=""), call(11, call_id="c8", duration_sec="1" * 20),
            call(12, call_id="c9", duration_sec="-0")]
    rows.append(call(13, call_id="c10"))
    rows.append(call(13, call_id="c10"))  # an exact copy still repeats the key
    r = {row.line_no: row.reason for row in loaded(spark, rows).collect()}
    assert r[1] is None and r[8] is None and r[10] is None and r[12] is None
    assert r[2] == r[3] == "null_key"
    assert r[4] == r[5] == "repeated_key" and r[13] == "repeated_key"
    assert r[6] == r[7] == r[9] == r[11] == "bad_duration"
    table = calls.keyed_calls(loaded(spark, rows))
    assert table.count() == table.select("call_id").distinct().count() == 4
    v = calls.key_violations(loaded(spark, rows)).filter("line_no = 7").collect()[0]
    assert (v.duration_text, v.duration_sec) == ("4294967296", 4294967296)


def test_group_stats_and_top(spark):
    rows = [call(1, call_id="a", duration_sec="10"), call(2, call_id="b", duration_sec="21"),
            call(3, call_id="c", duration_sec=None)]
    stats = calls.calls_by_region_campaign(calls.keyed_calls(loaded(spark, rows))).collect()[0]
    assert (stats.calls_count, stats.avg_duration_sec) == (3, 15.5)
    rows = [call(i, call_id=f"k{i}", region_code=f"R{i % 8}", campaign_type=f"C{i % 6}") for i in range(48 * 3)]
    top = calls.top_call_groups(calls.calls_by_region_campaign(calls.keyed_calls(loaded(spark, rows)))).collect()
    assert len(top) == 20
    assert [(r.region_code, r.campaign_type) for r in top[:2]] == [("R0", "C0"), ("R0", "C2")]


def test_latest_by_key_and_follow_up(spark):
    rows = [call(5, "e1", call_id="a", client_response="callback"),
            call(2, "e2", call_id="a", client_response="not_interested", follow_up_required="False"),
            call(1, "e2", call_id="b", client_id="client_2", call_time="2026-05-02 09:00:00"),
            call(3, "e2", call_id="c", client_id="client_2", call_time="2026-05-03 09:00:00",
                 client_response="not_interested", follow_up_required="False"),
            call(4, "e2", call_id="d", client_id="client_3", call_time="2026-05-03T09:00:00")]
    latest = {r.call_id: r for r in calls.latest_calls_by_key(calls.type_calls(calls_frame(spark, rows))).collect()}
    assert latest["a"].export_file == "e2" and latest["a"].client_response == "not_interested"
    keyed = calls.type_calls(calls_frame(spark, rows[2:])).drop("export_file", "line_no")
    due = {r.client_id: r for r in calls.clients_due_follow_up(keyed).collect()}
    assert "client_2" not in due and "client_3" not in due  # latest call needs none; no parsed time
    rows2 = [call(1, call_id="x", client_id="client_9", call_time="2026-05-02 09:00:00"),
             call(2, call_id="y", client_id="client_9", call_time="2026-05-01 09:00:00",
                  follow_up_required="False", client_response="no_answer")]
    due = calls.clients_due_follow_up(calls.type_calls(calls_frame(spark, rows2))).collect()
    assert [(r.client_id, r.last_call_id, r.calls_count) for r in due] == [("client_9", "x", 2)]
    assert due[0].last_call_ts == dt.datetime(2026, 5, 2, 9, 0)


def test_outcome_rules(spark):
    rows = [call(1, call_id="ok"),
            call(2, call_id="a", call_status="missed", client_response="no_answer", duration_sec="30",
                 follow_up_required="False"),
            call(3, call_id="b", call_status="ANSWERED", client_response="no_answer", duration_sec="5",
                 follow_up_required="False"),
            call(4, call_id="c", client_response="interested", follow_up_required=None),
            call(5, call_id="d", call_status=None, client_response="no_answer", duration_sec="5",
                 follow_up_required="False")]
    out = {r.call_id: r.failed_rules for r in
           calls.outcome_inconsistencies(calls.type_calls(calls_frame(spark, rows))).collect()}
    assert "ok" not in out
    assert out["a"] == ["duration"]
    assert out["b"] == ["status"]
    assert out["c"] == ["follow_up"]
    assert out["d"] == ["duration", "response", "status"]
