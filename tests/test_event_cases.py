"""Hand-worked loan-event messages (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from loanlake.operators import events
from loanlake.operators.files import flat_events_from_lines, publishable_lines

FULL = ('{"application_id":"loan_1","customer":{"customer_id":"cust_1","region":"DE-BY"},'
        '"loan":{"amount":1000,"term_months":12},"scoring":{"score":700,"risk_level":"low"},'
        '"documents":[%s],"decision_status":"approved","submitted_at":"2026-05-01T01:00:00Z"}')
DOC = '{"type":"passport","status":"verified"}'


def snapshot(spark, values):
    rows = [("loan-applications", 0, i, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v),
             dt.datetime(2026, 5, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_value binary, broker_ts timestamp")


def test_flat_rows_per_message(spark):
    values = [FULL % ",".join([DOC, DOC, '{"type":"bank_statement","status":"pending"}']),
              FULL.replace('[%s]', '[]'), FULL.replace('[%s]', '[null]'), FULL.replace('[%s]', 'null'),
              FULL.replace(',"documents":[%s]', ''),
              '{"application_id":"a","loan":{"amount"', "junk", '[{"application_id":"a"}]', "", None,
              (FULL % DOC).replace('"amount":1000', '"amount":"1000"'),
              (FULL % DOC) + " trailing text",
              (FULL % DOC).replace("2026-05-01T01:00:00Z", "2026-05-01T01:00:00+03:00"),
              (FULL % DOC).replace("2026-05-01T01:00:00Z", "nope"),
              (FULL % DOC).replace('"loan_1"', "123"),
              b"\xff\xfe{}"]
    flat = events.flatten_documents(events.parse_messages(snapshot(spark, values)), ["msg_partition", "msg_offset"])
    by = {}
    for r in flat.collect():
        by.setdefault(r.msg_offset, []).append(r)
    assert [r.doc_index for r in by[0]] == [1, 2, 3]
    for off in (1, 3, 4):
        assert len(by[off]) == 1 and by[off][0].doc_index is None and by[off][0].application_id == "loan_1"
    assert by[2][0].doc_index == 1 and by[2][0].document_type is None
    for off in (5, 6, 7, 8, 9, 15):
        assert len(by[off]) == 1
        assert by[off][0].application_id is None and by[off][0].region_code is None
    assert by[10][0].loan_amount is None and by[10][0].term_months == 12
    assert by[11][0].application_id == "loan_1"
    assert by[12][0].submitted_ts == dt.datetime(2026, 4, 30, 22, 0)
    assert by[13][0].submitted_ts is None and by[13][0].decision_status == "approved"
    assert by[14][0].application_id is None and by[14][0].customer_id == "cust_1"
    summary = {(r.region_code, r.risk_level, r.decision_status): r["count"] for r in events.events_summary(flat).collect()}
    assert summary[("DE-BY", "low", "approved")] == 3 + 1 + 1 + 1 + 1 + 5
    direct = events.events_summary_from_parsed(events.parse_messages(
        snapshot(spark, values), keep=(), fields=events.SUMMARY_FIELDS))
    assert {(r.region_code, r.risk_level, r.decision_status): r["count"] for r in direct.collect()} == summary
    bad = {r.msg_offset: r.reason for r in events.bad_messages(snapshot(spark, values)).collect()}
    assert bad == {5: "not_an_object", 6: "not_an_object", 7: "not_an_object", 8: "empty_value",
                   9: "null_value", 14: "no_application_id", 15: "not_an_object"}


def test_only_double_quoted_json_is_an_object(spark):
    values = ["{'application_id':'x'}", '{"application_id":"x",\'a\':1}', ' {"application_id":"it\'s"} isn\'t']
    got = events.parse_messages(snapshot(spark, values)).orderBy("msg_offset").collect()
    assert [r.application_id for r in got] == [None, None, "it's"]
    assert {r.msg_offset: r.reason for r in events.bad_messages(snapshot(spark, values)).collect()} == {
        0: "not_an_object", 1: "not_an_object"}


def test_numbers_outside_json_make_a_message_unusable(spark):
    values = [(FULL % DOC).replace("1000", n) for n in ("NaN", "Infinity", "-INF", "1000")]
    got = events.parse_messages(snapshot(spark, values)).orderBy("msg_offset").collect()
    assert [r.application_id for r in got] == [None, None, None, "loan_1"]


def test_one_bad_document_leaves_the_others(spark):
    values = [FULL % docs for docs in (f'{DOC},5,"x",[1],{{"type":7,"status":"pending"}}', '{"type":"a","type":"b"}', "{}")]
    got = events.parse_messages(snapshot(spark, values)).orderBy("msg_offset").collect()
    assert [tuple(d) if d else None for d in got[0].documents] == [("passport", "verified"), None, None, None, (None, "pending")]
    assert [tuple(d) for d in got[1].documents] == [("b", None)] and [tuple(d) for d in got[2].documents] == [(None, None)]
    assert got[0].documents_count == 5 and got[0].decision_status == "approved"


def test_publish_strips_and_skips_blank_lines(spark):
    # Padding below uses tab, no-break space, ideographic space, CR and U+001F.
    lines = [("f1", 1, ""), ("f1", 2, "\t  "), ("f1", 3, "  " + (FULL % DOC) + "　\r"),
             ("f1", 4, "\x1f{\"application_id\":\"x\"\x1f"), ("f0", 9, " {cut")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = publishable_lines(df).collect()
    assert [(r.file_name, r.line_no) for r in out] == [("f0", 9), ("f1", 3), ("f1", 4)]
    assert out[1].value_text == FULL % DOC and out[0].value_text == "{cut"
    flat = {(r.file_name, r.line_no): r for r in flat_events_from_lines(publishable_lines(df)).collect()}
    assert flat[("f1", 3)].application_id == "loan_1" and flat[("f0", 9)].application_id is None


def test_topic_snapshot_keeps_one_topic(spark):
    from loanlake.sources import topic_snapshot
    rows = [("loan-applications", 0, 0, None, bytearray(b"{}"), dt.datetime(2026, 5, 1), 0),
            ("other-topic", 0, 0, None, bytearray(b"{}"), dt.datetime(2026, 5, 1), 0)]
    msgs = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_key binary, "
                                       "msg_value binary, broker_ts timestamp, ts_type int")
    snap = topic_snapshot(msgs)
    assert snap.columns == ["topic", "msg_partition", "msg_offset", "msg_value", "broker_ts"]
    assert [r.topic for r in snap.collect()] == ["loan-applications"]
