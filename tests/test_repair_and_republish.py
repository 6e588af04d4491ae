"""Repairing quarantined times and republishing usable messages. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from loanlake.plans import jobs, releases
from tests.test_event_cases import DOC, FULL, snapshot

RECOVERED = {"2026-5-1 9:05:07": "2026-05-01 09:05:07", "2026-05-01T10:00:00": "2026-05-01 10:00:00",
             "2026-05-02 10:00:00.25": "2026-05-02 10:00:00.250000", "2024-2-29T0:0:0.123456": "2024-02-29 00:00:00.123456"}
LEFT = ["2026-05-01", "01.05.2026 10:00:00", "2026-05-01T10:00:00Z", " 2026-05-01 10:00:00", "2026-02-30 10:00:00", "2026-05-01 24:00:00",
        "2026-05-01 10:00:60", "2026-05-01  10:00:00", "2026-05-01 10:00:00.1234567", "2026-05-01 10:00:00\n", "٢٠٢٦-05-01 10:00:00", ""]


VALUES = [FULL % DOC, FULL % DOC, (FULL % DOC) + " ", FULL.replace("approved", "rejected") % DOC, "junk", None, "", '{"application_id":5}', "{}"]


def test_clean_topic_holds_each_value_once(spark, scratch, monkeypatch):
    topic, quarantine = f"{scratch}/topic", f"{scratch}/quarantine"
    values, sent = jobs.run_clean_republish(spark, snapshot(spark, VALUES[:3]), quarantine, topic, show=False)
    assert sent == 2 and sorted((r.msg_offset, r.copies_count) for r in values.collect()) == [(0, 2), (2, 1)]
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "publish_values", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.run_clean_republish(spark, snapshot(spark, VALUES), quarantine, topic, show=False)
    for expected in (1, 0):
        values, sent = jobs.run_clean_republish(spark, snapshot(spark, VALUES), quarantine, topic, show=False)
        assert sent == expected
    assert Counter(bytes(r.value).decode() for r in spark.read.parquet(topic).collect()) == Counter(set(VALUES[:4]))
    bad = spark.read.parquet(quarantine)
    assert {r.msg_offset: r.reason for r in bad.collect()} == {
        4: "not_an_object", 5: "null_value", 6: "empty_value", 7: "no_application_id", 8: "no_application_id"}
    assert values.agg({"copies_count": "sum"}).first()[0] + bad.count() == len(VALUES)
