"""Library streams on small landed files built here: restarts and replays change nothing."""

from __future__ import annotations

import os
from collections import Counter

from loanlake.operators import applications as apps
from loanlake.operators import calls
from loanlake.operators import events
from loanlake.streaming import calls_incremental, daily_incremental, events as event_streams, intake
from tests.rows import application, applications_frame, call, calls_frame
from tests.test_event_cases import DOC, FULL, snapshot


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_intake_stream_resumes_without_repeats(spark, scratch):
    wave1 = [application(1, source_file="f1"), application(1, source_file="f1"),
             application(2, source_file="f1", application_id="")]
    wave2 = [application(1, source_file="f2", event_time="2026-05-03 10:00:00"),
             application(2, source_file="f2", application_id="")]  # same rejected row as in f1
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(applications_frame(spark, wave1), landing)
    paths = intake.ingest_intake_files(spark, landing, out, ck)
    intake.ingest_intake_files(spark, landing, out, ck)  # nothing new: no repeats
    _land(applications_frame(spark, wave2), landing)
    intake.ingest_intake_files(spark, landing, out, ck)
    everything = apps.enriched_from_raw(applications_frame(spark, wave1 + wave2))
    assert rows_of(intake.read_ingested(spark, paths["clean"])) == rows_of(apps.clean_applications(everything))
    assert rows_of(intake.read_ingested(spark, paths["rejected"])) == rows_of(apps.rejected_applications(everything))


def test_daily_summary_updates_only_touched_dates(spark, scratch):
    early = [application(i, source_file="f1", credit_score=str(600 + i)) for i in range(3)]
    late = [application(1, source_file="f2", credit_score="800"),  # a late line for 2026-05-01
            application(2, source_file="f2", event_time="2026-05-05 10:00:00")]
    other = [application(1, source_file="f0", event_time="2026-05-03 10:00:00")]
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(applications_frame(spark, early + other), landing)
    path = daily_incremental.update_daily_summary(spark, landing, out, ck)
    untouched = os.path.join(path, "event_date=2026-05-03")
    before = sorted(os.listdir(untouched))
    _land(applications_frame(spark, late), landing)
    daily_incremental.update_daily_summary(spark, landing, out, ck)
    assert sorted(os.listdir(untouched)) == before
    want = apps.daily_summary(apps.clean_applications(apps.enriched_from_raw(applications_frame(spark, early + late + other))))
    assert rows_of(daily_incremental.read_summary(spark, path)) == rows_of(want)
    # Replaying the last batch (same id, same files) replaces its own partials.
    daily_incremental.merge_batch(applications_frame(spark, late), 1, f"{out}/daily_partials", path)
    assert rows_of(daily_incremental.read_summary(spark, path)) == rows_of(want)
    partials = spark.read.parquet(f"{out}/daily_partials")
    assert partials.filter("event_date = DATE'2026-05-01'").count() == 2  # base row + batch 1 row
    # A new batch on top of the replayed one counts once more.
    daily_incremental.merge_batch(applications_frame(spark, [application(9, source_file="f3")]), 2,
                                  f"{out}/daily_partials", path)
    again = apps.daily_summary(apps.clean_applications(apps.enriched_from_raw(
        applications_frame(spark, early + late + other + [application(9, source_file="f3")]))))
    assert rows_of(daily_incremental.read_summary(spark, path)) == rows_of(again)


def test_call_exports_merge_is_idempotent(spark, scratch):
    e1 = [call(1, "e1", call_id="a"), call(2, "e1", call_id="b", duration_sec="-1")]
    e2 = [call(1, "e2", call_id="a", client_response="callback"), call(2, "e2", call_id=None)]
    landing, table, ck = (os.path.join(scratch, d) for d in ("landing", "table", "ck"))
    _land(calls_frame(spark, e2), landing)
    calls_incremental.load_call_exports(spark, landing, table, ck)
    _land(calls_frame(spark, e1), landing)  # an older export arriving later
    calls_incremental.load_call_exports(spark, landing, table, ck)
    want = calls.latest_calls_by_key(calls.type_calls(calls_frame(spark, e1 + e2)))
    assert rows_of(calls_incremental.read_call_table(spark, table)) == rows_of(want)
    calls_incremental.merge_exports(calls_frame(spark, e1), table)  # re-merge
    assert rows_of(calls_incremental.read_call_table(spark, table)) == rows_of(want)


def test_event_streams_match_batch(spark, scratch):
    values = [FULL % DOC, FULL % ",".join([DOC, DOC]), "junk", None, FULL.replace('[%s]', '[]')]
    snap = snapshot(spark, values)
    landing = os.path.join(scratch, "landing")
    full = snap.selectExpr("topic", "msg_partition", "msg_offset", "CAST(NULL AS BINARY) AS msg_key",
                           "msg_value", "broker_ts", "0 AS ts_type")
    _land(full.filter("msg_offset < 2"), landing)
    flat_out, sum_out = os.path.join(scratch, "flat"), os.path.join(scratch, "summary")
    shuffle_setting = spark.conf.get("spark.sql.shuffle.partitions")
    for wave in range(2):
        if wave == 1:
            _land(full.filter("msg_offset >= 2"), landing)
        stream = event_streams.landed_message_stream(spark, landing)
        event_streams.flatten_continuously(stream, flat_out, os.path.join(scratch, "ck1"))
        stream = event_streams.landed_message_stream(spark, landing)
        event_streams.summarise_continuously(stream, sum_out, os.path.join(scratch, "ck2"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_setting
    flat = events.flatten_documents(events.parse_messages(snap), ["msg_partition", "msg_offset"])
    assert rows_of(spark.read.parquet(flat_out).select(*flat.columns)) == rows_of(flat)
    assert rows_of(spark.read.parquet(sum_out)) == rows_of(events.events_summary(flat))


def test_daily_summary_survives_a_crash_mid_batch(spark, scratch, monkeypatch):
    wave1 = [application(i, source_file="f1", credit_score=str(600 + i)) for i in range(4)]
    wave2 = [application(1, source_file="f2", credit_score="810"),
             application(2, source_file="f2", event_time="2026-05-04 10:00:00")]
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(applications_frame(spark, wave1), landing)
    real = daily_incremental.overwrite_partitions
    calls_made = []

    def crash_before_summary(df, path, column):
        calls_made.append(path)
        if len(calls_made) == 2:  # partials written, summary not yet: the batch dies here
            raise RuntimeError("simulated executor loss")
        real(df, path, column)

    monkeypatch.setattr(daily_incremental, "overwrite_partitions", crash_before_summary)
    try:
        daily_incremental.update_daily_summary(spark, landing, out, ck)
        raise AssertionError("the first run should have failed")
    except Exception as err:
        assert "simulated executor loss" in str(err)
    monkeypatch.setattr(daily_incremental, "overwrite_partitions", real)
    path = daily_incremental.update_daily_summary(spark, landing, out, ck)  # replays the batch
    _land(applications_frame(spark, wave2), landing)
    daily_incremental.update_daily_summary(spark, landing, out, ck)
    want = apps.daily_summary(apps.clean_applications(apps.enriched_from_raw(applications_frame(spark, wave1 + wave2))))
    assert rows_of(daily_incremental.read_summary(spark, path)) == rows_of(want)
