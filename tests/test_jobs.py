"""Whole jobs: outputs written, rerun replaces them, round trips read back the same rows."""

from __future__ import annotations

import os
from collections import Counter

from loanlake.operators import applications as apps
from loanlake.plans import jobs, merges, reports
from loanlake.sources import (
    publish_values, read_call_exports_csv, read_intake_csv, read_jsonl_files, read_topic_table,
    write_csv_export,
)
from loanlake.sources.topic import kafka_read_options, kafka_write_options, scram_jaas_from_env
from tests.conftest import table_root
from tests.rows import application, applications_frame, call, calls_frame

ROOT = table_root("sf0.001")


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_applications_job_writes_four_datasets(spark, scratch):
    raw = spark.read.parquet(f"{ROOT}/loan_applications.parquet")
    first = jobs.run_applications_job(spark, raw, scratch, show=False)
    assert set(first.outputs) == {jobs.CLEAN, jobs.REJECTED, jobs.DAILY, jobs.MONTHLY}
    assert rows_of(first.result) == rows_of(reports.applications_clean(spark, ROOT))
    assert rows_of(spark.read.parquet(first.outputs[jobs.REJECTED])) == rows_of(reports.applications_rejected(spark, ROOT))
    assert rows_of(spark.read.parquet(first.outputs[jobs.DAILY])) == rows_of(reports.applications_daily_summary(spark, ROOT))
    assert first.reports["rows_count"].collect()[0].rows_count == first.result.count()
    assert first.reports["preview"].count() == 20
    again = jobs.run_applications_job(spark, raw, scratch, show=False)
    assert rows_of(spark.read.parquet(again.outputs[jobs.MONTHLY])) == rows_of(reports.applications_monthly_summary(spark, ROOT))


def test_empty_input_keeps_schemas(spark, scratch):
    raw = applications_frame(spark, [application(1)]).limit(0)
    out = jobs.run_applications_job(spark, raw, scratch, show=False).outputs
    for name, path in out.items():
        df = spark.read.parquet(path)
        assert df.count() == 0 and len(df.columns) in (11, 10, 21), name


def test_intake_csv_round_trip(spark, scratch):
    rows = [application(1), application(2, requested_amount=" 5000", product_type="cash, loan \"x\""),
            application(3, decision_status=" approved ", approved_amount="")]
    frame = applications_frame(spark, rows)
    path = os.path.join(scratch, "intake")
    write_csv_export(frame.drop("source_file", "line_no"), path)
    back = read_intake_csv(spark, path)
    typed = apps.type_applications(back, keep_lineage=False)
    assert rows_of(typed) == rows_of(apps.type_applications(frame, keep_lineage=False))
    assert back.filter("source_file LIKE '%intake%'").count() == 3


def test_daily_csv_export_round_trip(spark, scratch):
    got = jobs.daily_summary_csv_export(spark, ROOT, os.path.join(scratch, "csv"))
    assert rows_of(got) == rows_of(reports.applications_daily_summary(spark, ROOT))
    got = jobs.daily_summary_csv_export(spark, ROOT, os.path.join(scratch, "csv"))  # replaces
    assert got.count() == reports.applications_daily_summary(spark, ROOT).count()


def test_csv_export_keeps_line_breaks(spark, scratch):
    # Made-up product names with line breaks and quotes.
    names = ["two\nlines", 'a "quoted"\r\nname', " padded ", ""]
    source = os.path.join(scratch, "tables")
    applications_frame(spark, [application(i, product_type=n) for i, n in enumerate(names)]).write.parquet(
        f"{source}/loan_applications.parquet")
    got = jobs.daily_summary_csv_export(spark, source, os.path.join(scratch, "csv"))
    assert rows_of(got) == rows_of(reports.applications_daily_summary(spark, source))


def test_calls_job_and_snapshot(spark, scratch):
    raw = spark.read.parquet(f"{ROOT}/call_records.parquet")
    result = jobs.run_calls_job(spark, raw, scratch, show=False)
    assert rows_of(result.result) == rows_of(merges.calls_keyed_load(spark, ROOT))
    assert rows_of(spark.read.parquet(result.outputs[jobs.CALL_VIOLATIONS])) == rows_of(reports.call_key_violations(spark, ROOT))
    lines = spark.read.text(result.outputs[jobs.CALLS_SNAPSHOT]).collect()
    assert all('"duration_sec":' in r.value for r in lines)  # null fields written explicitly
    snap = jobs.calls_json_snapshot(spark, ROOT, os.path.join(scratch, "snap"))
    assert rows_of(snap) == rows_of(merges.calls_keyed_load(spark, ROOT))


def test_call_exports_csv(spark, scratch):
    frame = calls_frame(spark, [call(1), call(2, call_id="b", duration_sec="")])
    path = os.path.join(scratch, "exports")
    write_csv_export(frame.drop("export_file", "line_no"), path)
    back = read_call_exports_csv(spark, path)
    assert back.count() == 2 and back.filter("duration_sec IS NULL").count() == 1


def test_loan_events_job(spark, scratch):
    snapshot = read_topic_table(spark, f"{ROOT}/loan_event_messages.parquet")
    result = jobs.run_loan_events_job(spark, snapshot, scratch, show=False)
    want = reports.loan_events_flat(spark, ROOT).drop("msg_partition", "msg_offset", "doc_index")
    assert rows_of(result.result) == rows_of(want)
    assert rows_of(spark.read.parquet(result.outputs[jobs.EVENTS_SUMMARY])) == rows_of(reports.loan_events_summary(spark, ROOT))


def test_publish_round_trip(spark, scratch):
    # The JSON lines are made up for the test.
    src = os.path.join(scratch, "outbox")
    os.makedirs(src)
    with open(os.path.join(src, "events-1.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"application_id":"a1"}\n\n\t \n  {"application_id":"a2"}　\r\n')
    from loanlake.operators.files import publishable_lines
    topic = os.path.join(scratch, "topic")
    assert publish_values(publishable_lines(read_jsonl_files(spark, src)), "value_text", path=topic) == 2
    values = sorted(bytes(r.value).decode() for r in spark.read.parquet(topic).collect())
    assert values == ['{"application_id":"a1"}', '{"application_id":"a2"}']


def test_kafka_options_only_when_given(monkeypatch):
    opts = kafka_read_options("b:9092", "loan-applications", "", None, "")
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert not any(k.startswith("kafka.s") for k in opts)
    opts = kafka_read_options("b:9092", "t", "SASL_SSL", "SCRAM-SHA-512", "jaas", min_partitions=64)
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.jaas.config"] == "jaas"
    assert opts["minPartitions"] == "64" and "failOnDataLoss" not in opts
    assert kafka_read_options("b:9092", "t", end_offsets={0: 5, 11: 7})["endingOffsets"] == '{"t": {"0": 5, "11": 7}}'
    for login in (kafka_read_options("b:9092", "t", jaas_config="jaas"), kafka_write_options("b:9092", jaas_config="jaas")):
        assert (login["kafka.security.protocol"], login["kafka.sasl.mechanism"]) == ("SASL_SSL", "SCRAM-SHA-512")
    monkeypatch.delenv("LOANLAKE_KAFKA_USERNAME", raising=False)
    assert scram_jaas_from_env() is None
    # Made-up credentials for the test.
    monkeypatch.setenv("LOANLAKE_KAFKA_USERNAME", "user")
    monkeypatch.setenv("LOANLAKE_KAFKA_PASSWORD", "secret")
    assert 'username="user"' in scram_jaas_from_env()


def test_dashboard_refresh_manifest(spark):
    manifest = {r.dataset: r.rows_count for r in jobs.dashboard_refresh(spark, ROOT).collect()}
    assert manifest["chart_applications_by_decision"] == reports.chart_applications_by_decision(spark, ROOT).count()
    assert manifest["selection_decisions"] == reports.dashboard_selection_decisions(spark, ROOT).count()
    assert len(manifest) == 9


def test_calls_job_with_catalog_table(spark, scratch):
    raw = spark.read.parquet(f"{ROOT}/call_records.parquet")
    result = jobs.run_calls_job(spark, raw, scratch, show=False, catalog_table="calls_keyed_test")
    from loanlake.sources import read_catalog_table
    assert rows_of(read_catalog_table(spark, "calls_keyed_test")) == rows_of(merges.calls_keyed_load(spark, ROOT))
    assert result.reports["row_count"].collect()[0].row_count == result.result.count()
    spark.sql("DROP TABLE IF EXISTS calls_keyed_test")


def test_event_file_publish_reports_messages_sent(spark, scratch, capsys):
    files = spark.read.parquet(f"{ROOT}/event_files.parquet")
    topic = os.path.join(scratch, "topic")
    lines, sent = jobs.run_event_file_publish(spark, files, topic_path=topic)
    assert sent == lines.count() == spark.read.parquet(topic).count()
    assert sent < files.count()  # blank lines are skipped
    assert f"messages sent: {sent}" in capsys.readouterr().out


def test_intake_csv_reads_doubled_quotes(spark, scratch):
    # A made-up intake file as written by common CSV tools: quotes doubled inside fields.
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    header = "application_id,event_time,customer_id,region_code,product_type,requested_amount,term_months," \
             "credit_score,risk_level,decision_status,approved_amount,channel,employee_review_flag,processing_time_sec"
    line = 'app_1,2026-05-01 10:00:00,cust_1,DE-BY,"cash ""plus"", loan",10000,12,720,low,approved,10000,web,False,100'
    with open(os.path.join(path, "apps-1.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + line + "\n")
    row = read_intake_csv(spark, path).collect()[0]
    assert row.product_type == 'cash "plus", loan' and row.processing_time_sec == "100"
