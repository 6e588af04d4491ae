"""The command line runs a job end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import table_root
from tests.rows import application, applications_frame

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_applications_command(spark, scratch):
    rows = [application(1), application(2, application_id=""), application(3, region_code="DE-HE")]
    intake = os.path.join(scratch, "intake")
    applications_frame(spark, rows).drop("source_file", "line_no").write.option("header", True).csv(intake)
    out = os.path.join(scratch, "out")
    env = {**os.environ, "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-m", "loanlake", "applications", intake, out], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows_count" in done.stdout
    assert spark.read.parquet(os.path.join(out, "applications_clean")).count() == 2
    assert spark.read.parquet(os.path.join(out, "applications_rejected_rows")).count() == 1


def test_report_command_and_usage():
    env = {**os.environ, "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-m", "loanlake", "report", "calls_row_count", table_root("sf0.001")],
                          env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "row_count" in done.stdout
    usage = subprocess.run([sys.executable, "-m", "loanlake"], env=env, capture_output=True, text=True, timeout=60)
    assert usage.returncode == 2 and "applications" in usage.stdout


def test_calls_and_events_commands(spark, scratch):
    from tests.rows import call, calls_frame
    exports = os.path.join(scratch, "exports")
    calls_frame(spark, [call(1, call_id="a"), call(2, call_id="a"), call(3, call_id="b")]).drop(
        "export_file", "line_no").write.option("header", True).csv(exports)
    env = {**os.environ, "PYTHONPATH": REPO}
    out = os.path.join(scratch, "calls_out")
    done = subprocess.run([sys.executable, "-m", "loanlake", "calls", exports, out], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(os.path.join(out, "calls")).count() == 1  # "a" repeats, so only "b" loads
    assert spark.read.parquet(os.path.join(out, "call_key_violations")).count() == 2
    events_out = os.path.join(scratch, "events_out")
    messages = os.path.join(table_root("sf0.001"), "loan_event_messages.parquet")
    done = subprocess.run([sys.executable, "-m", "loanlake", "events-table", messages, events_out], env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(os.path.join(events_out, "loan_events_summary")).count() > 0
