"""Plan shape: built-in expressions only, pruned scans, top-n without a full sort."""

from __future__ import annotations

import pytest

from loanlake.plans import reports
from tests.conftest import table_root

ROOT = table_root("sf0.001")
REPORTS = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n))
           and getattr(getattr(reports, n), "__module__", "") == reports.__name__]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_evaluation_and_no_cross_join(spark, name):
    p = plan(getattr(reports, name)(spark, ROOT))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(reports.calls_by_region_campaign(spark, ROOT))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<call_id:string,region_code:string,campaign_type:string,duration_sec:string>" in scan


def test_top_n_is_take_ordered(spark):
    for name in ("daily_summary_preview", "top_call_groups", "calls_sample", "loan_events_preview"):
        assert "TakeOrderedAndProject" in plan(getattr(reports, name)(spark, ROOT)), name


def test_quarantine_has_no_join(spark):
    assert "Join" not in plan(reports.applications_rejected(spark, ROOT))


def test_selection_join_is_an_equi_join(spark):
    p = plan(reports.dashboard_selection_rows(spark, ROOT))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p or "ShuffledHashJoin" in p


def test_required_fields_reach_the_scan(spark):
    p = plan(reports.applications_daily_summary(spark, ROOT))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(application_id)" in scan and "IsNotNull(region_code)" in scan
    assert "channel" not in scan  # pruned: the summary never reads it


def test_topic_filter_reaches_the_scan(spark):
    p = plan(reports.loan_events_summary(spark, ROOT))
    assert "EqualTo(topic,loan-applications)" in p


@pytest.mark.parametrize("job", [reports.loan_events_parsed, reports.loan_event_json_encode, reports.loan_event_bad_messages,
                                 reports.customers_across_flows, reports.republished_event_copies])
def test_events_are_parsed_once(spark, job):
    text = job(spark, ROOT)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the fields, and once to see whether the text is JSON at all.
    assert text.count("from_json") == 2
