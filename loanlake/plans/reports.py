"""Named reports over the landed tables under ``root``.

Each function takes ``(spark, root)`` and returns a lazy DataFrame; nothing is collected.
Jobs that also write datasets live in ``loanlake.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import applications as apps
from loanlake.operators import calls
from loanlake.operators import customers
from loanlake.operators import dashboard
from loanlake.operators import events
from loanlake.operators import files
from loanlake.operators import quality
from loanlake.plans import inputs
from loanlake.schemas import ENRICHED_COLUMNS

# --- Applications -------------------------------------------------------------------------


def applications_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Intake lines typed under the fixed 14-field schema (failed fields null), with file and line."""
    return apps.type_applications(inputs.raw_applications(spark, root), keep_lineage=True)


def applications_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows plus parsed event time, UTC date, month label, decision flags and approval ratio."""
    return inputs.enriched_applications(spark, root).select(*ENRICHED_COLUMNS)


def applications_clean(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows with an id, a parsed event time and a region; repeats kept."""
    return inputs.clean_applications(spark, root).select(*ENRICHED_COLUMNS)


def applications_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Distinct enriched rows failing the required-field check: the quarantine."""
    return apps.rejected_applications(inputs.enriched_applications(spark, root))


def applications_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, amount sums and exactly rounded means per date, region, product, risk and decision."""
    return inputs.daily_summary(spark, root)


def applications_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Decision counts, amount sums and the rounded mean score per month, region and product."""
    return inputs.monthly_summary(spark, root)


def applications_clean_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of clean rows, as the job reports it."""
    return apps.clean_count(inputs.clean_applications(spark, root))


def daily_summary_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 daily summary rows by date, region and the other keys."""
    return apps.daily_summary_preview(inputs.daily_summary(spark, root))


def applications_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per intake file: lines, clean and invalid lines, repeated lines and the event-time range."""
    return quality.file_report(inputs.enriched_applications(spark, root, lineage=True))


def applications_field_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per intake field: rows, nulls, empty texts and values failing the field's type."""
    return quality.field_quality(inputs.raw_applications(spark, root))


def application_decision_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose amount, review flag or risk level break the decision and score rules."""
    return quality.decision_consistency(inputs.clean_applications(spark, root, lineage=True))


def repeated_application_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on several clean rows, telling exact re-deliveries from resubmissions."""
    return apps.repeated_application_ids(inputs.clean_applications(spark, root, lineage=True))


def applications_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: decisions, amounts, first and last time and products."""
    return apps.applications_by_customer(inputs.clean_applications(spark, root))


def top_customers_by_requested_amount(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers asking for the most, ranked."""
    return apps.top_customers_by_requested_amount(inputs.clean_applications(spark, root))


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per date and region, from mergeable sketches."""
    return apps.approx_distinct_customers_daily(inputs.clean_applications(spark, root))


def approx_processing_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile processing time per channel."""
    return apps.approx_processing_time_quantiles(inputs.clean_applications(spark, root))


def application_funnel_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Decisions and amounts per event date and intake channel."""
    return apps.funnel_by_channel(inputs.clean_applications(spark, root))


def late_intake_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines landing after their event date, per landing date and lag."""
    return quality.late_intake_lines(inputs.clean_applications(spark, root, lineage=True))


# --- Calls --------------------------------------------------------------------------------


def calls_typed(spark: SparkSession, root: str) -> DataFrame:
    """Call export rows typed permissively, with export file and line."""
    return calls.type_calls(inputs.raw_calls(spark, root))


def call_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows the keyed load refuses, with the raw duration text and the reason."""
    return calls.key_violations(inputs.calls_with_reasons(spark, root))


def calls_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of rows of the keyed call table."""
    return calls.row_count(inputs.keyed_calls(spark, root))


def calls_by_region_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Calls and their unrounded mean duration per region and campaign."""
    return calls.calls_by_region_campaign(inputs.keyed_calls(spark, root))


def top_call_groups(spark: SparkSession, root: str) -> DataFrame:
    """The 20 region and campaign groups with the most calls."""
    return calls.top_call_groups(calls.calls_by_region_campaign(inputs.keyed_calls(spark, root)))


def calls_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable peek: the 10 calls with the smallest ids."""
    return calls.calls_sample(inputs.keyed_calls(spark, root))


def call_outcome_inconsistencies(spark: SparkSession, root: str) -> DataFrame:
    """Loaded calls whose response, follow-up flag or duration break the status rules."""
    return calls.outcome_inconsistencies(inputs.keyed_calls(spark, root))


def clients_due_follow_up(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose latest call asks for a follow-up."""
    return calls.clients_due_follow_up(inputs.keyed_calls(spark, root))


def follow_up_next_call(spark: SparkSession, root: str) -> DataFrame:
    """Every call that asked for a follow-up, with the client's next call."""
    return calls.follow_up_next_call(inputs.keyed_calls(spark, root))


def call_status_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Per client: calls by status and total talk time."""
    return calls.call_status_by_client(inputs.keyed_calls(spark, root))


def answer_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Answered share of calls per region and hour of day."""
    return calls.answer_rate_by_hour(inputs.keyed_calls(spark, root))


def approx_call_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile duration of answered calls per campaign."""
    return calls.approx_call_duration_quantiles(inputs.keyed_calls(spark, root))


def call_campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Answered calls and follow-up share per campaign and region."""
    return calls.campaign_conversion(inputs.keyed_calls(spark, root))


# --- Dashboard ----------------------------------------------------------------------------


def chart_applications_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Line chart data: applications per date and decision."""
    return dashboard.applications_by_day(inputs.daily_summary(spark, root))


def chart_applications_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Bar chart data: applications per region and risk level."""
    return dashboard.applications_by_region(inputs.daily_summary(spark, root))


def chart_applications_by_decision(spark: SparkSession, root: str) -> DataFrame:
    """Pie chart data: applications per decision."""
    return dashboard.applications_by_decision(inputs.daily_summary(spark, root))


def chart_credit_score_by_risk(spark: SparkSession, root: str) -> DataFrame:
    """Bar chart data: the unweighted mean of daily rounded mean scores per risk level."""
    return dashboard.credit_score_by_risk(inputs.daily_summary(spark, root))


def chart_amounts_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Bar chart data: requested and approved totals per product."""
    return dashboard.amounts_by_product(inputs.monthly_summary(spark, root))


def chart_event_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Table data: the published loan-event summary."""
    return dashboard.event_summary_table(inputs.events_summary(spark, root))


def dashboard_selection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary rows kept by each saved dashboard selection."""
    return dashboard.selection_rows(inputs.daily_summary(spark, root),
                                    inputs.dashboard_filters(spark, root))


def dashboard_selection_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decision chart values per saved selection."""
    return dashboard.selection_decisions(inputs.daily_summary(spark, root),
                                         inputs.dashboard_filters(spark, root))


def dashboard_selection_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loan-event summary rows kept by each saved selection."""
    return dashboard.selection_event_summary(inputs.events_summary(spark, root),
                                             inputs.dashboard_filters(spark, root))


# --- Loan events --------------------------------------------------------------------------


def loan_events_parsed(spark: SparkSession, root: str) -> DataFrame:
    """One row per message with its typed event fields; unusable messages all null."""
    return events.parsed_view(inputs.parsed_events(spark, root))


def loan_events_flat(spark: SparkSession, root: str) -> DataFrame:
    """One row per attached document (at least one per message)."""
    return inputs.flat_events(spark, root)


def loan_events_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows per region, risk and decision: the published summary."""
    return inputs.events_summary(spark, root)


def loan_events_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 flat rows by partition, offset and document."""
    return events.flat_preview(inputs.flat_events(spark, root))


def topic_bounded_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic present at the read, once."""
    return inputs.event_snapshot(spark, root)


def topic_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset bounds, messages, gaps and broker-time span."""
    return events.offset_ranges(inputs.event_messages(spark, root))


def loan_event_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages without a usable event, with the reason."""
    return events.bad_messages(inputs.event_snapshot(spark, root))


def republished_event_copies(spark: SparkSession, root: str) -> DataFrame:
    """Message values published more than once, and how often."""
    return events.republished_copies(inputs.event_snapshot(spark, root))


def documents_by_type_status(spark: SparkSession, root: str) -> DataFrame:
    """Documents, their messages and applications per document type and status."""
    return events.documents_by_type_status(inputs.flat_events(spark, root))


def approx_distinct_event_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and exact messages per region."""
    return events.approx_distinct_customers(
        inputs.parsed_events(spark, root, keep=(), fields=["region_code", "customer_id"]))


def loan_events_by_submission_day(spark: SparkSession, root: str) -> DataFrame:
    """Messages, applications and documents per submission date and decision."""
    return events.events_by_submission_day(inputs.parsed_events(
        spark, root, keep=(), fields=["submitted_ts", "decision_status", "application_id", "documents_count"]))


def loan_events_application_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct applications and messages per region, risk and decision."""
    return events.application_summary(inputs.parsed_events(
        spark, root, keep=(), fields=["region_code", "risk_level", "decision_status", "application_id"]))


def loan_event_json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events rebuilt as nested JSON messages."""
    return events.encode_events(inputs.parsed_events(spark, root))


def event_broker_delay(spark: SparkSession, root: str) -> DataFrame:
    """Messages reaching the broker over an hour after submission, per submission date."""
    parsed = inputs.parsed_events(spark, root, keep=("broker_ts",), fields=["submitted_ts"])
    return events.broker_delay(parsed)


def events_from_files_flat(spark: SparkSession, root: str) -> DataFrame:
    """The flat event rows the JSON-lines files will add once published."""
    return files.flat_events_from_lines(files.publishable_lines(inputs.event_files(spark, root)))


def customers_across_flows(spark: SparkSession, root: str) -> DataFrame:
    """Customers present in both clean applications and loan events, with activity counts."""
    return customers.customers_across_flows(
        inputs.clean_applications(spark, root),
        inputs.parsed_events(spark, root, keep=(), fields=["customer_id", "submitted_ts"]))


def events_vs_applications_volume(spark: SparkSession, root: str) -> DataFrame:
    """Clean applications against loan-event messages, per day and region."""
    parsed = inputs.parsed_events(spark, root, keep=(), fields=["region_code", "submitted_ts"])
    return customers.applications_and_messages(inputs.clean_applications(spark, root), parsed)
