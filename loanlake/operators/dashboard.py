"""Dashboard datasets: the six charts, the selectors and saved selections.

Charts read the published summaries, never the detail rows. A saved selection holds up
to four value lists (region, product, risk, decision) and an inclusive date range:

* a null or empty list is no selector; otherwise a value must equal a list element
  exactly, and a null value never passes;
* a null date bound is open, and a reversed range passes nothing;
* selectors combine with AND and are applied before any aggregation.

Applying every selection to a summary is an equi-join on the region: each selection is
listed once per region it names, or once as open, and each summary row is offered under its
region and as open. The other lists are tested on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Selector list column -> summary column it selects.
DAILY_SELECTORS = [("regions", "region_code"), ("products", "product_type"),
                   ("risks", "risk_level"), ("decisions", "decision_status")]
EVENT_SELECTORS = [("regions", "region_code"), ("risks", "risk_level"),
                   ("decisions", "decision_status")]


# --- Charts -------------------------------------------------------------------------------

def applications_by_day(daily: DataFrame) -> DataFrame:
    """Line chart: applications per event date and decision."""
    return daily.groupBy("event_date", "decision_status").agg(
        F.sum("applications_count").alias("applications_count"))


def applications_by_region(daily: DataFrame) -> DataFrame:
    """Bar chart: applications per region and risk level (region text not normalised)."""
    return daily.groupBy("region_code", "risk_level").agg(
        F.sum("applications_count").alias("applications_count"))


def applications_by_decision(daily: DataFrame) -> DataFrame:
    """Pie chart: applications per decision status, unknown and null included."""
    return daily.groupBy("decision_status").agg(
        F.sum("applications_count").alias("applications_count"))


def credit_score_by_risk(daily: DataFrame) -> DataFrame:
    """Bar chart: the unweighted mean of the daily rounded mean scores per risk level.

    This is deliberately not the mean over applications: each summary row counts once.
    """
    from loanlake.functions import mean_of_rounded_means
    return daily.groupBy("risk_level").agg(
        mean_of_rounded_means("avg_credit_score").alias("avg_credit_score"))


def amounts_by_product(monthly: DataFrame) -> DataFrame:
    """Bar chart: requested and approved totals per product, from the monthly summary."""
    return monthly.groupBy("product_type").agg(
        F.sum("requested_amount_sum").alias("requested_amount_sum"),
        F.sum("approved_amount_sum").alias("approved_amount_sum"))


def event_summary_table(summary: DataFrame) -> DataFrame:
    """Table: the published event summary's four columns, unchanged."""
    return summary.select("region_code", "risk_level", "decision_status", "count")


def selector_values(daily: DataFrame) -> DataFrame:
    """Values offered by the five selectors: one row per (selector, value), the date
    selector as its first and last date."""
    dims = [("region", "region_code"), ("product", "product_type"), ("risk", "risk_level"),
            ("decision", "decision_status")]
    values = daily.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("selector"), F.col(col).alias("value")) for name, col in dims
    ])).alias("s")).select("s.*").filter(F.col("value").isNotNull()).distinct()
    dates = daily.agg(F.min("event_date").cast("string").alias("date_from"),
                      F.max("event_date").cast("string").alias("date_to"))
    date_rows = dates.select(F.explode(F.array(
        F.struct(F.lit("date_from").alias("selector"), F.col("date_from").alias("value")),
        F.struct(F.lit("date_to").alias("selector"), F.col("date_to").alias("value")),
    )).alias("s")).select("s.*")
    return values.unionByName(date_rows)


# --- Saved selections ---------------------------------------------------------------------

def _no_selector(values: Column) -> Column:
    return values.isNull() | (F.size(values) == 0)


def apply_selections(summary: DataFrame, filters: DataFrame,
                     selectors: list[tuple[str, str]], with_dates: bool) -> DataFrame:
    """(filter_id, summary row) for every summary row each saved selection keeps.

    The first of ``selectors`` is the one joined on.
    """
    (first, first_column), *others = selectors
    named = F.transform(F.array_distinct(F.filter(first, lambda v: v.isNotNull())),
                        lambda v: F.struct(F.lit(False).alias("_open"), v.alias("_value")))
    as_open = F.array(F.struct(F.lit(True).alias("_open"), F.lit("").alias("_value")))
    dates = ["date_from", "date_to"] if with_dates else []
    chosen = filters.select("filter_id", *[lst for lst, _ in others], *dates,
                            F.inline(F.when(_no_selector(F.col(first)), as_open).otherwise(named)))
    offered = summary.select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("_open"), F.col(first_column).alias("_value")),
        F.struct(F.lit(True).alias("_open"), F.lit("").alias("_value")))))
    joined = offered.join(chosen, ["_open", "_value"])
    for lst, column in others:
        joined = joined.filter(_no_selector(F.col(lst)) | F.array_contains(lst, F.col(column)))
    if with_dates:
        d = F.col("event_date")
        joined = joined.filter((F.col("date_from").isNull() | (d >= F.col("date_from")))
                               & (F.col("date_to").isNull() | (d <= F.col("date_to"))))
    return joined.select("filter_id", *summary.columns)


def selection_rows(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Daily summary rows kept by each saved selection, with its ``filter_id``."""
    return apply_selections(daily, filters, DAILY_SELECTORS, with_dates=True)


def selection_decisions(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Decision chart values per saved selection, over the summary rows it keeps."""
    return (selection_rows(daily, filters).groupBy("filter_id", "decision_status")
            .agg(F.sum("applications_count").alias("applications_count")))


def selection_event_summary(summary: DataFrame, filters: DataFrame) -> DataFrame:
    """Event summary rows kept by each saved selection; products and dates are skipped
    because the event summary has no such columns."""
    return apply_selections(event_summary_table(summary), filters, EVENT_SELECTORS, with_dates=False)


#: Selector name -> summary column it filters.
SELECTOR_COLUMNS = {"regions": "region_code", "products": "product_type", "risks": "risk_level",
                    "decisions": "decision_status"}


def apply_selectors(summary: DataFrame, regions=None, products=None, risks=None, decisions=None,
                    date_from=None, date_to=None) -> DataFrame:
    """Filter one summary by one selection, before any aggregation.

    A list selector keeps rows whose value equals one of its elements exactly (an empty
    or missing list is no selector; a null value never passes); the dates bound
    ``event_date`` inclusively. A selector whose column the summary lacks is skipped
    (the monthly summary has no risk, decision or date; the event summary no product or
    date).
    """
    out = summary
    for name, values in (("regions", regions), ("products", products), ("risks", risks),
                         ("decisions", decisions)):
        col = SELECTOR_COLUMNS[name]
        if values and col in summary.columns:
            out = out.filter(F.col(col).isin([v for v in values if v is not None]))
    if "event_date" in summary.columns:
        if date_from is not None:
            out = out.filter(F.col("event_date") >= F.lit(date_from))
        if date_to is not None:
            out = out.filter(F.col("event_date") <= F.lit(date_to))
    return out
