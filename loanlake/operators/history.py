"""The decisions of loan applications over time, and the reviews they pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.events import MESSAGE_ORDER
from loanlake.operators.ordered import in_blocks, with_neighbour, with_running_totals

#: What the history keeps of each message.
MESSAGE_COLUMNS = ["application_id", *MESSAGE_ORDER, "decision_status", "customer_id", "region_code"]


def decision_versions(messages: DataFrame) -> DataFrame:
    """One row per run of successive messages of an application with the same decision.

    ``messages`` has ``MESSAGE_COLUMNS``, no message twice and no null application id. A null
    decision counts as a decision of its own. A version holds from its first message to that
    of the next one. ``revision`` counts the application's messages that the row is based on.
    """
    key = "application_id"
    blocks = in_blocks(messages.select(*MESSAGE_COLUMNS), key, MESSAGE_ORDER)
    seen = with_neighbour(blocks, key, MESSAGE_ORDER, ["decision_status"], "before", ahead=False)
    same = F.col("before").isNotNull() & F.col("before.decision_status").eqNullSafe(F.col("decision_status"))
    runs = with_running_totals(seen.withColumn("starts", F.when(same, 0).otherwise(1)).drop("before"),
                               key, MESSAGE_ORDER, {"version_no": "starts"})
    versions = runs.groupBy(key, F.col("version_no").cast("int").alias("version_no")).agg(
        F.max("decision_status").alias("decision_status"),
        F.min(F.struct(*MESSAGE_ORDER, "customer_id", "region_code")).alias("first"), F.count("*").alias("messages_count"))
    following = versions.select(key, (F.col("version_no") - 1).alias("version_no"), F.col("first.broker_ts").alias("valid_to"))
    totals = versions.groupBy(key).agg(F.sum("messages_count").alias("revision"))
    return versions.join(following, [key, "version_no"], "left").join(totals, key).select(
        key, "version_no", "decision_status", "first.customer_id", "first.region_code",
        F.col("first.broker_ts").alias("valid_from"), "valid_to", "messages_count", "revision")


def review_backlog(history: DataFrame) -> DataFrame:
    """Per day and region: manual reviews opened, closed, and waiting at the end of the day.

    Every region with a review has a row for each day from the first to the last day on
    which any version of ``history`` starts.
    """
    days = history.agg(F.to_date(F.min("valid_from")).alias("first"), F.to_date(F.max("valid_from")).alias("last")).first()
    reviews = history.where("decision_status = 'manual_review'")
    calendar = F.explode(F.sequence(F.lit(days["first"]).cast("date"), F.lit(days["last"]).cast("date")))
    quiet = reviews.select("region_code").distinct().select(calendar.alias("backlog_date"), "region_code", F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    changes = reviews.select(F.explode(F.array(
        F.struct(F.to_date("valid_from").alias("backlog_date"), "region_code", F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("valid_to").alias("backlog_date"), "region_code", F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("c"))
    daily = quiet.union(changes.select("c.*").where("backlog_date is not null")).groupBy("backlog_date", "region_code").agg(
        F.sum("opened").alias("opened_count"), F.sum("closed").alias("closed_count"))
    # One row per day: a region's window is no longer than the calendar.
    so_far = Window.partitionBy("region_code").orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("backlog_count", F.sum(F.col("opened_count") - F.col("closed_count")).over(so_far))
