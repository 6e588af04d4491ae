"""Jobs that publish several datasets at once, and repair a published release."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import applications as apps
from loanlake.operators import events
from loanlake.plans import inputs, jobs
from loanlake.session import run_dir, use_utc
from loanlake.sources.releases import Dataset, Releases

#: Datasets whose name in a release of all outputs differs from the one their job gives them.
RELEASE_NAMES = {jobs.REJECTED: "applications_rejected", jobs.CALLS_TABLE: "calls_keyed_load"}


def event_datasets(store: Releases, snapshot: DataFrame) -> dict[str, Dataset]:
    """Write the flat rows of a topic snapshot and their count summary, for the next release."""
    keys = ["msg_partition", "msg_offset"]
    flat = store.write(events.flatten_documents(events.parse_messages(snapshot), keys), jobs.EVENTS_FLAT)
    return {jobs.EVENTS_FLAT: flat,
            jobs.EVENTS_SUMMARY: store.write(events.events_summary(store.load(flat)), jobs.EVENTS_SUMMARY)}


def run_outputs_release(spark: SparkSession, applications: DataFrame, snapshot: DataFrame, call_exports: DataFrame,
                        out_root: str) -> DataFrame:
    """Write the outputs of the application, event and call jobs and publish them together.

    Readers of ``out_root`` see the earlier release until all eight datasets are complete.
    Returns one row per dataset with the number of rows read back.
    """
    use_utc(spark)
    store = Releases(spark, out_root)
    before = store.current()
    written = (jobs.application_datasets(store, applications) | event_datasets(store, snapshot)
               | jobs.call_datasets(store, call_exports))
    store.publish({RELEASE_NAMES.get(name, name): dataset for name, dataset in written.items()}, before)
    store.remove_unused()
    return rows_by_dataset(store)


def rows_by_dataset(store: Releases) -> DataFrame:
    """dataset, rows_count: the rows of each dataset of the newest release."""
    counts = [store.load(d).agg(F.lit(name).alias("dataset"), F.count("*").alias("rows_count"))
              for name, d in store.current().datasets.items()]
    return reduce(DataFrame.unionByName, counts)


def outputs_release_job(spark: SparkSession, root: str) -> DataFrame:
    """All outputs of the three jobs over the landed tables, as one release."""
    return run_outputs_release(spark, inputs.raw_applications(spark, root), inputs.event_snapshot(spark, root),
                               inputs.raw_calls(spark, root), run_dir(spark, "outputs_release_job"))


# --- Repair of a published release --------------------------------------------------------

QUARANTINE, SUMS = "applications_quarantine", "applications_daily_sums"


def publish_applications(spark: SparkSession, raw: DataFrame, out_root: str) -> Releases:
    """Publish clean rows, quarantine and both summaries of intake lines so that they can be repaired.

    Clean and quarantined rows carry their file and line, and repeated rows are kept. The
    exact daily sums, which both summaries are made from, belong to the release.
    """
    store = Releases(spark, out_root)
    before = store.current()
    clean, refused = store.write_split(apps.enriched_from_raw(raw, keep_lineage=True), apps.is_valid(), jobs.CLEAN)
    sums = store.write(apps.group_sums(store.load(clean)), SUMS)
    store.publish({jobs.CLEAN: clean, QUARANTINE: refused} | summary_datasets(store, sums), before)
    return store


def summary_datasets(store: Releases, sums: Dataset) -> dict[str, Dataset]:
    exact = store.load(sums)
    return {SUMS: sums, jobs.DAILY: store.write(apps.daily_from_sums(exact), jobs.DAILY),
            jobs.MONTHLY: store.write(apps.monthly_from_sums(exact), jobs.MONTHLY)}


def repair_times(store: Releases) -> DataFrame:
    """Move quarantined rows whose event time can be read after all to the clean rows.

    One new release holds the longer clean dataset, the shorter quarantine and the summaries
    with the recovered rows added: clean rows are not read again, and no row is lost or
    counted twice whenever the run stops. Returns the recovered rows; a second run finds none.
    """
    now = store.current()
    recovered, left = store.write_split(apps.with_repaired_times(store.load(now.datasets[QUARANTINE])), apps.is_valid(), jobs.CLEAN)
    clean = now.datasets[jobs.CLEAN]
    added = apps.group_sums(store.load(recovered))
    sums = store.write(apps.merged_sums(store.load(now.datasets[SUMS]).unionByName(added)), SUMS)
    store.publish(now.datasets | {jobs.CLEAN: replace(clean, folders=(*clean.folders, *recovered.folders)), QUARANTINE: left}
                  | summary_datasets(store, sums), now)
    return store.load(recovered)


def quarantine_time_repair(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed applications, repair their event times, and return the recovered rows."""
    store = publish_applications(spark, inputs.raw_applications(spark, root), run_dir(spark, "quarantine_time_repair"))
    return repair_times(store)
