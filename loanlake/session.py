"""Session helpers: a UTC session, and a shared working folder for outputs and state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Times are read and written in UTC so that dates and
#: month labels do not depend on where the driver runs.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    # Of a name that a JSON object repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (the quarantine's de-duplication keys, running counts) lives in
    # RocksDB on local disk with its checkpoints in the shared folder, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "loanlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and format times in UTC, and read JSON as the jobs do (idempotent)."""
    for name in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(name, None) != SESSION_DEFAULTS[name]:
            spark.conf.set(name, SESSION_DEFAULTS[name])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, streaming checkpoints and lineage cuts go below it, so they survive the
    loss of any executor. Only a local-mode session without the setting gets a fresh
    scratch folder of its own (as in tests); a cluster must configure the setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (remote clients)
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    current = current or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loanlake jobs")
    local = tempfile.mkdtemp(prefix="loanlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/loanlake-runs/{job}/{uuid.uuid4().hex}"

