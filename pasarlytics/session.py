"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # rank checkpoints are written per run; let Spark remove them once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WAREHOUSE_CONF = "pasarlytics.warehouse.dir"


def build_session(app_name: str = "pasarlytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps in the order tables carry no zone, so the session zone is UTC and
    all day arithmetic is exact.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local session without one gets a fresh
    private folder; a cluster session without one is a configuration error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="pasarlytics-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs maintain (order table, logs, archives).

    ``pasarlytics.warehouse.dir`` when set, else a folder in ``spark.checkpoint.dir``
    itself, not in the part of it that belongs to one session: later sessions find
    the same tables, and streams go on where they stopped.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return root.rstrip("/") + "/pasarlytics-warehouse"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
