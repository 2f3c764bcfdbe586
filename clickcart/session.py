"""Spark session settings and shared storage locations.

The settings below matter for correctness (a fixed session zone, zone-less
timestamps read as such) and for scale (adaptive execution, size-checked
broadcasts, skew handling, partition sizes, stream state off the heap).
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Session settings the library relies on.  The time zone keeps truncation of
# zone-less timestamps stable; the adaptive settings let Spark re-plan joins
# and coalesce shuffle partitions from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Scan splits and post-shuffle partitions sized for large inputs; adaptive
    # execution coalesces small shuffle partitions towards the advisory size.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Stream state (one entry per session) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "clickcart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, so that
    tests and single-machine runs work; a cluster without the setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="clickcart-ckpt-")
        sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[app] = folder
    return _LOCAL_ROOTS[app]


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, for a job's written tables."""
    return "/".join([checkpoint_root(spark), *parts])


def new_run_id() -> str:
    """A unique id for one run of a job; later runs sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
