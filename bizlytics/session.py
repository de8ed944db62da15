"""Spark session settings the library relies on, and the shared work folder.

Every report compares dates, rounds money and ranks rows, so the session pins
the time zone to UTC and turns on ANSI arithmetic (overflow raises instead of
wrapping). Adaptive execution is on so that Spark re-plans joins from real
sizes at run time (broadcasting a side only when it turns out small) and
splits skewed shuffle partitions, which matters for hot meals and corporate
accounts in the delivery data.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job expects; a cluster may override the sizing ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed intermediates (merges, tables read by several passes) are
    # removed from the shared folder once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state lives in RocksDB on local disk and is snapshotted into
    # the checkpoint, so large state does not sit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "bizlytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128 MB at the target scale; adaptive execution coalesces small
    ones, so erring high is cheaper than erring low.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``setCheckpointDir``); it must be visible to every executor. Only a
    local session without one gets a fresh private folder, so that examples
    and tests run out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="bizlytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes for itself."""
    # Below the checkpoint folder as configured: Spark itself adds a new random
    # folder to it in every application, where no later run would find anything.
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts)


def job_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder below the shared work folder for one job reading one source
    folder: its checkpoints and output tables live there, so a rerun on the
    same source resumes or replaces, and other sources never mix in."""
    # Local paths are made absolute; URIs (s3a://, hdfs://, file:...) are kept.
    key = source if "://" in source or source.startswith("file:") else os.path.abspath(source)
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return work_path(spark, "jobs", job, digest)
