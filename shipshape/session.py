"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions and
# coalesces small shuffle partitions towards the advisory size; scans split
# files into pieces of the same size, so a task's input and its shuffle
# output both stay well inside executor memory.  ANSI mode turns overflow
# into an error instead of a silent wrap or NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs build wide plans from Python; skip capturing a Python call site for
    # every DataFrame call (a debugging aid that costs a stack walk each).
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (one row per order line or invoice) lives off-heap in
    # RocksDB and checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shipshape",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied.

    ``shuffle_partitions`` is the initial shuffle width; size it to the
    largest shuffle (input bytes / 256 MB) and let adaptive execution
    coalesce the smaller ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state (checkpoints, staged tables, stream
    progress) write below it, so every executor and a restarted driver can
    read it back.  The setting belongs to the cluster; this function never
    invents a local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that store state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job_name: str, run_id: str | None = None) -> str:
    """A folder for one job below the shared folder.

    With ``run_id`` the folder is stable, so a rerun replaces what an earlier
    run stored; without it each call gets a fresh folder.
    """
    base = shared_dir(spark).rstrip("/")
    return os.path.join(base, "shipshape", job_name, run_id or uuid.uuid4().hex)


def stable_run_id(*parts: str) -> str:
    """A folder name fixed by its inputs (say, the source folder and the
    layout version of a job's state), so a rerun resumes in the same place
    and a different source or layout never does."""
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]
