"""Streaming intake of extract versions into a current-state table.

Versions can repeat, arrive late, or arrive after a newer version of the
same row.  Each micro-batch is stored as it came, as one slice of the table;
nothing is kept in streaming state.  A slice is written with overwrite, so a
batch replayed after a failure rewrites the same slice.  Readers take the
version with the latest edit time per key.  Compaction stores the current
state as a snapshot, after which readers combine it with newer slices only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.sources.extracts import latest_per_key
from shipshape.sources.schemas import EXTRACT_SCHEMAS, key_column
from shipshape.streaming.sources import run, stream_extract, table_exists


def store_slice(table_path: str, batch: DataFrame, batch_id: int) -> None:
    """Store one micro-batch as its slice of the table."""
    batch.write.mode("overwrite").parquet(
        os.path.join(table_path, "slices", f"batch_id={batch_id}"))


def latest_snapshot(spark: SparkSession, table_path: str):
    """Batch id covered by the newest compacted snapshot, or None."""
    snapshots = os.path.join(table_path, "_snapshots")
    if not table_exists(spark, snapshots):
        return None
    return spark.read.parquet(snapshots).select(F.max("upto")).first()[0]


def read_current_state(spark: SparkSession, table_path: str, key: str) -> DataFrame:
    """The current-state table: per key, the latest version stored.

    With a compacted snapshot, only the snapshot and the slices written
    after it are read (the batch id is the slices' partition column, so the
    older slices are pruned before any file is opened).
    """
    slices = spark.read.parquet(os.path.join(table_path, "slices"))
    upto = latest_snapshot(spark, table_path)
    if upto is not None:
        snapshot = spark.read.parquet(os.path.join(table_path, "_snapshots", f"upto={upto}"))
        slices = slices.where(F.col("batch_id") > upto).unionByName(
            snapshot.withColumn("batch_id", F.lit(upto).cast(slices.schema["batch_id"].dataType)))
    return latest_per_key(slices.drop("batch_id"), key)


def compact_current_state(spark: SparkSession, table_path: str, key: str) -> int | None:
    """Store the current state as a snapshot covering every slice written so
    far; later reads start from it.  Run between stream runs (all batches
    committed).  Returns the batch id covered, or None when there is nothing
    to compact.  Slices are left in place; readers prune them."""
    slices = os.path.join(table_path, "slices")
    if not table_exists(spark, slices):
        return None
    upto = spark.read.parquet(slices).select(F.max("batch_id")).first()[0]
    if upto is None or upto == latest_snapshot(spark, table_path):
        return upto
    current = read_current_state(spark, table_path, key)
    current.write.mode("overwrite").parquet(
        os.path.join(table_path, "_snapshots", f"upto={upto}"))
    return upto


def run_intake(spark: SparkSession, table: str, location: str, target: str,
               max_files_per_trigger: int | None = None, every: str | None = None):
    """Keep a versioned extract current: process every file of ``table``
    available now, then stop; calling it again later picks up only files
    that arrived since.  With ``every`` (say '1 minute') the query keeps
    running on that schedule and is returned instead."""
    path = os.path.join(target, "current")
    query = (stream_extract(spark, table, location, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: store_slice(path, batch, batch_id))
             .option("checkpointLocation", os.path.join(target, "_checkpoint")))
    return run(query, every)


def run_order_line_intake(spark: SparkSession, location: str, target: str,
                          max_files_per_trigger: int | None = None,
                          every: str | None = None):
    """Order-line intake (see ``run_intake``)."""
    return run_intake(spark, "order_lines", location, target, max_files_per_trigger, every)


def compact_intake(spark: SparkSession, table: str, target: str) -> int | None:
    return compact_current_state(spark, os.path.join(target, "current"), key_column(table))


def current_state(spark: SparkSession, table: str, target: str) -> DataFrame:
    """The intake's current-state table with the extract's columns."""
    columns = [f.name for f in EXTRACT_SCHEMAS[table].fields]
    return read_current_state(spark, os.path.join(target, "current"), key_column(table)) \
        .select(*columns)


def compact_order_lines(spark: SparkSession, target: str) -> int | None:
    return compact_intake(spark, "order_lines", target)


def order_line_current_state(spark: SparkSession, target: str) -> DataFrame:
    return current_state(spark, "order_lines", target)
