"""Ordered computations that must not funnel all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def running_total(df: DataFrame, order: list, value: str, output: str = "running_total",
                  partitions: int | None = None) -> DataFrame:
    """Add ``output`` = sum of ``value`` over this row and all rows before it
    in the total order ``order`` (which must be unique per row), without a
    single-partition window.

    The rows are range-partitioned on ``order`` and sorted within each
    partition, then stored with ``checkpoint()`` so both passes below see the
    same partitions.  Pass one sums each partition; the per-partition totals
    (one row per partition, so their size is bounded by the partition count)
    become offsets that are broadcast back; pass two adds each partition's
    offset to the running sum within it, a window no larger than a partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    keyed = ordered.withColumn("_part", F.spark_partition_id())
    totals = keyed.groupBy("_part").agg(F.sum(value).alias("_part_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_part_total").over(before),
                                                F.lit(0)).alias("_offset"))

    value_type = df.schema[value].dataType
    out_type = value_type if not isinstance(value_type, DecimalType) else DecimalType(38, value_type.scale)
    so_far = Window.partitionBy("_part").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_local", F.sum(value).over(so_far))
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(output, (F.col("_local") + F.col("_offset")).cast(out_type))
                 .drop("_part", "_local", "_offset"))

