"""Sets of integer ids in blocks of 64 neighbours.

An id's block is one row and its place there one bit of a long.  Ids are given
out in order, so the ids of recent rows, or those that an audit finds, fill few
blocks, and a set of them is small enough to meet a large table without a
shuffle of the table.  Scattered ids take one block each, which is as right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_of(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), 6)


def bit_of(key: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.col(key).cast("long").bitwiseAND(63).cast("int"))


def store_ids(ids: DataFrame, path: str) -> DataFrame:
    """Store the ids in the one column of ``ids`` and return their blocks.

    Spark knows the size of stored blocks before it plans a join with them.
    """
    key = ids.columns[0]
    ids.where(F.col(key).isNotNull()).groupBy(block_of(key).alias("id_block")) \
        .agg(F.bit_or(bit_of(key)).alias("id_bits")).write.mode("overwrite").parquet(path)
    return ids.sparkSession.read.schema("id_block bigint, id_bits bigint").parquet(path)


def rows_with_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the stored ``ids``."""
    return df.join(ids.select("id_block", "id_bits"), (block_of(key) == F.col("id_block"))
                   & (F.col("id_bits").bitwiseAND(bit_of(key)) != 0), "left_semi")
