"""Tables stored in buckets by a key, so that joins on it need no shuffle.

Spark keeps the bucketing of a table in its catalog, not in the files.  A
table stored here is registered under a name derived from its folder, and
``bucketed_table`` registers it again in a later session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _table_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:20]}"


def store_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` at the new folder ``path`` in ``buckets`` sorted buckets by
    ``key``, one file each, and return it as a table."""
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
        .option("path", path).saveAsTable(_table_name(path))
    return df.sparkSession.table(_table_name(path))


def bucketed_table(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """A table that ``store_bucketed`` stored, maybe in another session."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{c}` {kind}" for c, kind in spark.read.parquet(path).dtypes)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`)"
                  f" SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
