"""Schema-checked extract readers and reduction to current rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipshape.sources.schemas import EXTRACT_SCHEMAS, LEDGER_SCHEMAS, VERSIONED_TABLES, key_column


class SchemaMismatch(ValueError):
    """An extract's stored schema differs from its declared schema."""


def _type_map(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def read_extract(spark: SparkSession, source_dir: str, table: str,
                 check: bool = True) -> DataFrame:
    """Read one extract ``<source_dir>/<table>.parquet`` with its declared schema.

    The stored schema is compared by name and type with the declaration (a
    footer read, no data scan) and any difference raises ``SchemaMismatch``;
    nullability is not compared because Parquet writers differ on it.  On a
    match the stored schema is the declared one, so the files are listed
    once.
    """
    declared = EXTRACT_SCHEMAS.get(table) or LEDGER_SCHEMAS[table]
    path = os.path.join(source_dir, f"{table}.parquet")
    if not check:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    stored, wanted = _type_map(df.schema), _type_map(declared)
    if stored != wanted:
        missing = sorted(set(wanted) - set(stored))
        extra = sorted(set(stored) - set(wanted))
        changed = sorted(c for c in set(wanted) & set(stored) if wanted[c] != stored[c])
        raise SchemaMismatch(
            f"{table}: missing {missing}, unexpected {extra}, retyped {changed}")
    if df.columns != declared.names:
        df = df.select(*declared.names)
    return df


def latest_per_key(df: DataFrame, key: str | list[str],
                   version_col: str = "last_edited_when") -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Rows equal in key and version are exact copies of one another, so any one
    of them is the answer.  ``row_number() = 1`` lets Spark insert a partial
    group limit before the shuffle, so each key ships at most one row per
    input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(order))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def current_rows(df: DataFrame, table: str) -> DataFrame:
    """Current state of an extract: latest version per key for versioned
    extracts, the rows as they are for the others (keyed once by promise)."""
    if table in VERSIONED_TABLES:
        return latest_per_key(df, key_column(table))
    return df


class Sources:
    """Lazily read extracts of one source folder, each read at most once.

    ``raw(name)`` is the extract as delivered; ``current(name)`` is its
    current state (see ``current_rows``).
    """

    def __init__(self, spark: SparkSession, source_dir: str, check: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.check = check
        self._raw: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_extract(self.spark, self.source_dir, table, self.check)
        return self._raw[table]

    def current(self, table: str) -> DataFrame:
        return current_rows(self.raw(table), table)

    def all_raw(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in EXTRACT_SCHEMAS}
