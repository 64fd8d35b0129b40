"""Source profiling: schemas, tables and per-column statistics.

Names and types come from the DataFrame schema (driver-side metadata); the
figures come from scanning the data, one aggregation per table that computes
every column's statistics in a single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(table_schema, table_name, row_count)`` for base tables, in order."""
    return (_union([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(schema).alias("table_schema"),
                              F.lit(name).alias("table_name"), "row_count")
                    for (schema, name), df in tables.items()])
            .orderBy("table_schema", "table_name"))


def schema_inventory(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(table_schema, table_count, row_count)`` per schema, in name order."""
    return (table_inventory(tables).groupBy("table_schema")
            .agg(F.count(F.lit(1)).alias("table_count"),
                 F.sum("row_count").cast("long").alias("row_count"))
            .orderBy("table_schema"))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_sql(expr: str, data_type) -> str:
    """SQL rendering a value as text: plain numbers with their scale, ISO
    dates, times as 'yyyy-MM-dd HH:mm:ss' plus any non-zero fraction without
    trailing zeros, and 'true'/'false'."""
    if isinstance(data_type, BooleanType):
        return f"CASE WHEN {expr} THEN 'true' WHEN NOT {expr} THEN 'false' END"
    return f"CAST({expr} AS STRING)"


def column_profile(table_name: str, df: DataFrame, approximate: bool = False,
                   rsd: float = 0.02) -> DataFrame:
    """One row per column: position, name, type, NULL count, distinct count
    (exact, or HyperLogLog++ with relative error ``rsd`` when
    ``approximate``), minimum and maximum as text.

    Counts, minima and maxima come from one aggregation over the table.
    Exact distinct counts come from one single-distinct aggregation per
    column, unioned: each branch reads only its own column from Parquet and
    de-duplicates it map-side, where a multi-column distinct aggregate would
    copy every row once per column.  The approximate form keeps one small
    sketch per column inside the main aggregation instead.  The wide
    expression lists are written as SQL text, one call each.
    """
    fields = df.schema.fields
    aggs = ["count(1) AS _rows"]
    for i, f in enumerate(fields):
        c = _q(f.name)
        aggs += [f"count({c}) AS _k{i}", f"min({c}) AS _lo{i}", f"max({c}) AS _hi{i}"]
        if approximate:
            aggs.append(f"approx_count_distinct({c}, {rsd}) AS _d{i}")
    structs = ", ".join(
        f"named_struct('ordinal_position', {i + 1}, 'column_name', {_literal(f.name)}, "
        f"'data_type', '{f.dataType.simpleString()}', 'null_count', _rows - _k{i}, "
        f"'distinct_count', {f'CAST(_d{i} AS BIGINT)' if approximate else 'CAST(NULL AS BIGINT)'}, "
        f"'min_value', {text_sql(f'_lo{i}', f.dataType)}, "
        f"'max_value', {text_sql(f'_hi{i}', f.dataType)})"
        for i, f in enumerate(fields))
    profile = df.agg(*[F.expr(a) for a in aggs]).selectExpr(
        f"{_literal(table_name)} AS table_name", f"inline(array({structs}))")
    if not approximate:
        distinct = _union([
            df.selectExpr(f"count(DISTINCT {_q(f.name)}) AS _distinct")
              .selectExpr(f"{i + 1} AS ordinal_position", "_distinct")
            for i, f in enumerate(fields)])
        profile = (profile.drop("distinct_count")
                          .join(F.broadcast(distinct), "ordinal_position")
                          .withColumnRenamed("_distinct", "distinct_count"))
    return profile.select("table_name", "ordinal_position", "column_name", "data_type",
                          "null_count", "distinct_count", "min_value", "max_value")


def profile_tables(tables: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    """Column profiles of several tables, ordered by table and position."""
    return (_union([column_profile(name, df, approximate) for name, df in tables.items()])
            .orderBy("table_name", "ordinal_position"))
