"""Result comparison between Spark and DuckDB."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from shipshape.sources.schemas import EXTRACT_SCHEMAS, LEDGER_SCHEMAS


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(seq):
    return Counter(tuple(norm(v) for v in r) for r in seq)


def duck(source_dir, sql):
    con = duckdb.connect()
    for t in [*EXTRACT_SCHEMAS, *LEDGER_SCHEMAS, "delivery_methods"]:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, source_dir, sql):
    spark_rows = df.collect()
    cols, duck_rows = duck(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; spark-only {only_spark}; "
            f"duck-only {only_duck}")
