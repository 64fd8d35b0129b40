"""Jobs that store tables: the audited warehouse publish, the staging of
current-state extracts, and the incremental refresh of the fact."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from shipshape.operators import quality as Q
from shipshape.operators.table_rules import WAREHOUSE_RULES, WAREHOUSE_KEYS
from shipshape.operators.dimensions import DIM_DATE_NARROW, dim_date, dim_delivery_method
from shipshape.operators.facts import FACT_COLUMNS, fact_orders, narrow_fact, scored_lines
from shipshape.operators.id_blocks import bit_of, block_of, rows_with_ids, store_ids
from shipshape.operators.reporting import (line_totals, otif_scorecard_of_totals, summed_totals,
                                           totals_of_each_line)
from shipshape.plans import common as C
from shipshape.session import job_dir, stable_run_id
from shipshape.sources.buckets import store_bucketed
from shipshape.sources.extracts import latest_per_key, read_extract
from shipshape.sources.schemas import EXTRACT_SCHEMAS, key_column

DECLARED_RELATIONS = ("customer", "stock_item", "order_date", "expected_date")


class AuditFailed(RuntimeError):
    """A warehouse audit found violations; nothing was written.

    ``counts`` has the number of findings and of rows by audit and subject;
    ``findings`` is the DataFrame of all of them.
    """

    def __init__(self, counts: list, findings: DataFrame):
        self.counts, self.findings = counts, findings
        super().__init__("audit violations, nothing written: " + "; ".join(
            f"{c.audit} of {c.subject}: {c.finding_count} findings in {c.row_count} rows"
            for c in counts))


def warehouse_audits(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """All publish audits as one DataFrame of findings ``(audit, table_or_relation,
    column_or_key, detail)``: keys, declared references and column rules.
    The key audit stores an intermediate result below the new ``folder``."""
    keys = Q.primary_key_violations({t: tables[t] for t in WAREHOUSE_KEYS}, WAREHOUSE_KEYS,
                                    mostly_unique={"fact_orders"}, folder=folder) \
        .select(F.lit("key").alias("audit"), F.col("table_name").alias("subject"),
                F.col("key_value").cast("string").alias("item"),
                F.col("row_count").alias("row_count"))
    refs = Q.foreign_key_violations(tables["fact_orders"], tables["dim_customer"],
                                    tables["dim_stock_item"], tables["dim_date"],
                                    tables["dim_people"], DECLARED_RELATIONS) \
        .select(F.lit("reference").alias("audit"), F.col("relation").alias("subject"),
                F.col("key_value").cast("string").alias("item"), "row_count")
    cols = reduce(lambda a, b: a.unionByName(b), [
        Q.column_violations(t, tables[t], WAREHOUSE_RULES[t]) for t in WAREHOUSE_RULES]) \
        .select(F.concat(F.lit("column:"), F.col("rule")).alias("audit"),
                F.col("table_name").alias("subject"), F.col("column_name").alias("item"),
                "row_count")
    return keys.unionByName(refs).unionByName(cols)


def publish_warehouse(spark: SparkSession, source_dir: str, target: str | None = None,
                      start: str = C.CALENDAR_START, end: str = C.CALENDAR_END,
                      fact_by_month: bool = False,
                      delivery_methods: DataFrame | None = None) -> DataFrame:
    """Build the calendar, customer, stock item and people dimensions and the
    fact; audit them all; store them only if every audit is clean.

    The scored fact is checkpointed once, so the audits and the write read the
    same rows.  Audits run on the values before any narrowing cast, so an
    overflow is reported rather than raised.  All tables go to a new run
    folder below ``target``; the last step names that run as the published
    one, so readers (``published_table``) see either all earlier tables or all
    new ones.  With ``fact_by_month`` the fact is stored partitioned by
    ``order_month`` (yyyyMM).  ``delivery_methods``, if given, is stored as one
    more dimension.  Returns the row counts of the stored tables.
    """
    src = C.sources(spark, source_dir)
    target = target or job_dir(spark, "publish_warehouse", stable_run_id(source_dir))
    C.ensure_checkpoint_dir(spark)
    scored = scored_lines(src.raw("order_lines"), src.raw("sales_orders"), src.raw("invoices")) \
        .select(*FACT_COLUMNS).checkpoint()
    wide = {
        "dim_date": dim_date(spark, start, end, narrow=False),
        "dim_customer": C.customers_dim(src),
        "dim_stock_item": C.items_dim(src),
        "dim_people": C.people_dim(src),
        "fact_orders": scored,
    }
    findings = warehouse_audits(wide, job_dir(spark, "publish_warehouse"))
    counts = findings.groupBy("audit", "subject").agg(
        F.count("*").alias("finding_count"), F.sum("row_count").alias("row_count")) \
        .orderBy("audit", "subject").collect()  # one row per rule and table at most
    if counts:
        raise AuditFailed(counts, findings)
    stored = dict(wide, fact_orders=narrow_fact(scored), dim_date=wide["dim_date"].select(*[
        F.col(c).cast(DIM_DATE_NARROW[c]).alias(c) if c in DIM_DATE_NARROW else F.col(c)
        for c in wide["dim_date"].columns]))
    if delivery_methods is not None:
        stored["dim_delivery_method"] = dim_delivery_method(delivery_methods)
    run = uuid.uuid4().hex
    for name, df in stored.items():
        path = os.path.join(target, "runs", run, name)
        if name == "fact_orders" and fact_by_month:
            _with_month(df).hint("rebalance", "order_month") \
                .write.partitionBy("order_month").parquet(path)
        else:
            df.write.parquet(path)
    last = _published_run(spark, target)
    spark.range(1).select(F.lit(last.number + 1 if last else 1).cast("long").alias("number"),
                          F.lit(run).alias("run")) \
        .write.mode("append").json(os.path.join(target, "published"))
    return reduce(lambda a, b: a.unionByName(b), [
        spark.read.parquet(os.path.join(target, "runs", run, name))
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                          "row_count") for name in stored])


def _published_run(spark: SparkSession, target: str):
    """Number and folder of the latest published run, or None."""
    try:
        return spark.read.schema("number bigint, run string") \
            .json(os.path.join(target, "published")).orderBy(F.desc("number")).first()
    except AnalysisException:
        return None


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the warehouse published last below ``target``."""
    run = _published_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no warehouse is published below {target}")
    return spark.read.parquet(os.path.join(target, "runs", run.run, name))


def _current_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the latest version, ties broken by every
    other column so a rerun picks the same row."""
    from pyspark.sql import Window
    others = [F.col(c).desc_nulls_last() for c in df.columns
              if c not in (key, "last_edited_when")]
    order = ([F.col("last_edited_when").desc_nulls_last()] if "last_edited_when" in df.columns
             else []) + others
    w = Window.partitionBy(key).orderBy(*order)
    return (df.where(F.col(key).isNotNull())
              .withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def stage_source_extracts(spark: SparkSession, source_dir: str,
                          target: str | None = None) -> DataFrame:
    """Read the twelve extracts with their declared schemas (a mismatch
    raises), keep the current row per key, set rows with a NULL key aside,
    and store ``target/current/<table>`` and ``target/quarantine/<table>``,
    replacing earlier runs.

    Returns per table the rows read and the invalid rows (one map-side count
    over the extract) and the current rows, counted from the stored table --
    one row per non-NULL key by construction -- so no key is shuffled twice.
    """
    target = target or job_dir(spark, "stage_source_extracts", stable_run_id(source_dir))
    stats = []
    for table in EXTRACT_SCHEMAS:
        raw = read_extract(spark, source_dir, table)
        key = key_column(table)
        current_path = os.path.join(target, "current", table)
        _current_by_key(raw, key).write.mode("overwrite").parquet(current_path)
        raw.where(F.col(key).isNull()).write.mode("overwrite").parquet(
            os.path.join(target, "quarantine", table))
        current = spark.read.parquet(current_path).select(F.count(F.lit(1))).scalar()
        stats.append(raw.agg(F.count(F.lit(1)).alias("rows_read"),
                             F.count_if(F.col(key).isNull()).alias("rows_invalid"))
                        .select(F.lit(table).alias("table_name"), "rows_read",
                                current.alias("rows_current"), "rows_invalid"))
    return reduce(lambda a, b: a.unionByName(b), stats)


ORDER_TABLES = ("order_lines", "sales_orders", "invoices")


def stage_order_buckets(spark: SparkSession, source_dir: str, target: str | None = None,
                        buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the current order lines, orders and current invoices in the same
    number of buckets by ``order_id``, and return them by name.

    Each goes through one shuffle here; every later join of them on
    ``order_id`` needs none, however often the fact and its reports are built.
    ``target`` must be new (default: a fresh folder below the shared one);
    ``buckets`` defaults to the session's shuffle partitions, and a bucket
    should fit a task.
    """
    src = C.sources(spark, source_dir)
    target = target or job_dir(spark, "stage_order_buckets")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {name: store_bucketed(src.current(name), os.path.join(target, name), "order_id", buckets)
            for name in ORDER_TABLES}


def fact_from_order_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact, built from freshly staged order buckets: joined bucket by
    bucket, without a shuffle after the staging."""
    return fact_orders(**stage_order_buckets(spark, source_dir), reduce_versions=False)


# --- incremental fact refresh ---------------------------------------------------

# What the refresh keeps of each table: its key and what the fact needs.
_STATE_TABLES = {
    "order_lines": ("order_line_id", "order_id", "stock_item_id", "quantity", "picked_quantity",
                    "unit_price", "last_edited_when"),
    "invoices": ("invoice_id", "order_id", "confirmed_delivery_time", "last_edited_when"),
    "sales_orders": ("order_id", "customer_id", "salesperson_person_id", "picked_by_person_id",
                     "order_date", "expected_delivery_date", "last_edited_when"),
}

# Layout version of the refresh's stored state, fact and marks.
REFRESH_LAYOUT = "5"
# What the kept totals are grouped by: enough for every scorecard.
TOTAL_KEYS = ("order_date_key", "customer_id", "stock_item_id", "salesperson_person_id",
              "picked_by_person_id")


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("order_month",
                           F.call_function("div", F.col("order_date_key"), F.lit(100)).cast("int"))


def _last_mark(spark: SparkSession, root: str):
    """The latest finished merge with the highest edit time of each table."""
    schema = "merge bigint, " + ", ".join(f"{t} string" for t in _STATE_TABLES)
    try:
        return spark.read.schema(schema).json(os.path.join(root, "marks")) \
            .orderBy(F.desc("merge")).first()
    except AnalysisException:
        return None


def _slices(spark: SparkSession, root: str, name: str, schema: str, merge: int) -> DataFrame:
    """What the merges up to ``merge`` stored under ``name``."""
    return spark.read.schema(f"{schema}, merge bigint").parquet(os.path.join(root, name)) \
        .where(F.col("merge") <= merge)


def _schema_text(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _merge(spark: SparkSession, src, root: str, merge: int, mark, cutoff: str | None) -> bool:
    """Merge the rows that no earlier merge has, and say whether there were any.

    The new rows of each table are appended to its state.  The first merge
    scores them all.  In later ones, orders that a new row names, or that an
    earlier version of it named, are scored again from the state; their fact
    rows replace those of earlier merges.  The mark is written last: until then
    readers ignore what this merge stored, and a repeated merge overwrites it.
    """
    def folder(*name: str) -> str:
        return os.path.join(root, *name, f"merge={merge}")

    highest, new, state = {}, {}, {}
    for name, (key, *others) in _STATE_TABLES.items():
        edited, rows = F.col("last_edited_when"), src.raw(name).select(key, *others)
        if cutoff is not None:
            rows = rows.where(edited < F.lit(cutoff).cast("timestamp_ntz"))
        seen = mark and mark[name] and F.lit(mark[name]).cast("timestamp_ntz")
        schema = _schema_text(rows)
        if seen is not None:
            # Rows edited at the very mark may have arrived after it was set.
            known = _slices(spark, root, f"state/{name}", schema, merge - 1) \
                .where(edited == seen).select(key)
            rows = rows.where(edited > seen).unionByName(
                rows.where(edited == seen).join(known, key, "left_anti")
                .select(*rows.columns))
        rows.write.mode("overwrite").parquet(folder("state", name))
        state[name] = _slices(spark, root, f"state/{name}", schema, merge)
        new[name] = state[name].where(F.col("merge") == merge)
        highest[name] = new[name].agg(F.max("last_edited_when")).first()[0]
    if merge > 0 and not any(highest.values()):
        return False
    touched, current = [], {}
    for name, (key, *_) in _STATE_TABLES.items():
        if mark is None:
            current[name] = latest_per_key(new[name].drop("merge").where(F.col(key).isNotNull()), key)
        else:
            keys = store_ids(new[name].select(key), folder("changed", name))
            touched.append(rows_with_ids(state[name], key, keys).select("order_id"))
    orders = store_ids(reduce(lambda a, b: a.unionByName(b), touched) if touched
                       else spark.range(0).withColumnRenamed("id", "order_id"), folder("touched"))
    if mark is not None:
        for name, (key, *_) in _STATE_TABLES.items():
            # Every version of a row that ever named one of the orders, since the
            # latest may name another.
            keys = store_ids(rows_with_ids(state[name], "order_id", orders).select(key),
                             folder("involved", name))
            current[name] = rows_with_ids(latest_per_key(
                rows_with_ids(state[name].drop("merge"), key, keys), key), "order_id", orders)
    path = folder("fact")
    narrow_fact(scored_lines(current["order_lines"], current["sales_orders"], current["invoices"],
                             reduce_versions=False)).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    if mark is None:
        totals = totals_of_each_line(scored, TOTAL_KEYS)
    else:
        totals = line_totals(scored, TOTAL_KEYS)
        # The merge takes back what the orders' earlier fact rows added.
        before = line_totals(rows_with_ids(read_refreshed_fact(spark, root), "order_id", orders),
                             TOTAL_KEYS)
        sums = [c for c in totals.columns if c not in TOTAL_KEYS]
        totals = summed_totals(totals.unionByName(before.withColumns(
            {c: (-F.col(c)).cast(before.schema[c].dataType) for c in sums})), TOTAL_KEYS) \
            .where(" or ".join(f"{c} != 0" for c in sums))
    totals.write.mode("overwrite").parquet(folder("totals"))
    marks = {name: str(highest[name]) if highest[name] else mark and mark[name]
             for name in _STATE_TABLES}
    spark.range(1).select(F.lit(merge).cast("long").alias("merge"), *[
        F.lit(at).cast("string").alias(name)
        for name, at in marks.items()]).write.mode("append").json(os.path.join(root, "marks"))
    return True


def read_refreshed_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the last finished merge: of each order the rows of the
    latest merge that scored it."""
    merge = _last_mark(spark, root).merge
    fact = spark.read.parquet(os.path.join(root, "fact")).where(F.col("merge") <= merge)
    touched = _slices(spark, root, "touched", "id_block bigint, id_bits bigint", merge) \
        .groupBy("id_block").agg(F.collect_list(F.struct("merge", "id_bits")).alias("_touched"))
    replaced = F.exists("_touched", lambda t: (t["merge"] > F.col("merge"))
                        & (t["id_bits"].bitwiseAND(bit_of("order_id")) != 0))
    return fact.join(touched, block_of("order_id") == F.col("id_block"), "left") \
        .where(~F.coalesce(replaced, F.lit(False))).select(*FACT_COLUMNS)


def refresh_fact_late_confirmations(spark: SparkSession, source_dir: str,
                                    target: str | None = None,
                                    cutoff: str = "2016-05-01 00:00:00") -> DataFrame:
    """Load the fact from rows edited before ``cutoff``, then merge every
    later row (new lines and versions, late order headers, late delivery
    confirmations), replacing the fact rows of the orders they touch.

    Everything below ``target`` (default: a folder below the shared folder
    fixed by the source folder and the cut-off) is appended, never rewritten:
    the rows of each merge, the orders it touched, their fact rows, and a mark
    with the highest edit time merged from each table, so an extract that lags
    behind the others loses nothing.  A rerun resumes after the last mark.
    """
    target = target or job_dir(spark, "refresh_fact_late_confirmations",
                               stable_run_id(source_dir, cutoff, REFRESH_LAYOUT))
    src = C.sources(spark, source_dir)
    mark = _last_mark(spark, target)
    if mark is None:
        _merge(spark, src, target, 0, None, cutoff)
        mark = _last_mark(spark, target)
    _merge(spark, src, target, mark.merge + 1, mark, None)
    return read_refreshed_fact(spark, target)


def read_refreshed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the refreshed fact by TOTAL_KEYS: those of the first load and
    the changes of every finished merge, to be added up by what a report
    groups by."""
    merge = _last_mark(spark, root).merge
    return spark.read.parquet(os.path.join(root, "totals")).where(F.col("merge") <= merge) \
        .drop("merge")


def otif_scorecard_incremental(spark: SparkSession, source_dir: str, target: str | None = None,
                               cutoff: str = "2016-05-01 00:00:00") -> DataFrame:
    """The OTIF scorecard from totals that the refresh keeps up to date.

    A late delivery confirmation changes the totals of its own lines only, and
    the report reads no fact row.  The result equals that of a full build.
    """
    target = target or job_dir(spark, "refresh_fact_late_confirmations",
                               stable_run_id(source_dir, cutoff, REFRESH_LAYOUT))
    refresh_fact_late_confirmations(spark, source_dir, target, cutoff)
    src = C.sources(spark, source_dir)
    return otif_scorecard_of_totals(read_refreshed_totals(spark, target), C.customers_dim(src),
                                    C.items_dim(src), C.people_dim(src))
