"""Data-quality audits as Spark jobs.

Parquet tables enforce neither keys nor NOT NULL, so the constraints a
warehouse relies on are checked by scanning: each audit is an aggregation
whose result is empty on clean data.  Audits that look at several columns
or relations of one table do it in a single pass: the values are tagged with
their rule or relation and exploded into one column, partially aggregated,
and only the distinct (tag, value) counts are shuffled.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shipshape.functions.names import name_key
from shipshape.operators.id_blocks import bit_of, block_of
from shipshape.operators.table_rules import ColumnRules


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _suspects(df: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """The rows among which a repeated key must be, and those without a key.

    A block with more rows than different keys holds a repeated one.  Ids
    arrive roughly in order, so a task holds few blocks, and a table of unique
    keys shuffles one row for up to 64 of them.  Blocks stored under ``path``
    have a size that Spark knows when it plans their join with the rows.
    """
    crowded = (df.groupBy(block_of(key).alias("_block"))
               .agg(F.bit_or(bit_of(key)).alias("_keys"), F.count(F.lit(1)).alias("_rows"))
               .where(F.col("_rows") > F.bit_count("_keys")).select("_block"))
    if path is not None:
        crowded.write.parquet(path)
        crowded = df.sparkSession.read.parquet(path)
    rows = df.select(key)
    return rows.join(crowded, block_of(key) == F.col("_block"), "left_semi") \
        .unionByName(rows.where(F.col(key).isNull()))


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, str],
                           mostly_unique=(), folder: str | None = None) -> DataFrame:
    """``(table_name, key_value, row_count)`` for keys that are NULL or held
    by more than one row (exact repeats each counted).

    Tables named in ``mostly_unique`` are read twice but shuffle next to
    nothing as long as their keys are unique.  With a new ``folder`` to store
    what the first reading finds, this also holds for tables so large that
    Spark would otherwise shuffle all keys to join them with it.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        rows = _suspects(df, key, folder and os.path.join(folder, name)) \
            if name in mostly_unique else df
        counted = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.where(F.col("_key").isNull() | (F.col("row_count") > 1))
                            .select(F.lit(name).alias("table_name"),
                                    F.col("_key").cast("long").alias("key_value"),
                                    "row_count"))
    return _union(parts)


def tagged_keys(df: DataFrame, relations: dict[str, str]) -> DataFrame:
    """Explode ``{relation: column}`` of one table into ``(relation,
    key_value)`` rows, dropping NULL values (which never violate)."""
    tagged = F.explode(F.array(*[
        F.struct(F.lit(rel).alias("relation"), F.col(col).cast("long").alias("key_value"))
        for rel, col in relations.items()]))
    return (df.select(tagged.alias("_t"))
              .select("_t.relation", "_t.key_value")
              .where(F.col("key_value").isNotNull()))


def orphan_references(children: list[tuple[DataFrame, dict[str, str]]],
                      parents: list[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """``(relation, key_value, row_count)`` of child values with no parent.

    ``children`` pairs a table with ``{relation: child column}``;
    ``parents`` pairs a table with ``{relation: parent key column}``.  Child
    values are counted per (relation, value) before the anti-join, so the
    join sees distinct values only and a hot value costs one row.
    """
    counts = _union([tagged_keys(df, rels) for df, rels in children]) \
        .groupBy("relation", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
    # 64 neighbouring parent keys make one row, which also keeps the side
    # small enough to be broadcast for longer.
    parent_keys = (_union([tagged_keys(df, rels) for df, rels in parents])
                   .groupBy("relation", block_of("key_value").alias("_block"))
                   .agg(F.bit_or(bit_of("key_value")).alias("_keys")))
    # A left join and a test rather than an anti-join: the optimizer would
    # copy an anti-join into every branch of the child union, reading every
    # parent once per child table.
    return (counts.withColumn("_block", block_of("key_value"))
                  .join(parent_keys, ["relation", "_block"], "left")
                  .where(F.coalesce(F.col("_keys").bitwiseAND(bit_of("key_value")), F.lit(0)) == 0)
                  .select("relation", "key_value", "row_count"))


def orphan_blocks(children: list[tuple[DataFrame, dict[str, str]]],
                  parents: list[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """The values that ``orphan_references`` finds, uncounted: ``(relation,
    id_block, id_bits)``.  No task holds more than the blocks of its rows."""
    def blocks(sides, used: Column, known: Column) -> DataFrame:
        return _union([tagged_keys(df, rels) for df, rels in sides]) \
            .select("relation", block_of("key_value").alias("id_block"),
                    used.alias("_used"), known.alias("_known"))

    bits, none = bit_of("key_value"), F.lit(0).cast("long")
    return (blocks(children, bits, none).unionByName(blocks(parents, none, bits))
            .groupBy("relation", "id_block")
            .agg(F.bit_or("_used").bitwiseAND(F.bitwise_not(F.bit_or("_known"))).alias("id_bits"))
            .where("id_bits != 0"))


def keys_of_orphans(df: DataFrame, key: str, relations: dict[str, str],
                    orphans: DataFrame) -> DataFrame:
    """``key`` of the rows of ``df`` with a value among the ``orphan_blocks``."""
    tagged = F.explode(F.array(*[
        F.struct(F.lit(rel).alias("relation"), F.col(col).cast("long").alias("key_value"))
        for rel, col in relations.items()]))
    return (df.select(F.col(key).alias("_id"), tagged.alias("_t")).select("_id", "_t.*")
            .withColumn("id_block", block_of("key_value")).join(orphans, ["relation", "id_block"])
            .where(F.col("id_bits").bitwiseAND(bit_of("key_value")) != 0).select("_id"))


def foreign_key_violations(fact: DataFrame, dim_customer: DataFrame, dim_stock_item: DataFrame,
                           dim_date: DataFrame, dim_people: DataFrame,
                           relations: tuple = ("customer", "stock_item", "order_date",
                                               "expected_date", "salesperson", "picker")
                           ) -> DataFrame:
    """Fact references with no dimension row, per relation and value.

    The first four relations are declared constraints of the fact; the
    salesperson and picker relations are checked as well but do not block a
    publish.
    """
    child_cols = {"customer": "customer_id", "stock_item": "stock_item_id",
                  "order_date": "order_date_key", "expected_date": "expected_delivery_date_key",
                  "salesperson": "salesperson_person_id", "picker": "picked_by_person_id"}
    parent_of = {"customer": (dim_customer, "customer_id"),
                 "stock_item": (dim_stock_item, "stock_item_id"),
                 "order_date": (dim_date, "date_key"), "expected_date": (dim_date, "date_key"),
                 "salesperson": (dim_people, "person_id"), "picker": (dim_people, "person_id")}
    children = [(fact, {r: child_cols[r] for r in relations})]
    parents = [(parent_of[r][0], {r: parent_of[r][1]}) for r in relations]
    return orphan_references(children, parents)


def column_violations(table_name: str, df: DataFrame, rules: ColumnRules) -> DataFrame:
    """``(table_name, column_name, rule, row_count)`` with row_count > 0.

    Rules: 'null' in a required column, 'too_long' for a string over its
    limit (in characters), 'out_of_range' for a number outside the type it
    is stored as.  One aggregation computes every count.
    """
    checks: list[tuple[str, str, Column]] = []
    for col in df.columns:
        if col not in rules.nullable:
            checks.append((col, "null", F.col(col).isNull()))
        if col in rules.max_length:
            checks.append((col, "too_long", F.length(col) > rules.max_length[col]))
        if col in rules.ranges:
            lo, hi = rules.ranges[col]
            checks.append((col, "out_of_range", (F.col(col) < lo) | (F.col(col) > hi)))
    counts = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"_c{i}").alias("row_count"))
        for i, (col, rule, _) in enumerate(checks)]))
    return (counts.select(rows)
                  .where(F.col("row_count") > 0)
                  .select(F.lit(table_name).alias("table_name"), "column_name", "rule",
                          "row_count"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding a single value throughout: all NULL, or one distinct
    non-NULL value and no NULL.  ``value`` is that value as text."""
    stats = df.agg(F.count(F.lit(1)).alias("_n"), *[
        agg for i, c in enumerate(df.columns) for agg in (
            F.count(c).alias(f"_k{i}"),
            F.min(c).cast("string").alias(f"_lo{i}"),
            F.max(c).cast("string").alias(f"_hi{i}"))])
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_k{i}").alias("non_null"),
                 F.col(f"_lo{i}").alias("lo"), F.col(f"_hi{i}").alias("hi"))
        for i, c in enumerate(df.columns)]))
    exploded = stats.select("_n", rows)
    constant = (F.col("non_null") == 0) | (
        (F.col("non_null") == F.col("_n")) & (F.col("lo") == F.col("hi")))
    # Equal min and max as text can hide distinct values only for types whose
    # text form loses information; none of the extract types do.
    return (exploded.where(constant)
                    .select("column_name",
                            F.when(F.col("non_null") > 0, F.col("lo")).cast(StringType())
                            .alias("value"),
                            F.col("_n").alias("row_count")))


def duplicate_report(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows, exact repeats and keys with several versions.

    Identical rows collapse in the first aggregation (NULLs equal NULLs);
    the second counts distinct rows per key.  Rows of one key are told apart
    by a 64-bit hash, so long texts aren't shuffled.
    """
    # The hash skips NULLs, so where they stand is hashed too.
    row_hash = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    distinct_rows = df.groupBy(key, row_hash.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(F.sum("_n").alias("_rows"),
                                             F.count(F.lit(1)).alias("_versions"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("_versions") >= 2)).alias("versioned_keys"),
    ).select("table_name", "row_count", "distinct_rows",
             (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
             "versioned_keys")


# What an order line refers to: relation and column.
LINE_REFERENCES = {"order": "order_id", "item": "stock_item_id"}


def unknown_line_references(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """The ``orphan_blocks`` of the orders and items that order lines name."""
    return orphan_blocks([(lines, LINE_REFERENCES)],
                         [(orders, {"order": "order_id"}), (items, {"item": "stock_item_id"})])


def validate_order_lines(lines: DataFrame, unknown: DataFrame) -> DataFrame:
    """Current order lines with ``reason``, the first rule they fail, or NULL.

    Rules in order: 'missing_order' (no or unknown order), 'unknown_item',
    'bad_quantity' (quantity <= 0 or picked < 0), 'bad_price' (NULL or <= 0).

    ``unknown`` has the ``unknown_line_references`` of these lines, or of more.
    Once stored, Spark knows how few they are, and whole lines needn't be
    shuffled to look up their orders.
    """
    flagged = lines
    for relation, column in LINE_REFERENCES.items():
        blocks = unknown.where(F.col("relation") == relation) \
            .select(F.col("id_block").alias(f"_{relation}_block"),
                    F.col("id_bits").alias(f"_{relation}_bits"))
        flagged = flagged.join(blocks, block_of(column) == F.col(f"_{relation}_block"), "left")

    def missing(relation: str) -> Column:
        column = LINE_REFERENCES[relation]
        return F.col(column).isNull() | (
            F.col(f"_{relation}_bits").bitwiseAND(bit_of(column)) != 0)

    reason = (F.when(missing("order"), "missing_order")
               .when(missing("item"), "unknown_item")
               .when((F.col("quantity") <= 0) | (F.col("picked_quantity") < 0), "bad_quantity")
               .when(F.coalesce(F.col("unit_price") <= 0, F.lit(True)), "bad_price"))
    return flagged.select(*lines.columns, reason.alias("reason"))


def item_name_collisions(stock_items: DataFrame) -> DataFrame:
    """Names shared by several items once case and trailing blanks are
    ignored; such items merge in the name-based analyses."""
    return (stock_items.groupBy(name_key("stock_item_name").alias("_k"))
                       .agg(F.min("stock_item_name").alias("stock_item_name"),
                            F.count(F.lit(1)).alias("item_count"),
                            F.count_distinct("stock_item_name").alias("spelling_count"))
                       .where(F.col("item_count") >= 2)
                       .select("stock_item_name", "item_count", "spelling_count"))
