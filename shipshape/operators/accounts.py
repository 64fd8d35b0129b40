"""Billing-account resolution: follow bill-to links to the account that pays.

Chains are resolved by pointer doubling: every round, each unresolved
customer jumps to where its current target points, doubling the distance
covered, so a chain of length L resolves in about log2(L) rounds of one join
each.  Each round's state is checkpointed to the shared folder to cut
lineage and survive lost executors.

A customer that bills itself ends a chain (ultimate account, 0 hops).  A
link to an id with no customer row ends it without an account; the link to
the missing id is counted.  A walk that revisits a customer without reaching
a self-billing one ends without an account after ``t + c`` links, where
``t`` is the distance to the loop and ``c`` the loop's length -- the number of
distinct customers the walk passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, SELF, MISSING, LOOP = "open", "self", "missing", "loop"


def _step(state: DataFrame) -> DataFrame:
    """One doubling round: open rows jump through their target's state."""
    settled = state.where(F.col("kind") != OPEN)
    target = state.select(F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"),
                          F.col("dist").alias("t_dist"), F.col("kind").alias("t_kind"),
                          F.col("ult").alias("t_ult"), F.col("lab").alias("t_lab"))
    moved = (state.where(F.col("kind") == OPEN)
                  .join(target, F.col("ptr") == F.col("t_node"), "inner")
                  .select("node",
                          F.when(F.col("t_kind") == OPEN, F.col("t_ptr"))
                           .otherwise(F.col("t_node")).alias("ptr"),
                          (F.col("dist") + F.col("t_dist")).alias("dist"),
                          F.col("t_kind").alias("kind"),
                          F.col("t_ult").alias("ult"),
                          F.when(F.col("t_kind") == OPEN, F.least("lab", "t_lab"))
                           .otherwise(F.col("t_lab")).alias("lab")))
    return settled.unionByName(moved)


def _jump_until_settled(state: DataFrame, max_rounds: int) -> DataFrame:
    state = state.checkpoint()
    for _ in range(max_rounds):
        if state.where(F.col("kind") == OPEN).isEmpty():
            break
        state = _step(state).checkpoint()
    return state


def resolve_bill_to(customers: DataFrame, id_col: str = "customer_id",
                    link_col: str = "bill_to_customer_id") -> DataFrame:
    """``(customer_id, ultimate_bill_to_id, hops)`` for every customer.

    Needs ``spark.checkpoint.dir`` (or a SparkContext checkpoint folder).
    """
    links = customers.select(F.col(id_col).alias("node"), F.col(link_col).alias("link"))
    nodes = links.select(F.col("node").alias("known"), F.lit(True).alias("_is_known"))
    n = links.count()
    max_rounds = max(1, n.bit_length()) + 1

    flagged = links.join(nodes, F.col("link") == F.col("known"), "left")
    kind = (F.when(F.col("link").isNull(), MISSING)
             .when(F.col("link") == F.col("node"), SELF)
             .when(F.col("_is_known").isNull(), MISSING)
             .otherwise(OPEN))
    dist = F.when(F.col("link").isNull() | (F.col("link") == F.col("node")), 0).otherwise(1)
    state = flagged.select(
        "node", F.col("link").alias("ptr"), dist.cast("long").alias("dist"),
        kind.alias("kind"),
        F.when(F.col("link") == F.col("node"), F.col("node")).alias("ult"),
        F.col("node").alias("lab"))
    state = _jump_until_settled(state, max_rounds)

    settled = state.where(F.col("kind") != OPEN).select("node", "ult", "dist")
    looping = state.where(F.col("kind") == OPEN)
    if looping.isEmpty():
        return _output(settled)

    # After 2^rounds >= n jumps every looping walk stands on its loop, and a
    # loop node's running minimum covers the whole loop: that is its label.
    on_loop = (looping.select(F.col("ptr").alias("node")).distinct()
                      .join(looping.select("node", "lab"), "node"))
    loop_len = on_loop.groupBy("lab").agg(F.count(F.lit(1)).alias("loop_len"))
    members = on_loop.select(F.col("node").alias("_member"), F.lit(True).alias("_on_loop"))
    tails = (looping.select("node").join(links, "node")
                    .join(members, F.col("node") == F.col("_member"), "left"))
    loop_state = tails.select(
        "node",
        F.when(F.col("_on_loop"), F.col("node")).otherwise(F.col("link")).alias("ptr"),
        F.when(F.col("_on_loop"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("_on_loop"), LOOP).otherwise(OPEN).alias("kind"),
        F.lit(None).cast("long").alias("ult"),
        F.lit(None).cast("long").alias("lab"))
    labels = on_loop.select(F.col("node").alias("_n"), F.col("lab").alias("_lab"))
    loop_state = (loop_state.join(labels, F.col("node") == F.col("_n"), "left")
                            .withColumn("lab", F.coalesce("_lab", "lab")).drop("_n", "_lab"))
    loop_state = _jump_until_settled(loop_state, max_rounds)
    resolved_loops = (loop_state.join(loop_len, "lab")
                                .select("node", F.lit(None).cast("long").alias("ult"),
                                        (F.col("dist") + F.col("loop_len")).alias("dist")))
    return _output(settled.unionByName(resolved_loops))


def _output(resolved: DataFrame) -> DataFrame:
    return resolved.select(F.col("node").alias("customer_id"),
                           F.col("ult").alias("ultimate_bill_to_id"),
                           F.col("dist").cast("int").alias("hops"))
