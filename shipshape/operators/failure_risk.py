"""How likely an order line is to fail on-time-in-full.

Past lines give the odds of failure for each item and promised delivery time.
Each rate is drawn towards the overall one as long as few lines support it, and
the odds multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a line is judged by, and after how many past lines a value's own
#: failure rate counts as much as the overall one.
SUPPORT = {"stock_item_id": 100, "promised_days": 2000}


def _described(lines: DataFrame) -> DataFrame:
    return lines.withColumn("promised_days", F.datediff("expected_delivery_date", "order_date"))


def _odds(share: Column) -> Column:
    return F.ln(share / (1 - share))


def otif_failure_risk(past: DataFrame, lines: DataFrame) -> DataFrame:
    """``failure_probability`` of each of ``lines`` (order line, order, item,
    order and expected date), learnt from the fact rows ``past`` with known
    outcome.  A value never seen before says nothing."""
    past = _described(past)
    # Between 0 and 1 even if all past lines, or none, failed.
    overall = past.agg(((F.count_if(~F.col("is_otif")) + 1) / (F.count(F.lit(1)) + 2))).scalar()
    scored = _described(lines).withColumn("_overall", overall)
    risk = _odds(F.col("_overall"))
    for key, support in SUPPORT.items():
        seen = past.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{key}"),
                                     F.count_if(~F.col("is_otif")).alias(f"_failed_{key}"))
        scored = scored.join(seen, key, "left")
        n, failed = (F.coalesce(f"_{c}_{key}", F.lit(0)) for c in ("n", "failed"))
        risk += _odds((failed + support * F.col("_overall")) / (n + support)) - _odds(F.col("_overall"))
    return scored.select("order_line_id", "order_id", "stock_item_id",
                         (1 / (1 + F.exp(-risk))).alias("failure_probability"))
