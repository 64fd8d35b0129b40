"""Bill-to resolution against a direct walk of the links."""

from pyspark.sql.types import LongType, StructField, StructType

from shipshape.operators.accounts import resolve_bill_to
from shipshape.plans import estimates
from tests.helpers import duck

SCHEMA = StructType([StructField("customer_id", LongType()),
                     StructField("bill_to_customer_id", LongType())])


def walk(links):
    out = {}
    for start in links:
        seen, cur, hops = {start}, start, 0
        while True:
            nxt = links[cur]
            if nxt is None:
                out[start] = (None, hops)
                break
            if nxt == cur:
                out[start] = (cur, hops)
                break
            hops += 1
            if nxt not in links or nxt in seen:
                out[start] = (None, hops)
                break
            seen.add(nxt)
            cur = nxt
    return out


def resolve(spark, links):
    df = spark.createDataFrame(sorted(links.items()), SCHEMA)
    return {r.customer_id: (r.ultimate_bill_to_id, r.hops) for r in resolve_bill_to(df).collect()}


def test_chains_loops_missing_and_null(spark):
    links = {
        1: 1, 2: 1, 3: 2, 4: 3, 5: 4,          # chain into a self-billing account
        10: 11, 11: 12, 12: 10,                 # a loop of three
        13: 10, 14: 13,                         # tails into that loop
        20: 21, 21: 20,                         # a loop of two
        30: 99, 31: 30,                         # link to a missing id
        40: None, 41: 40,                       # no link at all
        50: 50,
    }
    assert resolve(spark, links) == walk(links)


def test_long_chain(spark):
    links = {i: i - 1 for i in range(1, 300)}
    links[0] = 0
    links[1000] = 1000
    assert resolve(spark, links) == walk(links)


def test_matches_walk_on_extract(spark, medium_dir):
    _, rows = duck(medium_dir, "SELECT customer_id, bill_to_customer_id FROM customers")
    got = {r.customer_id: (r.ultimate_bill_to_id, r.hops)
           for r in estimates.billing_account_rollup(spark, medium_dir).collect()}
    assert got == walk(dict(rows))
