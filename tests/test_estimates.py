"""Approximate jobs stay within their stated error bounds."""

import os
from collections import Counter, defaultdict

from shipshape.plans import estimates, profiling
from tests.helpers import duck
from shipshape.plans.sql_equivalents import DIM_CUSTOMER_BODY, WITH_FACT


def _fact_rows(source_dir, columns):
    _, rows = duck(source_dir, WITH_FACT + f"SELECT {columns} FROM fact")
    return rows


def test_days_late_percentiles_within_rank_error(spark, medium_dir):
    got = {r.customer_category: r for r in
           estimates.approx_days_late_percentiles(spark, medium_dir).collect()}
    _, rows = duck(medium_dir, WITH_FACT.replace("WITH ", f"WITH dim_customer AS "
                                                 f"({DIM_CUSTOMER_BODY}), ", 1) +
                   "SELECT c.customer_category, f.days_late FROM fact f JOIN dim_customer c "
                   "ON c.customer_id = f.customer_id WHERE f.days_late IS NOT NULL")
    groups = defaultdict(list)
    for cat, d in rows:
        groups[cat].append(d)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        n = len(values)
        assert got[cat].confirmed_lines == n
        for q, v in ((0.5, got[cat].p50_days_late), (0.9, got[cat].p90_days_late),
                     (0.99, got[cat].p99_days_late)):
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert v in values
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (cat, q, v)


def test_distinct_customers_within_bounds(spark, medium_dir):
    got = {r.stock_item_id: r for r in
           estimates.approx_distinct_customers_per_item(spark, medium_dir).collect()}
    exact = defaultdict(set)
    lines = Counter()
    for item, customer in _fact_rows(medium_dir, "stock_item_id, customer_id"):
        exact[item].add(customer)
        lines[item] += 1
    assert set(got) == set(exact)
    within10 = 0
    for item, customers in exact.items():
        n, est = len(customers), got[item].distinct_customers
        assert got[item].line_count == lines[item]
        if n <= 20:
            within10 += 1 if abs(est - n) <= 0.1 * n else 0
            assert abs(est - n) <= max(0.25 * n, 1)
            continue
        assert abs(est - n) <= 0.25 * n
        within10 += abs(est - n) <= 0.1 * n
    assert within10 >= 0.95 * len(exact)


def test_heavy_hitters_complete_and_sound(spark, medium_dir):
    got = {r.stock_item_id: r for r in estimates.heavy_hitter_items(spark, medium_dir).collect()}
    counts = Counter(item for (item,) in _fact_rows(medium_dir, "stock_item_id"))
    n = sum(counts.values())
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, r in got.items():
        assert abs(r.est_lines - counts[item]) <= 0.001 * n
        assert abs(r.est_share - r.est_lines / n) < 1e-12


def test_estimated_profile_is_close_to_the_exact_one(spark, medium_dir):
    """Distinct counts are within 10 % on 95 % of the columns and within 25 % on
    all; everything else is equal."""
    exact, estimated = (
        {(r.table_name, r.column_name): r for r in job(spark, medium_dir).collect()}
        for job in (profiling.column_profile, profiling.column_profile_approx))
    errors = []
    for key, r in exact.items():
        e = estimated[key]
        assert e.asDict() | {"distinct_count": 0} == r.asDict() | {"distinct_count": 0}
        errors.append(abs(e.distinct_count - r.distinct_count) / max(r.distinct_count, 1))
    assert len(estimated) == len(exact) and max(errors) <= 0.25
    assert sum(x <= 0.1 for x in errors) >= 0.95 * len(errors)
