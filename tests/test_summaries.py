"""Answers from stored summaries stay within their bounds of exact ones."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from trailwin.plans import summaries as sm
from trailwin.plans.common import enriched, typed
from trailwin.plans.feature_runs import listed_dates


def test_quantiles_of_every_period(spark, mid_dir):
    amounts = defaultdict(list)
    for r in enriched(spark, mid_dir).where("transaction_date IS NOT NULL AND transaction_value IS NOT NULL").collect():
        amounts[r.transaction_date, r.transaction_type].append(r.transaction_value)
    expected, dates = defaultdict(list), listed_dates(spark, mid_dir)
    for (day, label), values in amounts.items():
        for d in dates:
            for width in sm.PERIOD_DAYS:
                if d - timedelta(days=width) < day <= d:
                    expected[d, width, label] += values
    rows = sm.period_amount_quantiles(spark, mid_dir).collect()
    assert {tuple(r)[:3] for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        values = expected[tuple(r)[:3]]
        assert r.n == len(values)
        for q, x in zip(sm.QUANTILES, (r.p50, r.p90, r.p99)):
            assert x in values
            assert sum(v < x for v in values) <= (q + 0.01) * r.n and sum(v <= x for v in values) >= (q - 0.01) * r.n


def test_merged_sketches_of_many_amounts(spark):
    """Days that overflow their sketches still merge within the bound (made-up amounts)."""
    rows = spark.range(300_000).selectExpr(
        "date_add(DATE'2025-06-01', int(id % 7)) AS transaction_date", "'card' AS transaction_type",
        "CAST(id * 7919 % 300000 AS DOUBLE) AS transaction_value",
    )
    periods = sm.TrailingWindow.of("2025-06-07")
    got = sm.period_quantiles(sm.daily_amounts(rows), periods).first()
    assert got.n == 300_000
    for q, x in zip(sm.QUANTILES, (got.p50, got.p90, got.p99)):
        assert abs(x / 300_000 - q) < 0.005


def test_customers_shared_by_months(spark, mid_dir):
    months = defaultdict(set)
    for r in typed(spark, mid_dir).where("transaction_date IS NOT NULL AND customer_id IS NOT NULL").collect():
        months[r.transaction_date.replace(day=1)].add(r.customer_id)
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in sm.period_customer_overlap(spark, mid_dir).collect()}
    assert set(rows) == set(combinations(sorted(months), 2))
    for (a, b), got in rows.items():
        exact = (len(months[a] & months[b]), len(months[a] - months[b]), len(months[b] - months[a]))
        assert all(abs(x - y) <= 0.05 * len(months[a] | months[b]) for x, y in zip(got, exact))


def test_overlap_of_large_and_odd_months(spark):
    """Made-up customers: 200,000 a month, half of them shared; an empty id; a month apart."""
    rows = spark.range(300_000).selectExpr(
        "explode(filter(array(IF(id < 200000, DATE'2024-12-31', NULL), IF(id >= 100000, DATE'2025-02-01', NULL)), d -> d IS NOT NULL))"
        " AS transaction_date", "string(id) AS customer_id",
    )
    few = [(date(2025, 5, 3), ""), (date(2025, 5, 4), ""), (date(2025, 5, 4), None), (date(2025, 6, 1), ""), (date(2025, 6, 2), "y"), (None, "x")]
    odd = spark.createDataFrame(few, "transaction_date date, customer_id string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sm.month_overlaps(sm.monthly_customers(rows.union(odd))).collect()}
    december, february, may, june = date(2024, 12, 1), date(2025, 2, 1), date(2025, 5, 1), date(2025, 6, 1)
    assert set(got) == set(combinations((december, february, may, june), 2))
    assert all(abs(n - 100_000) < 15_000 for n in got[december, february])
    assert got[may, june] == (1, 0, 1) and got[february, may][0] == 0
    one = sm.monthly_customers(odd.where("transaction_date < '2025-06-01'"))
    assert sm.month_overlaps(one).count() == 0 and sm.month_overlaps(one.limit(0)).count() == 0
