"""Sketches and samples stay within their stated bounds of the exact answers.

Inline rows below are made up for the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import normalise
from trailwin.operators import profiling as px
from trailwin.operators import sketches as sx
from trailwin.plans import reports as pr
from trailwin.plans.common import enriched, raw_records, typed


def test_heavy_hitters_bounds(spark, mid_dir):
    raw = raw_records(spark, mid_dir)
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("customer_id").count().collect() if r[0] is not None}
    got = {r.customer_id: r.est_rows for r in pr.approx_heavy_customers(spark, mid_dir).collect()}
    for c, rows in exact.items():
        if rows >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.009 * n
        assert abs(est - exact[c]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Many distinct values and one heavy value, with fewer counters than values.
    rows = [("hot",)] * 3000 + [(f"v{i}",) for i in range(7000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k string").repartition(4)
    got = {r.k: r.est_rows for r in sx.heavy_hitters(df, "k", min_share=0.2, tracked=1000).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 10050 / 11


def test_daily_active_estimates_within_five_percent(spark, mid_dir):
    t = typed(spark, mid_dir).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    exact = {r[0]: r[1] for r in t.groupBy("transaction_date").agg(F.countDistinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in pr.approx_daily_active_customers(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for d, v in exact.items():
        assert abs(got[d] - v) <= 0.05 * v


def test_quantile_estimates_within_one_percent_rank(spark, mid_dir):
    rows = enriched(spark, mid_dir).where(F.col("transaction_value").isNotNull())
    values = {}
    for r in rows.select("transaction_type", "transaction_value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in pr.approx_amount_quantiles(spark, mid_dir).collect():
        vs = sorted(values[r.transaction_type])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_sample_size_and_repeatability(spark, mid_dir):
    rows = enriched(spark, mid_dir)
    sizes = {r[0]: r[1] for r in rows.groupBy("transaction_type").count().collect()}
    s1 = pr.stratified_sample(spark, mid_dir)
    got = {r[0]: r[1] for r in s1.groupBy("transaction_type").count().collect()}
    for t, n in sizes.items():
        assert abs(got.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    whole, before = normalise(s1.collect()), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        assert normalise(pr.stratified_sample(spark, mid_dir).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_sample_by_place_does_not_depend_on_partitions(spark):
    """Made-up rows in one and in many tasks, with a share of their own per stratum."""
    rows = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 'a', 'b') AS kind")
    shares = {"a": 0.5}
    got = [{r.id for r in sx.bernoulli_sample(rows.repartition(n), shares, 1, "kind", ["id"]).collect()} for n in (1, 7)]
    assert got[0] == got[1] and abs(len(got[0]) - 5_000) < 250 and all(i % 2 == 0 for i in got[0])


def test_profile_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    summary = px.numeric_summary(df, "v").first()
    assert (summary["count"], summary.p25, summary.p50, summary.p75) == (4, 1.75, 2.5, 4.75)
    assert {r.column_name: r.missing for r in px.null_counts(df).collect()} == {"v": 2}
    nulls = {r.column_name: r.missing for r in px.null_counts(spark.createDataFrame([("",), (None,), ("x",)], "s string")).collect()}
    assert nulls == {"s": 2}
