"""Totals of amounts of any size, made up for these tests, through the jobs that report them."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from trailwin.functions.aggregates import exact_parts, exact_sum, parts_total, sum_parts
from trailwin.plans import features as pf
from trailwin.plans import feature_job as fj
from trailwin.plans import reports as pr

CASES = {
    "beyond the decimal part": (["1" + "0" * 27, "5"], 1e27 + 5),
    "two that overflow a decimal": (["6" + "0" * 25] * 2, 1.2e26),
    "below a millionth": (["0.0000004"] * 3, 0.0000012),
    "cancelling": (["1" + "0" * 27, "0.25", "-1" + "0" * 27], 0.25),
    "a tenth": (["0.1"] * 10, 1.0),
}


def tables(spark, folder: str, amounts: list[str]) -> str:
    """Landed card payments of one customer, and the lookup."""
    rows = [("C1", f"T{i}", "2025-06-29", "C", "CRD", x, "web", None) for i, x in enumerate(amounts)]
    names = "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, transaction_type_code string, transaction_value string, channel string, narrative string"
    raw = spark.createDataFrame(rows, names).withColumn("loaded_at", F.lit("2025-06-29 10:00:00").cast("timestamp"))
    raw.write.parquet(f"{folder}/txn_raw.parquet")
    spark.createDataFrame([("CRD", "Card")], "transaction_type_code string, transaction_type string").write.parquet(
        f"{folder}/txn_types.parquet"
    )
    return folder


@pytest.mark.parametrize("name", CASES)
def test_jobs_add_amounts_of_any_size(spark, scratch, name):
    amounts, total = CASES[name]
    folder = tables(spark, f"{scratch}/tables", amounts)
    assert {r.feature_3 for r in pf.trailing_features(spark, folder).collect()} == {total}
    assert {r.feature_3 for r in fj.incremental_feature_refresh(spark, folder).collect()} == {total}
    assert [r.card_value for r in pf.customer_daily_rollup(spark, folder).collect()] == [total]
    assert [r.card_value for r in pr.top_card_spenders_monthly(spark, folder).collect()] == [total]
    assert [r.cumulative_net for r in pr.running_net_flow(spark, folder).collect()] == [total]
    assert {r.amount_sum for r in pr.type_direction_cube(spark, folder).collect()} == {total}
    assert {r.amount_sum for r in pr.daily_volume_by_type(spark, folder).collect()} == {total}


def test_order_and_partial_sums_do_not_matter(spark):
    values = [1e27, 5.0, 0.1, 0.2, 1e16, -3e15]
    rows = [(i, v) for i, p in enumerate(permutations(values)) for v in p]
    once = spark.createDataFrame(rows, "i int, v double").groupBy("i").agg(exact_sum("v").alias("v"))
    assert once.select("v").distinct().count() == 1
    halves = spark.createDataFrame(rows, "i int, v double").groupBy("i", F.col("v") > 1).agg(sum_parts(exact_parts(F.col("v"))).alias("p"))
    assert halves.groupBy("i").agg(parts_total(sum_parts(F.col("p"))).alias("v")).distinct().select("v").union(once.select("v")).distinct().count() == 1


def test_no_amounts_have_no_total(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "v double")
    assert rows.agg(exact_sum("v")).first()[0] is None
