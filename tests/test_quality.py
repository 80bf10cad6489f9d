"""Validation rules, the one-pass report and the gate.

All records and lookup rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trailwin.operators import quality as qx
from trailwin.plans.feature_job import run_feature_job
from trailwin.sources.landed import lowercase_labels, typed_records

FACT = "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, transaction_type_code string, transaction_value string"
LOOKUP = "transaction_type_code string, transaction_type string"
GOOD = ("A", "T1", "2025-06-29", "C", "W", "1.00")


def report_of(spark, rows, lookup=(("W", "wire"),), drop=None):
    fact = spark.createDataFrame(list(rows), FACT)
    if drop:
        fact = fact.drop(drop)
    typed = typed_records(fact)
    lk = lowercase_labels(spark.createDataFrame(list(lookup), LOOKUP))
    return {(r.rule, r.column_name): r.violations for r in qx.validation_report(typed, lk).collect()}


def test_clean_row_passes(spark):
    rep = report_of(spark, [GOOD])
    assert all(v == 0 for v in rep.values())


def test_nulls_in_optional_fields_zero_and_nan_pass(spark):
    rows = [
        ("A", "T2", "2025-06-29", None, "W", "1"),
        ("A", "T3", "2025-06-29", "C", "W", None),
        ("A", "T4", "2025-06-29", "C", None, "1"),
        ("A", "T5", "2025-06-29", "C", "W", "0"),
        ("A", "T6", "2025-06-29", "C", "W", "NaN"),
    ]
    rep = report_of(spark, rows)
    assert all(v == 0 for k, v in rep.items())


def test_null_lookup_code_does_not_hide_orphans(spark):
    rep = report_of(spark, [("A", "T1", "2025-06-29", "C", "ZZ", "1")], lookup=[("WRA", "wire"), (None, "card")])
    assert rep[("foreign_key", "transaction_type_code")] == 1


def test_case_sensitive_direction_and_bad_text(spark):
    rows = [("A", "T1", "2025-06-29", "c", "W", "1"), ("A", "T2", "2025-02-30", "C", "W", "abc")]
    rep = report_of(spark, rows)
    assert rep[("accepted_values", "credit_debit_code")] == 1
    assert rep[("not_null", "transaction_date")] == 1
    assert rep[("non_negative", "transaction_value")] == 0


def test_missing_column_skips_row_rules(spark):
    rep = report_of(spark, [GOOD], drop="transaction_date")
    assert rep[("required_column", "transaction_date")] == 1
    assert not any(rule == "not_null" for rule, _ in rep)


def test_new_column_warns(spark):
    fact = spark.createDataFrame([GOOD], FACT).withColumn("channel", F.lit("web"))
    lk = lowercase_labels(spark.createDataFrame([("W", "wire")], LOOKUP))
    rows = qx.validation_report(typed_records(fact), lk).collect()
    warnings = qx.enforce(rows)
    assert [r.column_name for r in warnings] == ["channel"]


def test_gate_fails_at_lowest_position(spark):
    rows = [("A", "T1", "2025-06-29", "X", "ZZ", "-1"), (None, "T2", "2025-06-29", "C", "W", "1")]
    fact = typed_records(spark.createDataFrame(rows, FACT))
    lk = lowercase_labels(spark.createDataFrame([("W", "wire")], LOOKUP))
    with pytest.raises(qx.ValidationError) as err:
        qx.enforce(qx.validation_report(fact, lk).collect())
    assert err.value.rule == "not_null" and err.value.column == "customer_id"


def test_failed_gate_writes_nothing_and_keeps_old_output(spark, scratch):
    out = f"{scratch}/features"
    lookup = spark.createDataFrame([("W", "Wire")], LOOKUP)
    ok = run_feature_job(spark.createDataFrame([GOOD], FACT), lookup, out)
    assert ok.passed
    before = sorted(os.listdir(out))
    # A negative amount dated outside every window still stops the run.
    bad = spark.createDataFrame([GOOD, ("B", "T9", "2024-01-01", "C", "W", "-5")], FACT)
    failed = run_feature_job(bad, lookup, out)
    assert not failed.passed and failed.failure.rule == "non_negative"
    assert sorted(os.listdir(out)) == before


def test_orphans_and_bad_directions(spark):
    raw = spark.createDataFrame(
        [("A", "1", "d", "c", "crd01", "1"), ("A", "2", "d", " D", "CRD01 ", "1"), ("A", "3", "d", "C", "CRD01", "1"), ("A", "4", "d", None, None, "1")],
        FACT,
    )
    lk = spark.createDataFrame([("CRD01", "Card"), (None, "x")], LOOKUP)
    assert sorted(tuple(r) for r in qx.orphan_codes(raw, lk).collect()) == [("CRD01 ", 1), ("crd01", 1)]
    assert sorted(tuple(r) for r in qx.values_outside(raw, "credit_debit_code").collect()) == [(" D", 1), ("c", 1)]


def test_quarantine_reasons(spark):
    rows = [GOOD, (None, "T2", "2025-06-29", "X", "W", "-1")]
    fact = typed_records(spark.createDataFrame(rows, FACT))
    lk = spark.createDataFrame([("W", "wire")], LOOKUP)
    reasons = {r.transaction_id: r.reasons for r in qx.with_violation_reasons(fact, lk).collect()}
    assert reasons["T1"] == []
    assert reasons["T2"] == ["not_null:customer_id", "accepted_values:credit_debit_code", "non_negative:transaction_value"]


def test_daily_trend_sums_to_the_overall_counts(spark, mid_dir):
    from trailwin.plans import quality as pq

    total = pq.violation_counts(spark, mid_dir).first().asDict()
    trend = pq.quality_trend_by_load_day(spark, mid_dir).agg(*[F.sum(c).alias(c) for c in total]).first().asDict()
    assert trend == total


def test_schema_drift_names_extra_columns_without_reading(spark, small_dir):
    from trailwin.plans import quality as pq

    got = [tuple(r) for r in pq.schema_drift_columns(spark, small_dir).collect()]
    assert got == [("channel", "string"), ("narrative", "string"), ("loaded_at", "timestamp")]
