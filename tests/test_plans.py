"""Physical plans: broadcasts, pushed filters, no Cartesian products, no Python."""

from __future__ import annotations

import re

import pytest

from tests.test_reference_sql import CASES
from trailwin.plans import features as pf
from trailwin.plans import quality as pq
from trailwin.plans import reports as pr


def explained(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, small_dir):
    df = pf.trailing_features(spark, small_dir)
    text = explained(df)
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "GreaterThanOrEqual(transaction_date,2025-06-22)" in text
    assert "LessThanOrEqual(transaction_date,2025-06-30)" in text
    tree = text.split("\n\n")[0]
    assert len(re.findall(r"(?<!Broadcast)Exchange \(\d+\)", tree)) == 1


def test_validation_scans_the_facts_once(spark, small_dir):
    text = explained(pq.violation_counts(spark, small_dir))
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == 2  # the facts and the lookup
    assert "BroadcastHashJoin" in text


def test_top_k_is_limited_before_the_month_shuffle(spark, small_dir):
    df = pr.top_card_spenders_monthly(spark, small_dir)
    df.collect()
    text = explained(df)
    assert "WindowGroupLimit" in text


WRITES_WHEN_BUILT = {
    "features_csv_export",
    "features_partitioned_write",
    "quarantine_then_features",
    "incremental_feature_refresh",
    "scan_fact_csv",
    "scan_lookup_csv",
    "feature_job_end_to_end",
}


@pytest.mark.parametrize("name", sorted(set(CASES) - WRITES_WHEN_BUILT))
def test_no_cartesian_product_or_python_in_plans(spark, small_dir, name):
    query, _ = CASES[name]
    text = explained(query(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookup_join_falls_back_above_the_broadcast_bound(spark, small_dir):
    from trailwin.plans.common import transaction_types, typed
    from trailwin.sources.landed import enrich

    facts, lookup = typed(spark, small_dir), transaction_types(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fallback = enrich(facts, lookup, max_broadcast_rows=5)
        text = explained(fallback)
        rows = fallback.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text.split("\n\n")[0]
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, enrich(facts, lookup).collect()), key=str)
