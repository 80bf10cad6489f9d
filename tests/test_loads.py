"""Loads are published whole or held back; small rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from tests.conftest import assert_same_rows, duck, normalise
from tests.test_layers import RECORDS
from trailwin.plans import loads as ld


def test_report_equals_sql(spark, small_dir):
    got = ld.audited_load_publish(spark, small_dir).collect()
    assert_same_rows(got, duck(small_dir).execute(ld.AUDITED_LOAD_PUBLISH_SQL).fetchall())


def test_a_failed_load_changes_nothing_and_runs_resume(spark, scratch):
    def record(key, day, code="P", value="1"):
        return ("A", key, "2025-06-01", "C", code, value, None, None, datetime(2025, 6, day, 23, 59))

    rows = [record("t1", 1), record("t1", 1), record("t2", 2), record(None, 2), record("t3", 2, "?", "-1"), record("t4", 3)]
    records = spark.createDataFrame(rows, RECORDS)
    lookup = spark.createDataFrame([("P", "card"), (None, "x"), ("P", "card")], "transaction_type_code string, transaction_type string")
    loads = ld.AuditedLoads(spark, f"{scratch}/loads")
    loads.run(records.limit(0), lookup)
    assert loads.published() is None and loads.report().count() == 0
    loads.run(records.where("loaded_at < '2025-06-03'"), lookup)
    assert sorted(r.transaction_id for r in loads.published().collect()) == ["t1", "t1"]
    for _ in range(2):
        loads.run(records, lookup, at_once=1)
        assert sorted(r.transaction_id for r in loads.published().collect()) == ["t1", "t1", "t4"]
    assert normalise(loads.report().collect()) == normalise([
        (date(2025, 6, 1), 2, None, None, 0, 2),
        (date(2025, 6, 2), 3, "not_null", "transaction_id", 1, 2),
        (date(2025, 6, 3), 1, None, None, 0, 3),
    ])
