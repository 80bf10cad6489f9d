"""Repeats, corrections and the latest-version table.

All records below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime

from tests.conftest import assert_same_rows
from trailwin.operators import history as hx
from trailwin.plans import ingest as pi
from trailwin.plans.common import raw_records

SCHEMA = "transaction_id string, customer_id string, transaction_value string, loaded_at timestamp"


def test_merge_in_any_order_gives_the_same_table(spark, small_dir):
    raw = raw_records(spark, small_dir)
    expected = hx.latest_versions(raw)
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    order = list(range(3))
    random.Random(5).shuffle(order)
    current = None
    for i in order:
        current = hx.merge_latest(current, parts[i])
    key_cols = ["transaction_id", "loaded_at", "rows"]
    assert_same_rows(current.select(*key_cols).collect(), expected.select(*key_cols).collect())


def test_latest_versions_query_keeps_the_last_landed_row(spark, small_dir):
    got = {r.transaction_id: r for r in pi.latest_transaction_versions(spark, small_dir).collect()}
    raw = raw_records(spark, small_dir).collect()
    last, count = {}, {}
    for r in raw:
        if r.transaction_id is None:
            continue
        count[r.transaction_id] = count.get(r.transaction_id, 0) + 1
        if r.transaction_id not in last or r.loaded_at > last[r.transaction_id]:
            last[r.transaction_id] = r.loaded_at
    assert set(got) == set(last)
    for k, r in got.items():
        assert r.loaded_at == last[k] and r.rows == count[k]


def test_correction_replaces_and_copies_are_one_version(spark):
    t1, t2 = datetime(2025, 6, 1, 1), datetime(2025, 6, 2, 1)
    rows = [("T1", "A", "10.00", t1), ("T1", "A", "10.00", t1), ("T1", "A", "12.00", t2), (None, "B", "1", t1)]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = hx.latest_versions(df).collect()
    assert [(r.transaction_id, r.transaction_value, r.rows) for r in latest] == [("T1", "12.00", 3)]
    conflicts = hx.conflicting_ids(df).collect()
    assert [(r.transaction_id, r.versions, r.rows) for r in conflicts] == [("T1", 2, 3)]
    dups = hx.duplicate_rows(df).collect()
    assert [(r.transaction_id, r.copies) for r in dups] == [("T1", 2)]


def test_near_duplicate_ids(spark):
    rows = [("C1",), ("C1 ",), ("c1",), ("C2",), (None,)]
    got = hx.near_duplicate_ids(spark.createDataFrame(rows, "customer_id string")).collect()
    assert [(r.normalized_id, r.variants, r.rows) for r in got] == [("C1", ["C1", "C1 ", "c1"], 3)]


def test_narrow_duplicate_search_equals_the_direct_one(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        raw = raw_records(spark, folder)
        assert_same_rows(hx.duplicate_rows(raw, narrow=True).collect(), hx.duplicate_rows(raw).collect())


def test_merges_write_in_proportion_to_the_rows():
    for rows in ([], [5], [1] * 40, [100, *[1] * 30], [1, 50, 3, 0, 7]):
        starts = hx.merge_starts(rows)
        assert starts == sorted(set(starts)) and starts[:1] == [0][: len(rows)]
        written = sum(sum(rows[:end]) for end in [*starts[1:], len(rows)][: len(starts)])
        assert written <= 4 / 3 * sum(rows)
