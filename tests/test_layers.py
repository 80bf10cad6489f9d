"""Bronze, silver and gold tables against plain Python; small rows are made up for the test."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from tests.conftest import assert_same_rows, normalise
from trailwin.operators.windows import REF_DATE, TrailingWindow
from trailwin.plans import layers as ly
from trailwin.plans.common import raw_records, transaction_types
from trailwin.plans.feature_runs import listed_dates
from trailwin.plans.ingest import drop_file_redelivery_skip, typed_transactions

RECORDS = (
    "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, "
    "transaction_type_code string, transaction_value string, channel string, narrative string, loaded_at timestamp"
)
TEXTS = ("customer_id", "transaction_date", "credit_debit_code", "transaction_type_code", "transaction_value")


def expected_gold(spark, folder):
    """The features of the last good row of each transaction, row by row."""
    labels = defaultdict(list)
    for r in transaction_types(spark, folder).collect():
        labels[r.transaction_type_code].append(r.transaction_type)
    found = [((0, r.file_name, r.line_no), r) for r in drop_file_redelivery_skip(spark, folder).collect()]
    landed = raw_records(spark, folder).collect()
    for text, r in zip(landed, typed_transactions(spark, folder).collect()):
        found.append(((1, r.loaded_at, tuple((text[c] is not None, text[c] or "") for c in TEXTS)), r))
    last = {}
    for order, r in found:
        missing = None in (r.customer_id, r.transaction_id, r.transaction_date)
        unknown = r.transaction_type_code is not None and r.transaction_type_code not in labels
        if missing or unknown or r.credit_debit_code not in (None, "C", "D") or (r.transaction_value or 0) < 0:
            continue
        if r.transaction_id not in last or order > last[r.transaction_id][0]:
            last[r.transaction_id] = order, r
    gold, dates = {}, listed_dates(spark, folder)
    for _, r in last.values():
        for d in dates:
            if not d - timedelta(days=6) <= r.transaction_date <= d or r.transaction_type_code is None:
                continue
            for label in labels[r.transaction_type_code]:
                sums = gold.setdefault((d, r.customer_id), [0, 0, None])
                sums[0] += label == "wire" and r.credit_debit_code == "C"
                sums[1] += label == "wire" and r.credit_debit_code == "D"
                value = r.transaction_value if label == "card" else 0.0
                if value is not None:
                    sums[2] = (sums[2] or 0.0) + value
    return [(*key, *sums) for key, sums in gold.items()]


def test_gold_equals_plain_python(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_same_rows(ly.medallion_feature_build(spark, folder).collect(), expected_gold(spark, folder))


def test_last_good_row_wins_and_builds_replace(spark, scratch):
    early, late = datetime(2025, 6, 1, 8), datetime(2025, 6, 2, 8)

    def record(customer, key, value, at, direction="C"):
        return (customer, key, "2025-06-01", direction, "P", value, None, None, at)

    rows = [
        record("A", "t1", "1", early), record("A", "t1", "2", late), record("A", "t1", "-3", late),
        record("A", "t2", "10", early), record("A", "t2", "9", early), record("A", "t2", None, early),
        record("A", None, "5", late), record("A", "t3", "-1", late, "X"),
    ]
    header = "transaction_id,customer_id,transaction_date,transaction_value,credit_debit_code,transaction_type_code"
    lines = [("f", "f.csv", i + 1, text) for i, text in enumerate([header, "t1,A,2025-06-01,70,C,P", "t4,A,2025-06-01,40,C,P", "t4,A,2025-06-01,50,C,P"])]
    records = spark.createDataFrame(rows, RECORDS)
    files = spark.createDataFrame(lines, "drop_id string, file_name string, line_no long, line string")
    lookup = spark.createDataFrame([("P", "card")], "transaction_type_code string, transaction_type string")
    tables, window = ly.LayeredTables(spark, f"{scratch}/layers"), TrailingWindow.of("2025-06-01")
    assert tables.current() is None
    first = tables.build(records, files, lookup, window)
    # Landed text decides between equal landing times: "9" comes after "10".
    assert {r.transaction_id: r.transaction_value for r in first.silver.collect()} == {"t1": 2.0, "t2": 9.0, "t4": 50.0}
    reasons = {tuple(r.reasons) for r in first.quarantine.collect()}
    assert reasons == {
        ("non_negative:transaction_value",),
        ("not_null:transaction_id",),
        ("accepted_values:credit_debit_code", "non_negative:transaction_value"),
    }
    second = tables.build(records.union(records.limit(3)), files, lookup, window)
    assert tables.current() == second != first
    assert normalise(second.gold.collect()) == normalise(first.gold.collect()) and first.gold.first().feature_3 == 61.0
    empty = tables.build(records.limit(0), files.limit(0), lookup, window)
    assert (empty.bronze.count(), empty.silver.count(), empty.gold.count()) == (0, 0, 0)
    assert empty.gold.columns[0] == REF_DATE


def test_only_rows_of_repeated_transactions_are_exchanged(spark):
    from trailwin.operators.joins import split_repeated

    rows = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 1), ("c", 3)], "id string, n int")
    once, often = split_repeated(rows, "id")
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("c", 3)]
    assert sorted((r.id or "", r.n) for r in often.collect()) == [("", 1), ("", 1), ("b", 1), ("b", 2)]
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
