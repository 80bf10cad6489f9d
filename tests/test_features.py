"""Trailing-window features on small hand-made inputs, and their laws."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trailwin.operators import features as fx
from trailwin.operators.windows import TrailingWindow
from trailwin.plans import features as pf
from trailwin.plans.feature_job import read_features_csv, run_feature_job
from trailwin.sources.csv_files import read_csv
from trailwin.sources.landed import enrich, lowercase_labels, typed_records

FACT = "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, transaction_type_code string, transaction_value string"
LOOKUP = "transaction_type_code string, transaction_type string"
D28, D29, D30 = date(2025, 6, 28), date(2025, 6, 29), date(2025, 6, 30)

# Invented lookup and records that give the nine sample output rows.
GOLDEN_LOOKUP = [("WRA", "Wire"), ("WRB", "WIRE"), ("CRD", "Card"), ("CSH", "Cash")]
GOLDEN_FACT = [
    ("ABC", "G01", "2025-06-21", "D", "CRD", "999.0"),
    ("ABC", "G02", "2025-06-24", "D", "WRA", "10.0"),
    ("ABC", "G03", "2025-06-25", "C", "WRB", "20.0"),
    ("ABC", "G04", "2025-06-28", "D", "WRA", "30.0"),
    ("ABC", "G05", "2025-06-30", "C", "WRA", "0.0"),
    ("DEF", "G06", "2025-06-23", "D", "WRA", "40.0"),
    ("DEF", "G07", "2025-06-24", "C", "CRD", "120.0"),
    ("DEF", "G08", "2025-06-26", "C", "WRB", "50.0"),
    ("DEF", "G09", "2025-06-27", "D", "CRD", "80.0"),
    ("DEF", "G10", "2025-06-29", "D", "CRD", "100.0"),
    ("XYZ", "G11", "2025-06-22", "C", "WRA", "60.0"),
    ("XYZ", "G12", "2025-06-25", "C", "CRD", "200.0"),
    ("XYZ", "G13", "2025-06-26", "D", "CSH", "500.0"),
    ("XYZ", "G14", "2025-06-27", "D", "WRB", "70.0"),
    ("XYZ", "G15", "2025-06-29", "C", "WRA", "80.0"),
    ("XYZ", "G16", "2025-06-30", "D", "CRD", "100.0"),
    ("XYZ", "G17", "2025-07-01", "D", "CRD", "999.0"),
    ("OLD", "G18", "2025-06-01", "C", "WRA", "90.0"),
]
GOLDEN_OUT = [
    (D28, "ABC", 1, 2, 0.0), (D28, "DEF", 1, 1, 200.0), (D28, "XYZ", 1, 1, 200.0),
    (D29, "ABC", 1, 2, 0.0), (D29, "DEF", 1, 1, 300.0), (D29, "XYZ", 1, 1, 200.0),
    (D30, "ABC", 2, 2, 0.0), (D30, "DEF", 1, 0, 300.0), (D30, "XYZ", 1, 1, 300.0),
]


def features_of(spark, fact_rows, lookup_rows, dates=(D28, D29, D30), days=7, strategy="auto"):
    fact = typed_records(spark.createDataFrame(fact_rows, FACT))
    lookup = lowercase_labels(spark.createDataFrame(lookup_rows, LOOKUP))
    window = TrailingWindow.of(dates, days)
    return fx.trailing_features(enrich(fact, lookup), window, fx.flagship_features(), strategy=strategy)


def by_key(rows):
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("strategy", ["join", "rollup"])
def test_golden_case(spark, strategy):
    got = features_of(spark, GOLDEN_FACT, GOLDEN_LOOKUP, strategy=strategy).collect()
    assert_same_rows(got, GOLDEN_OUT)


def test_golden_case_csv_to_csv(spark, scratch):
    fact_csv, lookup_csv, out = f"{scratch}/fact", f"{scratch}/lookup", f"{scratch}/out"
    spark.createDataFrame(GOLDEN_FACT, FACT).coalesce(1).write.csv(fact_csv, header=True)
    spark.createDataFrame(GOLDEN_LOOKUP, LOOKUP).coalesce(1).write.csv(lookup_csv, header=True)
    result = run_feature_job(read_csv(spark, fact_csv), read_csv(spark, lookup_csv), out)
    assert result.passed
    back = read_features_csv(spark, out, line_numbers=True).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in back] == GOLDEN_OUT
    assert len(result.preview) == 9
    parts = [p for p in spark.read.text(out).inputFiles()]
    assert len(parts) == 1


def test_window_is_closed_at_both_ends_and_one_day_windows(spark):
    rows = [
        ("A", "1", "2025-06-24", "C", "W", "1"),  # 6 days before: inside
        ("A", "2", "2025-06-23", "C", "W", "1"),  # 7 days before: outside
        ("A", "3", "2025-06-30", "C", "W", "1"),  # the reference date itself
        ("A", "4", "2025-07-01", "C", "W", "1"),  # after: outside
    ]
    lookup = [("W", "wire")]
    seven = by_key(features_of(spark, rows, lookup, dates=[D30]).collect())
    one = by_key(features_of(spark, rows, lookup, dates=[D30], days=1).collect())
    assert seven[(D30, "A")][0] == 2
    assert one[(D30, "A")][0] == 1


def test_sparse_rows_and_zero_rows(spark):
    rows = [("CASHONLY", "1", "2025-06-29", "D", "K", "5"), ("STALE", "2", "2025-05-01", "C", "W", "1")]
    got = by_key(features_of(spark, rows, [("K", "Cash"), ("W", "Wire")], dates=[D30]).collect())
    assert got == {(D30, "CASHONLY"): (0, 0, 0.0)}


def test_card_credits_and_debits_add(spark):
    rows = [("A", "1", "2025-06-29", "C", "K", "10"), ("A", "2", "2025-06-29", "D", "K", "4")]
    got = by_key(features_of(spark, rows, [("K", "card")], dates=[D30]).collect())
    assert got[(D30, "A")][2] == 14.0


def test_card_value_null_only_when_all_rows_are_card_with_null_amount(spark):
    lookup = [("K", "card"), ("W", "wire")]
    only_null_card = [("A", "1", "2025-06-29", "C", "K", None)]
    assert by_key(features_of(spark, only_null_card, lookup, dates=[D30]).collect())[(D30, "A")][2] is None
    with_wire = only_null_card + [("A", "2", "2025-06-29", "C", "W", "1")]
    assert by_key(features_of(spark, with_wire, lookup, dates=[D30]).collect())[(D30, "A")][2] == 0.0


def test_repeats_count_each_time(spark):
    row = ("A", "1", "2025-06-29", "C", "W", "1")
    assert by_key(features_of(spark, [row, row], [("W", "wire")], dates=[D30]).collect())[(D30, "A")][0] == 2
    twice = [("W", "wire"), ("W", "Wire")]
    assert by_key(features_of(spark, [row], twice, dates=[D30]).collect())[(D30, "A")][0] == 2


def test_dates_are_deduplicated_and_checked():
    assert TrailingWindow.of(["2025-06-30", "2025-06-30"]).dates == (D30,)
    with pytest.raises(ValueError):
        TrailingWindow.of(["soon"])
    with pytest.raises(ValueError):
        TrailingWindow.of(["2025-02-30"])
    with pytest.raises(ValueError):
        TrailingWindow.of([])
    for bad in (0, -1):
        with pytest.raises(ValueError):
            TrailingWindow.of(["2025-06-30"], bad)
    assert TrailingWindow.of(["2025-06-30"], 1).days == (1,)


def test_labels_and_directions_compare_exactly(spark):
    rows = [
        ("A", "1", "2025-06-29", "C", "UP", "1"),
        ("A", "2", "2025-06-29", "C", "SP", "1"),
        ("A", "3", "2025-06-29", "c", "UP", "1"),
    ]
    got = by_key(features_of(spark, rows, [("UP", "WIRE"), ("SP", " wire")], dates=[D30]).collect())
    assert got[(D30, "A")][:2] == (1, 0)


def test_null_customer_is_its_own_group(spark):
    rows = [(None, "1", "2025-06-29", "C", "W", "1"), (None, "2", "2025-06-30", "C", "W", "1")]
    got = by_key(features_of(spark, rows, [("W", "wire")], dates=[D30]).collect())
    assert got == {(D30, None): (2, 0, 0.0)}


def test_column_clashes_are_named(spark):
    fact = typed_records(spark.createDataFrame([("A", "1", "2025-06-29", "C", "W", "1")], FACT))
    lookup = lowercase_labels(spark.createDataFrame([("W", "wire")], LOOKUP))
    with pytest.raises(ValueError, match="transaction_type"):
        enrich(fact.withColumn("transaction_type", F.lit("x")), lookup)
    window = TrailingWindow.of([D30])
    with pytest.raises(ValueError, match="ref_date"):
        fx.trailing_features(enrich(fact, lookup).withColumn("ref_date", F.lit(D30)), window, fx.flagship_features())


def test_strategies_agree_on_landed_data(spark, mid_dir):
    window = TrailingWindow.of(["2025-06-01", "2025-06-02", "2025-06-05", "2025-06-30"], (1, 7, 30))
    rows = pf.enriched(spark, mid_dir)
    args = (rows, window, fx.flagship_features())
    joined = fx.trailing_features(*args, strategy="join", by_window_length=True).collect()
    rolled = fx.trailing_features(*args, strategy="rollup", by_window_length=True).collect()
    assert_same_rows(joined, rolled)


def test_rows_outside_every_window_change_nothing(spark, small_dir):
    window = TrailingWindow.of([D28, D29, D30])
    rows = pf.enriched(spark, small_dir)
    full = fx.trailing_features(rows, window, fx.flagship_features()).collect()
    inside = rows.where(F.col("transaction_date").between(window.first_day, window.last_day))
    assert_same_rows(full, fx.trailing_features(inside, window, fx.flagship_features()).collect())


def test_counts_never_fall_as_the_window_grows(spark, mid_dir):
    rows = pf.features_multi_window(spark, mid_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.customer_id, {})[r.window_days] = (r.feature_1, r.feature_2)
    for windows in per.values():
        lengths = sorted(windows)
        for a, b in zip(lengths, lengths[1:]):
            assert windows[a][0] <= windows[b][0] and windows[a][1] <= windows[b][1]


def test_point_in_time_never_exceeds_final(spark, mid_dir):
    pit = by_key(pf.point_in_time_features(spark, mid_dir).collect())
    final = by_key(pf.trailing_features(spark, mid_dir).collect())
    for k, v in pit.items():
        assert v[0] <= final[k][0] and v[1] <= final[k][1]


def test_backfill_agrees_with_flagship_on_shared_dates(spark, mid_dir):
    back = [r for r in pf.backfill_features(spark, mid_dir).collect() if r.ref_date in (D28, D29, D30)]
    assert_same_rows(back, pf.trailing_features(spark, mid_dir).collect())


def test_daily_rollup_sums_to_the_window(spark, small_dir):
    daily = pf.customer_daily_rollup(spark, small_dir)
    window = daily.where(F.col("transaction_date").between(date(2025, 6, 24), D30))
    summed = window.groupBy("customer_id").agg(
        F.sum("wire_credits"), F.sum("wire_debits"), F.sum(F.col("card_value").cast("decimal(38,12)")).cast("double")
    )
    flagship = [
        (r.customer_id, r.feature_1, r.feature_2, r.feature_3)
        for r in pf.trailing_features(spark, small_dir).collect()
        if r.ref_date == D30
    ]
    assert_same_rows(summed.collect(), flagship)


def test_one_pass_drift_equals_comparing_two_runs(spark, mid_dir):
    two_runs = fx.feature_drift(pf.point_in_time_features(spark, mid_dir), pf.trailing_features(spark, mid_dir))
    assert_same_rows(pf.late_row_feature_drift(spark, mid_dir).collect(), two_runs.collect())


def test_auto_strategy_follows_windows_per_day(spark, small_dir):
    import contextlib
    import io
    import re

    rows = pf.enriched(spark, small_dir)

    def shuffles(window):
        df = fx.trailing_features(rows, window, fx.flagship_features())
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return len(re.findall(r"(?<!Broadcast)Exchange \(\d+\)", buf.getvalue().split("\n\n")[0]))

    few = TrailingWindow.of([D28, D29, D30], 7)
    many = TrailingWindow.of([date(2025, 6, 1 + i) for i in range(30)], 7)
    assert few.multiplicity() == 3 and shuffles(few) == 1
    assert many.multiplicity() == 7 and shuffles(many) == 2


def test_sources_with_other_column_names_map_onto_the_job(spark, small_dir):
    from trailwin.sources.tables import read_table
    from trailwin.sources.landed import rename_columns

    # A made-up source naming the same fields differently.
    names = {
        "customer_id": "account_ref",
        "transaction_id": "booking_ref",
        "transaction_date": "booking_day",
        "credit_debit_code": "dr_cr",
        "transaction_type_code": "kind_code",
        "transaction_value": "amount_text",
    }
    source = read_table(spark, small_dir, "txn_raw").withColumnsRenamed(names)
    mapped = rename_columns(source, {v: k for k, v in names.items()})
    lookup = lowercase_labels(read_table(spark, small_dir, "txn_types"))
    window = TrailingWindow.of([D28, D29, D30])
    got = fx.trailing_features(enrich(typed_records(mapped), lookup), window, fx.flagship_features())
    assert_same_rows(got.collect(), pf.trailing_features(spark, small_dir).collect())


def test_command_line_job(spark, scratch):
    from trailwin.__main__ import main

    fact_csv, lookup_csv = f"{scratch}/fact", f"{scratch}/lookup"
    spark.createDataFrame(GOLDEN_FACT, FACT).coalesce(1).write.csv(fact_csv, header=True)
    spark.createDataFrame(GOLDEN_LOOKUP, LOOKUP).coalesce(1).write.csv(lookup_csv, header=True)
    args = ["--records", fact_csv, "--types", lookup_csv, "--output", f"{scratch}/out"]
    assert main(args) == 0
    back = read_features_csv(spark, f"{scratch}/out").collect()
    assert_same_rows(back, GOLDEN_OUT)
    assert main(args) == 1  # the output folder exists and --overwrite was not given
    assert main([*args, "--overwrite"]) == 0
    bad = f"{scratch}/bad"
    # A made-up negative amount makes the gate fail.
    spark.createDataFrame(GOLDEN_FACT + [("ABC", "G99", "2025-06-29", "C", "CRD", "-1")], FACT).coalesce(1).write.csv(
        bad, header=True
    )
    assert main(["--records", bad, "--types", lookup_csv, "--output", f"{scratch}/out2"]) == 2


def test_double_sums_keep_nan_and_exact_sums_leave_it_out(spark):
    # Typed rows made up for the test, with a NaN card amount.
    rows = spark.createDataFrame(
        [("A", date(2025, 6, 29), "C", "card", float("nan")), ("A", date(2025, 6, 29), "C", "card", 2.5)],
        "customer_id string, transaction_date date, credit_debit_code string, transaction_type string, transaction_value double",
    )
    window = TrailingWindow.of([D30])
    plain = fx.trailing_features(rows, window, fx.flagship_features()).first()
    exact = fx.trailing_features(rows, window, fx.flagship_features(exact_scale=12)).first()
    assert plain.feature_3 != plain.feature_3  # NaN
    assert exact.feature_3 == 2.5


def test_job_sums_keep_small_amounts(spark):
    from trailwin.plans.common import job_features

    rows = spark.createDataFrame(
        [("A", date(2025, 6, 29), "C", "card", 0.0000004)] * 3,
        "customer_id string, transaction_date date, credit_debit_code string, transaction_type string, transaction_value double",
    )
    assert fx.trailing_features(rows, TrailingWindow.of([D30]), job_features()).first().feature_3 == 0.0000012


def test_command_line_job_reads_parquet_and_rejects_bad_dates(spark, scratch, small_dir):
    from trailwin.__main__ import main

    base = ["--records", f"{small_dir}/txn_raw.parquet", "--types", f"{small_dir}/txn_types.parquet"]
    # The landed table breaks the not-null rule, so the gate stops the run.
    assert main([*base, "--format", "parquet", "--output", f"{scratch}/out"]) == 2
    assert main([*base, "--format", "parquet", "--output", f"{scratch}/out2", "--dates", "soon"]) == 1


def test_daily_windows_for_backfills():
    w = TrailingWindow.daily("2025-06-01", "2025-06-30", 7)
    assert len(w.dates) == 30 and w.dates[0] == date(2025, 6, 1) and w.dates[-1] == D30
    weekly = TrailingWindow.daily("2025-01-05", "2025-06-29", 7, step_days=7)
    assert len(weekly.dates) == 26 and weekly.multiplicity() == 1
    with pytest.raises(ValueError):
        TrailingWindow.daily("2025-06-30", "2025-06-01")


def test_command_line_daily_backfill(spark, scratch):
    from trailwin.__main__ import main

    fact_csv, lookup_csv = f"{scratch}/fact", f"{scratch}/lookup"
    spark.createDataFrame(GOLDEN_FACT, FACT).coalesce(1).write.csv(fact_csv, header=True)
    spark.createDataFrame(GOLDEN_LOOKUP, LOOKUP).coalesce(1).write.csv(lookup_csv, header=True)
    args = ["--records", fact_csv, "--types", lookup_csv, "--output", f"{scratch}/out"]
    assert main([*args, "--daily", "2025-06-28", "2025-06-30"]) == 0
    assert_same_rows(read_features_csv(spark, f"{scratch}/out").collect(), GOLDEN_OUT)
