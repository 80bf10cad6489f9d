"""CSV in and out, delivered files and the partitioned and incremental tables."""

from __future__ import annotations

import csv
import io
import os
from datetime import date

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trailwin.operators import features as fx
from trailwin.plans import feature_job as fj
from trailwin.plans import features as pf
from trailwin.plans.common import raw_records, transaction_types
from trailwin.sources import drops as dx
from trailwin.sources.csv_files import read_csv, with_line_numbers, write_csv
from trailwin.sources.tables import read_table
from trailwin.sources.landed import typed_records

REQUIRED = ["customer_id", "transaction_id", "transaction_date", "credit_debit_code", "transaction_type_code", "transaction_value"]


def test_csv_binds_by_name_and_keeps_text(spark, scratch):
    path = f"{scratch}/in"
    with open(f"{scratch}/src.csv", "w") as fh:
        fh.write("transaction_value,customer_id,transaction_id\n1.5,007,T1\n2.5,7,T2\n")
    os.makedirs(path)
    os.rename(f"{scratch}/src.csv", f"{path}/part.csv")
    df = read_csv(spark, path, {"transaction_value": "double"})
    got = sorted((r.customer_id, r.transaction_value) for r in df.collect())
    assert got == [("007", 1.5), ("7", 2.5)]


def test_single_part_overwrite_and_empty_frame(spark, scratch):
    out = f"{scratch}/out"
    df = spark.createDataFrame([(" a ", 1)], "k string, v int")
    write_csv(df, out, single_part=True)
    write_csv(df.limit(0), out, single_part=True, mode="overwrite")
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out}/{parts[0]}") as fh:
        assert fh.read().strip() == "k,v"


def test_write_keeps_white_space_and_numbers_lines(spark, scratch):
    out = f"{scratch}/ws"
    rows = [(f"C{i:03d} ", i) for i in range(50)] + [(None, 99)]
    write_csv(spark.createDataFrame(rows, "k string, v int"), out, order_by=[F.col("v")], single_part=True)
    back = with_line_numbers(read_csv(spark, out, {"v": "int"})).orderBy("line_no").collect()
    assert [r.line_no for r in back] == list(range(1, 52))
    assert [r.v for r in back] == sorted(v for _, v in rows)
    assert back[0].k == "C000 " and back[-1].k is None


def test_features_csv_export_round_trip(spark, small_dir):
    back = fj.features_csv_export(spark, small_dir).collect()
    flagship = pf.trailing_features(spark, small_dir).collect()
    assert_same_rows([tuple(r)[1:] for r in back], flagship)
    ordered = [(r.ref_date, r.customer_id is not None, r.customer_id or "") for r in sorted(back, key=lambda r: r.line_no)]
    assert ordered == sorted(ordered)


def brute_force_drops(lines):
    """Read delivered files with Python's csv module, one file at a time."""
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append(r)
    out = []
    for name, rows in files.items():
        rows.sort(key=lambda r: r.line_no)
        header = rows[0].line.split(",") if rows[0].line_no == 1 else []
        if not set(REQUIRED) <= set(header):
            continue
        for r in rows[1:]:
            if r.line == "":
                continue
            fields = next(csv.reader(io.StringIO(r.line)))
            if len(fields) != len(header):
                continue
            rec = dict(zip(header, [f if f != "" else None for f in fields]))
            out.append((name, r.line_no, *[rec.get(c) for c in REQUIRED], rec.get("channel")))
    return out


def test_drop_reader_matches_brute_force(spark, small_dir):
    lines = read_table(spark, small_dir, "txn_drops")
    expected = spark.createDataFrame(
        brute_force_drops(lines.collect()),
        "file_name string, line_no long, customer_id string, transaction_id string, transaction_date string, "
        "credit_debit_code string, transaction_type_code string, transaction_value string, channel string",
    )
    expected = typed_records(expected).collect()
    assert_same_rows(dx.read_drops(lines).records.collect(), expected)


def test_drop_reader_on_made_up_files(spark):
    # Delivered lines made up for the test: a reordered header, a quoted
    # amount, a short record, a blank line, and a file lacking the amount.
    rows = [
        ("f1", 1, 1, "transaction_id,customer_id,transaction_date,transaction_value,credit_debit_code,transaction_type_code"),
        ("f1", 1, 2, 'T1,C1,2025-06-01,"3,946.77",D,W'),
        ("f1", 1, 3, "T2,C1,2025-06-31,12.50,C,W"),
        ("f1", 1, 4, ""),
        ("f1", 1, 5, "T3,C2"),
        ("f2", 2, 1, "customer_id,transaction_id,transaction_date,credit_debit_code,transaction_type_code"),
        ("f2", 2, 2, "C9,T9,2025-06-01,C,W"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, drop_id long, line_no long, line string")
    result = dx.read_drops(lines)
    recs = {r.line_no: r for r in result.records.collect()}
    assert set(recs) == {2, 3}
    assert recs[2].customer_id == "C1" and recs[2].transaction_value is None
    assert recs[3].transaction_date is None and recs[3].transaction_value == 12.5
    assert [(r.file_name, r.line_no) for r in result.quarantine.collect()] == [("f1", 5)]
    assert [(r.file_name, r.missing_columns) for r in result.rejected.collect()] == [("f2", ["transaction_value"])]
    quality = {r.file_name: r for r in dx.line_quality(lines).collect()}
    assert (quality["f1"].lines, quality["f1"].blank, quality["f1"].records, quality["f1"].malformed) == (5, 1, 3, 1)
    assert quality["f1"].header_ok and not quality["f2"].header_ok


def test_partitioned_write_replaces_only_written_dates(spark, scratch):
    path = f"{scratch}/t"
    schema = "ref_date date, customer_id string, feature_1 bigint, feature_2 bigint, feature_3 double"
    first = [(date(2025, 6, 1), "A", 1, 1, 1.0), (date(2025, 6, 8), "A", 2, 2, 2.0)]
    fj.write_partitioned_features(spark.createDataFrame(first, schema), path)
    fj.write_partitioned_features(spark.createDataFrame([(date(2025, 6, 8), "B", 9, 9, 9.0)], schema), path)
    got = sorted(tuple(r) for r in fj.read_partitioned_features(spark, path).collect())
    assert got == [(date(2025, 6, 1), "A", 1, 1, 1.0), (date(2025, 6, 8), "B", 9, 9, 9.0)]
    folders = sorted(f for f in os.listdir(path) if f.startswith("ref_date="))
    assert folders == ["ref_date=2025-06-01", "ref_date=2025-06-08"]


def test_incremental_refresh_survives_a_stop(spark, small_dir, scratch):
    raw = raw_records(spark, small_dir)
    lookup = transaction_types(spark, small_dir)
    refresh = fj.FeatureRefresh(spark, f"{scratch}/state")
    cut = F.timestamp_micros(F.lit(1_746_057_600_000_000))  # 2025-05-01 00:00 UTC
    assert refresh.run_once(raw, lookup, landed_before=cut)
    # A run that writes its version but stops before committing.
    refresh.run_once(raw, lookup, commit=False)
    assert refresh.run_once(raw, lookup)
    assert not refresh.run_once(raw, lookup)
    assert_same_rows(refresh.result().collect(), pf.trailing_features(spark, small_dir).collect())


def test_feature_preview_is_sorted_prefix(spark, small_dir):
    full = pf.trailing_features(spark, small_dir).collect()
    first = sorted(full, key=lambda r: (r.ref_date, r.customer_id is not None, r.customer_id or ""))[:20]
    got = sorted(fx.preview_features(pf.trailing_features(spark, small_dir)).collect(), key=lambda r: r.row_no)
    assert [tuple(r)[1:] for r in got] == [tuple(r) for r in first]


def test_drop_file_validation_matches_brute_force(spark, small_dir):
    from trailwin.plans import ingest as pi

    lines = read_table(spark, small_dir, "txn_drops")
    lookup = {r[0] for r in read_table(spark, small_dir, "txn_types").collect() if r[0] is not None}
    typed = typed_records(
        spark.createDataFrame(
            brute_force_drops(lines.collect()),
            "file_name string, line_no long, customer_id string, transaction_id string, transaction_date string, "
            "credit_debit_code string, transaction_type_code string, transaction_value string, channel string",
        )
    ).collect()
    accepted = {r.file_name for r in dx.read_drops(lines).accepted.collect()}
    expected = {f: [0] * 7 for f in accepted}
    for r in typed:
        c = expected[r.file_name]
        flags = [
            True,
            r.customer_id is None,
            r.transaction_id is None,
            r.transaction_date is None,
            r.credit_debit_code is not None and r.credit_debit_code not in ("C", "D"),
            r.transaction_value is not None and r.transaction_value < 0,
            r.transaction_type_code is not None and r.transaction_type_code not in lookup,
        ]
        for i, f in enumerate(flags):
            c[i] += int(f)
    got = {r.file_name: (list(r)[1:8], r.passed) for r in pi.drop_file_validation(spark, small_dir).collect()}
    assert got == {f: (c, all(x == 0 for x in c[1:])) for f, c in expected.items()}


def test_typed_table_prunes_partitions(spark, small_dir, scratch):
    from trailwin.operators.windows import TrailingWindow
    from trailwin.sources.landed import enrich, lowercase_labels, write_typed_table

    path = f"{scratch}/typed"
    write_typed_table(read_table(spark, small_dir, "txn_raw"), path)
    typed = spark.read.parquet(path)
    window = TrailingWindow.of([date(2025, 6, 28), date(2025, 6, 29), date(2025, 6, 30)])
    lookup = lowercase_labels(read_table(spark, small_dir, "txn_types"))
    got = fx.trailing_features(enrich(typed, lookup), window, fx.flagship_features())
    assert_same_rows(got.collect(), pf.trailing_features(spark, small_dir).collect())
    import contextlib
    import io as _io

    buf = _io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(transaction_date" in buf.getvalue()


def test_refresh_rewrites_only_the_dates_new_rows_reach(spark, scratch):
    from datetime import datetime

    from trailwin.operators.windows import TrailingWindow

    # Landed rows made up for the test: the second batch only reaches June.
    schema = (
        "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, "
        "transaction_type_code string, transaction_value string, loaded_at timestamp"
    )
    first = [
        ("A", "T1", "2025-03-01", "C", "W", "1", datetime(2025, 3, 2, 1)),
        ("A", "T2", "2025-06-28", "C", "K", "5", datetime(2025, 6, 28, 9)),
    ]
    second = [("A", "T3", "2025-06-29", "D", "W", "1", datetime(2025, 7, 1, 1))]
    lookup = spark.createDataFrame([("W", "wire"), ("K", "card")], "transaction_type_code string, transaction_type string")
    window = TrailingWindow.of(["2025-03-02", "2025-06-29"], 7)
    refresh = fj.FeatureRefresh(spark, f"{scratch}/state", window)
    assert refresh.run_once(spark.createDataFrame(first, schema), lookup)
    before = fj.FeatureRefresh._parts(refresh.last_commit())
    assert refresh.run_once(spark.createDataFrame(first + second, schema), lookup)
    after = fj.FeatureRefresh._parts(refresh.last_commit())
    assert after["2025-03-02"] == before["2025-03-02"]
    assert after["2025-06-29"] != before["2025-06-29"]
    got = sorted(tuple(r) for r in refresh.result().collect())
    assert got == [(date(2025, 3, 2), "A", 1, 0, 0.0), (date(2025, 6, 29), "A", 0, 1, 5.0)]


def test_redelivered_files_can_be_skipped(spark, small_dir):
    lines = read_table(spark, small_dir, "txn_drops")
    twins = {r.file_name for r in dx.content_twins(lines).collect()}
    assert twins
    kept = dx.read_drops(dx.without_redeliveries(lines)).records
    everything = dx.read_drops(lines).records
    assert {r.file_name for r in kept.select("file_name").distinct().collect()} & twins == set()
    assert kept.count() == everything.where(~F.col("file_name").isin(list(twins))).count()


def test_drop_file_ingest_writes_and_reads_back(spark, small_dir, scratch):
    from trailwin.plans import ingest as pi

    lines = read_table(spark, small_dir, "txn_drops")
    expected = dx.read_drops(lines).records.collect()
    assert_same_rows(pi.drop_file_ingest(spark, small_dir).collect(), expected)
    # A made-up delivery with no malformed lines still reads back an empty quarantine.
    clean = spark.createDataFrame(
        [("f", 1, 1, ",".join(REQUIRED)), ("f", 1, 2, "C1,T1,2025-06-01,C,W,1.00")],
        "file_name string, drop_id long, line_no long, line string",
    )
    result = dx.read_drops(clean)
    paths = dx.write_drop_read(result, f"{scratch}/out")
    assert dx.read_written(spark, paths, "quarantine", result.columns).count() == 0
    assert dx.read_written(spark, paths, "records", result.columns).count() == 1


def test_type_inference_is_opt_in(spark, scratch):
    path = f"{scratch}/ids"
    write_csv(spark.createDataFrame([("007", "1.5")], "id string, v string"), path)
    assert read_csv(spark, path).first().id == "007"
    inferred = read_csv(spark, path, infer=True).first()
    assert inferred.id == 7 and inferred.v == 1.5


def test_text_survives_csv_exactly(spark, scratch):
    texts = [None, "", " ", "a\nb", "a\r\nb", "\n", '"', 'a"b', '""', "a\\", '\\"', ",", "a,b\n,", "NULL", "é ü", "#x", "'", " pad "]
    rows = [(str(i), t, t) for i, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, "i string, a string, b string"), f"{scratch}/texts")
    back = read_csv(spark, f"{scratch}/texts", multiline=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_lookup_and_features_with_odd_texts_survive_csv(spark, scratch):
    from trailwin.plans import feature_job as fj
    from trailwin.plans import ingest as pi
    from trailwin.plans.features import trailing_features

    # Ids and labels made up for the test: empty, and with a line break.
    names = "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, transaction_type_code string, transaction_value string"
    rows = [(c, f"T{i}", "2025-06-29", "C", "CRD", "5") for i, c in enumerate(["", None, "a\nb", 'q"'])]
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/txn_raw.parquet")
    types = [("CRD", "Card"), ("", "A\nB"), (None, ""), ("X", None)]
    spark.createDataFrame(types, "transaction_type_code string, transaction_type string").write.parquet(f"{scratch}/txn_types.parquet")
    key = lambda r: tuple((x is not None, str(x)) for x in r)
    got = sorted(map(tuple, pi.scan_lookup_csv(spark, scratch).collect()), key=key)
    assert got == sorted([("CRD", "card"), ("", "a\nb"), (None, ""), ("X", None)], key=key)
    exported = fj.features_csv_export(spark, scratch).collect()
    assert sorted(r.line_no for r in exported) == list(range(1, len(exported) + 1))
    assert sorted((tuple(r)[1:] for r in exported), key=key) == sorted(map(tuple, trailing_features(spark, scratch).collect()), key=key)


def test_timestamps_give_utc_dates_in_any_session(spark):
    from datetime import date, datetime, timezone

    from trailwin.sources.landed import restrict_dates, typed_records

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(datetime(2025, 6, d, h, tzinfo=timezone.utc),) for d, h in ((29, 23), (30, 1), (30, 23))] + [(datetime(2025, 7, 1, tzinfo=timezone.utc),)]
        landed = spark.createDataFrame(rows, "transaction_date timestamp")
        assert [r[0].day for r in typed_records(landed).collect()] == [29, 30, 30, 1]
        assert restrict_dates(landed, date(2025, 6, 30), date(2025, 6, 30)).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_redelivered_files_are_loaded_once(spark, odd_dir):
    from trailwin.plans import ingest as pi

    skipped = [r.file_name for r in pi.redelivered_drops(spark, odd_dir).collect()]
    every = pi.drop_file_ingest(spark, odd_dir)
    assert skipped
    assert_same_rows(pi.drop_file_redelivery_skip(spark, odd_dir).collect(), every.where(~F.col("file_name").isin(skipped)).collect())
