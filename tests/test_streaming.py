"""Streaming jobs on made-up landing files, stopped and started again.

All landed rows below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from trailwin.sources import drops as dx
from trailwin.streaming import daily_totals as dt
from trailwin.streaming import dedupe as dd
from trailwin.streaming import drop_ingest as di

RAW = (
    "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, "
    "transaction_type_code string, transaction_value string, channel string, narrative string, loaded_at timestamp"
)


def row(cust, tid, day, value, landed):
    return (cust, tid, day, "C", "W", value, "web", "n", landed)


def run(start, spark, landing, schema):
    query = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing))
    if query is not None:
        query.awaitTermination()


def test_dedupe_passes_first_landed_once_across_restarts(spark, scratch):
    landing, work = f"{scratch}/land", f"{scratch}/work"
    first = [
        row("A", "T1", "2025-06-01", "5.00", datetime(2025, 6, 2, 3)),
        row("A", "T1", "2025-06-01", "6.00", datetime(2025, 6, 2, 1)),
        row("B", None, "2025-06-01", "1.00", datetime(2025, 6, 2, 1)),
    ]
    later = [row("A", "T1", "2025-06-01", "7.00", datetime(2025, 6, 3, 1)), row("C", "T2", "2025-06-02", "1", datetime(2025, 6, 3, 2))]

    def start(s):
        return dd.run_first_landed(s, work)

    spark.createDataFrame(first, RAW).coalesce(1).write.mode("append").parquet(landing)
    run(start, spark, landing, RAW)
    spark.createDataFrame(later, RAW).coalesce(1).write.mode("append").parquet(landing)
    run(start, spark, landing, RAW)
    run(start, spark, landing, RAW)
    got = sorted((r.transaction_id, r.transaction_value) for r in dd.read_first_landed(spark, work).collect())
    assert got == [("T1", "6.00"), ("T2", "1")]


def test_daily_totals_accept_three_days_late(spark, scratch):
    landing, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    rows = [
        row("A", "T1", "2025-06-01", "1.00", datetime(2025, 6, 2, 1)),
        row("A", "T2", "2025-06-01", "2.00", datetime(2025, 6, 4, 23, 59)),
        row("B", "T3", "2025-06-01", None, datetime(2025, 6, 4, 23, 59)),
        row("C", "T4", "2025-06-01", "4.00", datetime(2025, 6, 5, 0, 0)),
        row("C", "T5", "bad", "4.00", datetime(2025, 6, 5, 0, 0)),
    ]

    def start(s):
        return dt.start_daily_totals(s, out, ck)

    spark.createDataFrame(rows[:2], RAW).coalesce(1).write.mode("append").parquet(landing)
    run(start, spark, landing, RAW)
    spark.createDataFrame(rows[2:], RAW).coalesce(1).write.mode("append").parquet(landing)
    run(start, spark, landing, RAW)
    got = [tuple(r) for r in dt.read_daily_totals(spark, out).collect()]
    assert got == [(datetime(2025, 6, 1).date(), 3, 3.0, 2)]
    assert [tuple(r)[1] for r in dt.late_row_counts(spark, out).collect()] == [1]


def test_drop_stream_equals_batch_reader(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/txn_drops.parquet")
    landing, out, ck = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ck"
    ids = [r[0] for r in lines.select("drop_id").distinct().orderBy("drop_id").collect()]
    for i, d in enumerate(ids):
        lines.where(F.col("drop_id") == d).coalesce(1).write.mode("append").parquet(landing)
        if i == len(ids) // 2:
            di.start_drop_ingest(spark, landing, out, ck).awaitTermination()
    di.start_drop_ingest(spark, landing, out, ck).awaitTermination()
    di.start_drop_ingest(spark, landing, out, ck).awaitTermination()
    assert_same_rows(di.read_ingested(spark, out).collect(), dx.read_drops(lines).records.collect())


def test_a_replayed_batch_is_written_once(spark, scratch):
    from trailwin.streaming.sinks import read_batches, write_batch_once

    first = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch_once(first, f"{scratch}/out", 7)
    write_batch_once(spark.createDataFrame([(9,)], "x int"), f"{scratch}/out", 7)
    assert sorted(r.x for r in read_batches(spark, f"{scratch}/out").collect()) == [1, 2]


def test_a_half_written_batch_is_written_again_and_never_read(spark, scratch):
    from trailwin.streaming.sinks import latest_batch, read_batches, write_batch_once

    out = f"{scratch}/out"
    # Made up for the test: what an attempt leaves that stopped before its end.
    spark.createDataFrame([(1,)], "x int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch=000000003/attempt=stopped")
    write_batch_once(spark.createDataFrame([(1,), (2,)], "x int"), out, 3)
    assert sorted(r.x for r in read_batches(spark, out).collect()) == [1, 2]
    assert sorted(r.x for r in latest_batch(spark, out).collect()) == [1, 2]


def test_dedupe_catches_up_after_a_stop_between_stages(spark, scratch):
    landing, work = f"{scratch}/land", f"{scratch}/work"
    first = [row("A", "T1", "2025-06-01", "5.00", datetime(2025, 6, 2, 1))]
    later = [row("A", "T1", "2025-06-01", "6.00", datetime(2025, 6, 3, 1)), row("B", "T2", "2025-06-02", "1", datetime(2025, 6, 3, 2))]
    spark.createDataFrame(first, RAW).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1).parquet(landing)
    # Stage 1 alone, as a run stopped before stage 2 passed its file on.
    dd.start_batch_firsts(stream, f"{work}/firsts", f"{work}/checkpoints/firsts").awaitTermination()
    spark.createDataFrame(later, RAW).coalesce(1).write.mode("append").parquet(landing)
    dd.run_first_landed(spark.readStream.schema(RAW).option("maxFilesPerTrigger", 1).parquet(landing), work)
    got = sorted((r.transaction_id, r.transaction_value) for r in dd.read_first_landed(spark, work).collect())
    assert got == [("T1", "5.00"), ("T2", "1")]


def test_rows_of_ids_that_occur_once_are_not_exchanged(spark):
    from trailwin.streaming.dedupe import batch_firsts

    # Landed rows made up for the test.
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "late"), ("b", 1, "first"), (None, 1, "y")], "transaction_id string, loaded_at int, note string")
    got = batch_firsts(rows)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "x"), ("b", 1, "first")]
    assert "LeftAnti" in got._jdf.queryExecution().executedPlan().toString()
