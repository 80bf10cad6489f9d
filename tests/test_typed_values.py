"""Very large and very small amounts, times of day and stray line breaks, made up for these tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from trailwin.functions.aggregates import exact_sum
from trailwin.functions.parsing import parse_iso_date, parse_plain_number
from trailwin.sources.landed import restrict_dates


def test_sums_keep_large_and_tiny_amounts(spark):
    large = spark.createDataFrame([(1e22,), (1.0,)], "v double")
    assert large.agg(exact_sum(F.col("v"))).first()[0] == 1e22 + 1
    tiny = spark.createDataFrame([(4e-7,)] * 3, "v double")
    assert tiny.agg(exact_sum(F.col("v"))).first()[0] == 1.2e-6


def test_last_day_includes_its_times(spark):
    rows = [(datetime.datetime(2025, 6, day, hour),) for day, hour in ((29, 23), (30, 0), (30, 10))] + [(datetime.datetime(2025, 7, 1),)]
    days = spark.createDataFrame(rows, "transaction_date timestamp")
    last = datetime.date(2025, 6, 30)
    assert restrict_dates(days, last, last).count() == 2


def test_line_break_after_a_value_is_rejected(spark):
    rows = spark.createDataFrame([("2025-06-30\n", "5.00\n"), ("2025-06-30", "5.00")], "d string, v string")
    got = rows.select(parse_iso_date("d"), parse_plain_number("v")).collect()
    assert [tuple(r) for r in got] == [(None, None), (datetime.date(2025, 6, 30), 5.0)]


def test_fields_of_unbalanced_and_very_long_lines(spark):
    from trailwin.functions.parsing import csv_field_count, csv_fields

    # Made up for the test: a quote that is never closed, and very many quoted fields.
    lines = ['a,"b,c,d', '"a,b",c', "", 'x"y,z"w,', ",".join(['"a,b"'] * 100_000)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    rows = df.select("i", csv_fields("line").alias("f"), csv_field_count("line").alias("n")).orderBy("i").collect()
    assert [r.f for r in rows[:4]] == [["a", "b,c,d"], ["a,b", "c"], [None], ["xy,zw", None]]
    assert rows[4].f == ["a,b"] * 100_000
    assert [r.n for r in rows] == [len(r.f) for r in rows]
