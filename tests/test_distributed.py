"""Operators that place rows by position across tasks, under forced splitting.

The inputs are made up for the tests: one hot group holding most values, and
a CSV file large enough to be read as many blocks.
"""

from __future__ import annotations

import glob
import math
import random
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from trailwin.operators.ranks import exact_quantiles_by
from trailwin.plans.feature_job import write_features_csv
from trailwin.sources import csv_files
from trailwin.sources.csv_files import read_csv, with_line_numbers, write_csv


def test_line_numbers_across_many_blocks(spark, scratch):
    out = f"{scratch}/big"
    rows = [(i, f"v{i:07d}") for i in range(60_000)]
    write_csv(spark.createDataFrame(rows, "n long, s string"), out, order_by=["n"], single_part=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv(spark, out, {"n": "long"})
        assert df.rdd.getNumPartitions() > 5
        got = with_line_numbers(df).select("line_no", "n").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.n) for r in got) == [(i + 1, i) for i in range(60_000)]


def test_exact_quantiles_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot", float(rng.randint(0, 50_000)) / 100) for _ in range(30_000)]
    rows += [(f"c{k}", float(rng.randint(0, 9_999)) / 100) for k in range(300) for _ in range(rng.randint(1, 5))]
    rows += [(None, 1.0), (None, 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.k: r for r in exact_quantiles_by(df, ["k"], "v", qs, partitions=16).collect()}
    groups: dict = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        expected = np.percentile(np.array(values), [q * 100 for q in qs], method="linear")
        row = got[k]
        assert row.n == len(values)
        for name, e in zip(["q0", "q25", "q50", "q90", "q100"], expected):
            assert math.isclose(row[name], float(e), rel_tol=1e-12, abs_tol=1e-9)


def test_line_numbers_restart_in_each_file(spark, scratch):
    out = f"{scratch}/parts"
    df = spark.createDataFrame([(i,) for i in range(3000)], "n long").repartition(3)
    write_csv(df, out)
    numbered = with_line_numbers(read_csv(spark, out, {"n": "long"}).withColumn("file", F.input_file_name()))
    per_file: dict = {}
    for r in numbered.collect():
        per_file.setdefault(r.file, []).append(r.line_no)
    assert len(per_file) == 3 and sum(len(v) for v in per_file.values()) == 3000
    for numbers in per_file.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))


def test_csv_files_hold_a_bounded_number_of_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 10)
    out = f"{scratch}/bounded"
    write_csv(spark.range(95).coalesce(1).selectExpr("id", "'two\nlines' AS s"), out)
    back = read_csv(spark, out, {"id": "long"}, multiline=True)
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 95 and max(sizes) == 10


def test_job_under_other_settings_writes_sorted_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 10)
    rows = [(date(2025, 6, 28), f"C{i:03d}", 1, 2, 0.5) for i in range(95)]
    features = spark.createDataFrame(rows, "ref_date date, customer_id string, feature_1 long, feature_2 long, feature_3 double")
    write_features_csv(features, f"{scratch}/parts", single_part=False)
    parts = sorted(glob.glob(f"{scratch}/parts/part-*"))
    lines = [line for part in parts for line in open(part).read().splitlines()[1:]]
    assert len(parts) >= 10 and lines == [f"2025-06-28,C{i:03d},1,2,0.5" for i in range(95)]
