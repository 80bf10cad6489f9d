"""Daily loads: staged, checked on the way, and published whole or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailwin.functions.parsing import utc_date, utc_day_start
from trailwin.operators import quality as qx
from trailwin.operators.joins import broadcast_derived
from trailwin.plans.common import TYPED_CTE, raw_records, transaction_types
from trailwin.plans.quality import KNOWN_CODES_CTE, VIOLATION_COUNT_COLUMNS_SQL
from trailwin.sources.commits import CommitLog
from trailwin.sources.landed import LOADED_AT, LOOKUP_BROADCAST_ROWS, TYPE_CODE, typed_records
from trailwin.sources.tables import new_run_dir

LOAD_DATE = "load_date"
AUDIT = "load_date date, rows long, failed_rule string, failed_column string, violations long"


class AuditedLoads:
    """A published table under ``root`` that grows by the daily loads that pass every check.

    A load is all records that landed on one UTC day; run it once the day is over. Its
    typed rows are written to a folder of their own, and the same pass counts the
    violations (``DataFrame.observe``). One record in the log then publishes the folder
    or holds it back. Loads in the log are not taken again, so a run that was stopped
    is simply started again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/audits", f"{AUDIT}, path string")

    def _stage(self, marked: DataFrame, day: date) -> tuple:
        """Write one load and give its record: the first check with violations, or none."""
        start, end = (utc_day_start(F.lit(d)) for d in (day, day + timedelta(days=1)))
        rules = qx.row_rules()
        seen = Observation()
        counts = [F.count_if(r.broken).alias(r.short_name) for r in rules]
        load = marked.where((F.col(LOADED_AT) >= start) & (F.col(LOADED_AT) < end))
        path = f"{self.root}/loads/{LOAD_DATE}={day}-{uuid.uuid4().hex[:8]}"
        load.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).drop(qx.KNOWN).write.parquet(path)
        found = seen.get
        failed = next((r for r in rules if found[r.short_name]), None)
        if failed:
            return day, found["rows"], failed.rule, failed.column, found[failed.short_name], path
        return day, found["rows"], None, None, 0, path

    def run(self, records: DataFrame, lookup: DataFrame, at_once: int = 32, threads: int = 8) -> None:
        """Stage and check every load not yet in the log, oldest first.

        ``threads`` loads are staged side by side, and ``at_once`` loads share a commit.
        """
        done = {r[0] for r in self.log.read().select(LOAD_DATE).collect()}
        landed = records.select(utc_date(LOADED_AT).alias(LOAD_DATE)).where(F.col(LOAD_DATE).isNotNull()).distinct()
        days = sorted({r[0] for r in landed.collect()} - done)
        codes = broadcast_derived(qx.known_codes(lookup), LOOKUP_BROADCAST_ROWS)
        marked = typed_records(records).join(codes, TYPE_CODE, "left").select(*records.columns, qx.KNOWN)
        stage = inheritable_thread_target(self.spark)(lambda day: self._stage(marked, day))
        with ThreadPoolExecutor(threads) as pool:
            for i in range(0, len(days), at_once):
                self.log.add(list(pool.map(stage, days[i : i + at_once])))

    def published(self) -> DataFrame | None:
        """The rows of all loads that passed; None before the first."""
        paths = [r[0] for r in self.log.read().where("failed_rule IS NULL").select("path").collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def report(self) -> DataFrame:
        """One row per load, with the size of the published table after it."""
        return with_published_rows(self.spark, self.log.read().drop("path").orderBy(LOAD_DATE).collect())


def with_published_rows(spark: SparkSession, audits: Sequence) -> DataFrame:
    """Audit records in date order, each with the rows published up to it."""
    out, size = [], 0
    for audit in audits:
        size += 0 if audit["failed_rule"] else audit["rows"]
        out.append((*audit, size))
    return spark.createDataFrame(out, f"{AUDIT}, published_rows long")


def audited_load_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, check and publish each day's load; the report says what held a load back."""
    loads = AuditedLoads(spark, new_run_dir(spark, "audited_load_publish"))
    loads.run(raw_records(spark, folder), transaction_types(spark, folder))
    return loads.report()


# Reference SQL (DuckDB).
AUDITED_LOAD_PUBLISH_SQL = f"""WITH {TYPED_CTE}, {KNOWN_CODES_CTE},
c AS (SELECT CAST(timezone('UTC', t.loaded_at) AS DATE) AS load_date, count(*) AS rows, {VIOLATION_COUNT_COLUMNS_SQL}
      FROM typed t LEFT JOIN known k ON t.transaction_type_code = k.transaction_type_code GROUP BY ALL),
f AS (SELECT load_date, rows, CASE
        WHEN null_customer > 0 THEN ['not_null', 'customer_id', CAST(null_customer AS VARCHAR)]
        WHEN null_id > 0 THEN ['not_null', 'transaction_id', CAST(null_id AS VARCHAR)]
        WHEN null_date > 0 THEN ['not_null', 'transaction_date', CAST(null_date AS VARCHAR)]
        WHEN bad_direction > 0 THEN ['accepted_values', 'credit_debit_code', CAST(bad_direction AS VARCHAR)]
        WHEN negative_value > 0 THEN ['non_negative', 'transaction_value', CAST(negative_value AS VARCHAR)]
        WHEN orphan_rows > 0 THEN ['foreign_key', 'transaction_type_code', CAST(orphan_rows AS VARCHAR)] END AS bad
      FROM c)
SELECT load_date, rows, bad[1] AS failed_rule, bad[2] AS failed_column, coalesce(CAST(bad[3] AS BIGINT), 0) AS violations,
       CAST(coalesce(sum(rows) FILTER (WHERE bad IS NULL) OVER (ORDER BY load_date), 0) AS BIGINT) AS published_rows
FROM f"""
