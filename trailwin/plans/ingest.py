"""Ingestion jobs: the type lookup, delivered files and the latest-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.functions.parsing import utc_date, utc_day_start
from trailwin.operators import history as hx
from trailwin.operators import quality as qx
from trailwin.plans.common import DROPS, ENRICHED_CTE, TYPED_CTE, enriched, raw_records, transaction_types
from trailwin.sources import drops as dx
from trailwin.sources.csv_files import read_csv, write_csv
from trailwin.sources.tables import new_run_dir, read_table
from trailwin.sources.landed import LOADED_AT, lowercase_labels, typed_records


def lookup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The type lookup with labels lowercased; nothing trimmed or dropped."""
    return transaction_types(spark, folder)


def scan_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records written as CSV and read back by header, then typed.

    The round trip keeps text exactly (white space, empty versus missing
    values) and timestamps to the microsecond.
    """
    path = f"{new_run_dir(spark, 'scan_fact_csv')}/records"
    write_csv(raw_records(spark, folder), path)
    return typed_records(read_csv(spark, path, {LOADED_AT: "timestamp"}, multiline=True))


def scan_lookup_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The type lookup written as CSV, read back by header and lowercased."""
    path = f"{new_run_dir(spark, 'scan_lookup_csv')}/transaction_types"
    write_csv(read_table(spark, folder, "txn_types"), path)
    return lowercase_labels(read_csv(spark, path, multiline=True))


def typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row with its date and amount parsed; nothing is filtered or deduplicated."""
    return typed_records(raw_records(spark, folder))


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed transaction joined to the lowercased lookup on the exact code."""
    return enriched(spark, folder)


def drop_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted delivered file, written and read back.

    Lines are parsed once and written partitioned by status (records and
    malformed lines), with rejected files beside them, in a fresh run folder
    under the session's shared folder.
    """
    result = dx.read_drops(read_table(spark, folder, DROPS))
    paths = dx.write_drop_read(result, new_run_dir(spark, "drop_file_ingest"))
    return dx.read_written(spark, paths, "records", result.columns)


def drop_file_redelivery_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the delivered files, without files that repeat an earlier one's content.

    Skipped files are written with the file that each repeats, beside the rejected
    files and the malformed lines of the rest.
    """
    lines = read_table(spark, folder, DROPS)
    run = new_run_dir(spark, "drop_file_redelivery_skip")
    dx.content_twins(lines).write.parquet(f"{run}/skipped")
    result = dx.read_drops(dx.without_redeliveries(lines, spark.read.parquet(f"{run}/skipped")))
    return dx.read_written(spark, dx.write_drop_read(result, run), "records", result.columns)


def drop_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violation counts per accepted delivered file, and whether it passed."""
    result = dx.read_drops(read_table(spark, folder, DROPS))
    counts = qx.violation_counts(result.records, transaction_types(spark, folder), by=[dx.FILE])
    files = result.accepted.select(dx.FILE)
    out = files.join(counts, dx.FILE, "left")
    names = ["rows", "null_customer", "null_id", "null_date", "bad_direction", "negative_value", "orphan_rows"]
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    passed = F.lit(True)
    for n in names[1:]:
        passed = passed & (F.coalesce(F.col(n), F.lit(0)) == 0)
    return out.select(dx.FILE, *cols, passed.alias("passed"))


def drop_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required and unexpected columns in each delivered file's header."""
    return dx.header_check(read_table(spark, folder, DROPS))


def drop_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, blank, records, malformed and header completeness."""
    return dx.line_quality(read_table(spark, folder, DROPS))


def redelivered_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files repeating an earlier-named file line for line."""
    return dx.content_twins(read_table(spark, folder, DROPS))


def latest_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current table of one row per transaction id, maintained by upserts.

    The landed rows are merged in batches of whole landing months, in order, into a
    table kept in a fresh run folder; each merge replaces a row only with one
    landed later. Batches grow with the table, which every merge rewrites. The
    final table is returned.
    """
    raw = raw_records(spark, folder)
    month = F.trunc(utc_date(LOADED_AT), "month")
    counts = raw.groupBy(month.alias("m")).count().orderBy("m").collect()
    months = [counts[i]["m"] for i in hx.merge_starts([r["count"] for r in counts])]
    table_dir = new_run_dir(spark, "latest_transaction_versions")
    current = None
    for i, start in enumerate(months):
        # Literal bounds on the stored landing time reach the Parquet scan.
        batch = raw.where(F.col(LOADED_AT) >= utc_day_start(F.lit(start)))
        if i + 1 < len(months):
            batch = batch.where(F.col(LOADED_AT) < utc_day_start(F.lit(months[i + 1])))
        merged = hx.merge_latest(current, batch)
        path = f"{table_dir}/v{i:05d}"
        merged.write.mode("errorifexists").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return hx.latest_versions(raw)
    return current


# Reference SQL (DuckDB) for the queries above.
LOOKUP_INGEST_SQL = "SELECT transaction_type_code, lower(transaction_type) AS transaction_type FROM txn_types"

SCAN_FACT_CSV_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"

TYPED_TRANSACTIONS_SQL = SCAN_FACT_CSV_SQL

SCAN_LOOKUP_CSV_SQL = LOOKUP_INGEST_SQL

JOIN_LOOKUP_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

REQUIRED_LIST_SQL = (
    "['customer_id', 'transaction_id', 'transaction_date', 'credit_debit_code', "
    "'transaction_type_code', 'transaction_value']"
)

DROP_HEADER_CHECK_SQL = f"""WITH f AS (SELECT DISTINCT file_name FROM txn_drops),
h AS (SELECT file_name, string_split(line, ',') AS header FROM txn_drops WHERE line_no = 1),
x AS (SELECT f.file_name, coalesce(h.header, []) AS header FROM f LEFT JOIN h USING (file_name))
SELECT file_name,
       list_sort(list_filter({REQUIRED_LIST_SQL}, lambda c: NOT list_contains(header, c))) AS missing_columns,
       list_sort(list_distinct(list_filter(header, lambda c: NOT list_contains({REQUIRED_LIST_SQL}, c)))) AS extra_columns,
       len(list_filter({REQUIRED_LIST_SQL}, lambda c: NOT list_contains(header, c))) = 0 AS ok
FROM x"""

DROP_LINE_QUALITY_SQL = f"""WITH h AS (SELECT file_name, string_split(line, ',') AS header FROM txn_drops WHERE line_no = 1),
l AS (SELECT d.*, h.header,
             length(regexp_replace(d.line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(d.line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS fields
      FROM txn_drops d LEFT JOIN h USING (file_name))
SELECT file_name, drop_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line_no > 1 AND line = '') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE line_no > 1 AND line <> '') AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE line_no > 1 AND line <> '' AND fields <> len(header)) AS BIGINT) AS malformed,
       coalesce(bool_or(line_no = 1 AND list_has_all(header, {REQUIRED_LIST_SQL})), false) AS header_ok
FROM l GROUP BY file_name, drop_id"""

REDELIVERED_DROPS_SQL = """WITH c AS (
  SELECT file_name, count(*) AS lines, string_agg(CAST(line_no AS VARCHAR) || chr(31) || line, chr(30) ORDER BY line_no) AS content
  FROM txn_drops GROUP BY file_name),
r AS (SELECT file_name, min(file_name) OVER (PARTITION BY lines, content) AS same_as, lines FROM c)
SELECT file_name, same_as, CAST(lines AS BIGINT) AS lines FROM r WHERE file_name <> same_as"""
