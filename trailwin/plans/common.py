"""Shared inputs and parameters of the transaction jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailwin.functions.aggregates import SUM_SCALE
from trailwin.operators.features import Feature, flagship_features
from trailwin.operators.windows import TrailingWindow
from trailwin.sources.tables import read_table
from trailwin.sources.landed import enrich, lowercase_labels, restrict_dates, typed_records

RAW = "txn_raw"
TYPES = "txn_types"
AS_OF = "as_of_dates"
DROPS = "txn_drops"

# The three reference dates and the window of the daily feature job.
JOB_DATES = ("2025-06-28", "2025-06-29", "2025-06-30")
JOB_WINDOW_DAYS = 7


def job_window() -> TrailingWindow:
    return TrailingWindow.of(JOB_DATES, JOB_WINDOW_DAYS)


def job_features() -> list[Feature]:
    return flagship_features(exact_scale=SUM_SCALE)


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW)


def transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type lookup with labels lowercased, as the feature job uses it."""
    return lowercase_labels(read_table(spark, folder, TYPES))


def typed(spark: SparkSession, folder: str, first: date | None = None, last: date | None = None) -> DataFrame:
    raw = raw_records(spark, folder)
    if first is not None or last is not None:
        raw = restrict_dates(raw, first, last)
    return typed_records(raw)


def enriched(
    spark: SparkSession, folder: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Typed records joined to the lowercased lookup on the exact code.

    With ``first``/``last`` only rows whose date can fall in that range are
    read; the range reaches the Parquet scan.
    """
    return enrich(typed(spark, folder, first, last), transaction_types(spark, folder))


def window_rows(spark: SparkSession, folder: str, window: TrailingWindow) -> DataFrame:
    """Enriched rows that can fall in some window of ``window``."""
    return enriched(spark, folder, window.first_day, window.last_day)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names. TYPED_CTE parses dates and amounts as the library does;
# ENRICHED_CTE joins the lowercased lookup on the exact code.
TYPED_CTE = r"""typed AS (
  SELECT customer_id, transaction_id,
         CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
         credit_debit_code, transaction_type_code,
         CASE WHEN regexp_full_match(transaction_value, '-?\d+(\.\d+)?')
              THEN TRY_CAST(transaction_value AS DOUBLE) END AS transaction_value,
         channel, narrative, loaded_at
  FROM txn_raw)"""

ENRICHED_CTE = f"""{TYPED_CTE},
enriched AS (
  SELECT t.*, lower(y.transaction_type) AS transaction_type
  FROM typed t JOIN txn_types y ON t.transaction_type_code = y.transaction_type_code)"""

# The three feature sums over rows aliased e.
FEATURE_SUMS_SQL = """CAST(SUM(CASE WHEN e.transaction_type = 'wire' AND e.credit_debit_code = 'C' THEN 1 ELSE 0 END) AS BIGINT) AS feature_1,
       CAST(SUM(CASE WHEN e.transaction_type = 'wire' AND e.credit_debit_code = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS feature_2,
       CAST(SUM(CASE WHEN e.transaction_type = 'card' THEN CAST(e.transaction_value AS DECIMAL(38,12)) ELSE 0 END) AS DOUBLE) AS feature_3"""

JOB_DATES_SQL = "SELECT * FROM (VALUES (DATE '2025-06-28'), (DATE '2025-06-29'), (DATE '2025-06-30')) v(ref_date)"

# Trailing 7-day features of enriched rows as of the dates in CTE ref.
WINDOW_FEATURES_SELECT = f"""SELECT r.ref_date, e.customer_id,
       {FEATURE_SUMS_SQL}
FROM enriched e JOIN ref r ON e.transaction_date BETWEEN r.ref_date - 6 AND r.ref_date
GROUP BY r.ref_date, e.customer_id"""

JOB_FEATURES_CTE = f"""{ENRICHED_CTE},
ref AS ({JOB_DATES_SQL}),
tf AS ({WINDOW_FEATURES_SELECT})"""
