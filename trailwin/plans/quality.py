"""Quality checks over the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailwin.functions.parsing import utc_date
from trailwin.operators import quality as qx
from trailwin.plans.common import TYPED_CTE, raw_records, transaction_types, typed
from trailwin.sources.landed import (
    AMOUNT,
    CUSTOMER,
    DATE,
    DIRECTION,
    LOADED_AT,
    TRANSACTION_ID,
    TYPE_CODE,
)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The gate's report over the landed rows, one row per rule and column."""
    return qx.validation_report(typed(spark, folder), transaction_types(spark, folder))


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each row-level rule, counted in one pass."""
    return qx.violation_counts(typed(spark, folder), transaction_types(spark, folder))


def quality_trend_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """The rule violation counts per UTC landing day."""
    rows = typed(spark, folder).withColumn("load_date", utc_date(LOADED_AT))
    return qx.violation_counts(rows, transaction_types(spark, folder), by=["load_date"])


def orphan_type_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Type codes used by landed rows that the lookup lacks, with row counts."""
    return qx.orphan_codes(raw_records(spark, folder), transaction_types(spark, folder))


def distinct_type_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed type codes, compared exactly."""
    return qx.distinct_values(raw_records(spark, folder), TYPE_CODE)


def bad_direction_values(spark: SparkSession, folder: str) -> DataFrame:
    """Credit/debit codes other than exactly C and D, with row counts."""
    return qx.values_outside(raw_records(spark, folder), DIRECTION)


def negative_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows whose amount parses to a negative number."""
    return qx.negative_amounts(typed(spark, folder), [CUSTOMER, TRANSACTION_ID, DATE, AMOUNT, LOADED_AT])


def schema_drift_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Landed columns beyond the six required ones, with their types."""
    return qx.schema_drift(raw_records(spark, folder))


# Reference SQL (DuckDB) for the queries above.
KNOWN_CODES_CTE = "known AS (SELECT DISTINCT transaction_type_code FROM txn_types WHERE transaction_type_code IS NOT NULL)"

VIOLATION_COUNT_COLUMNS_SQL = """CAST(count(*) FILTER (WHERE t.customer_id IS NULL) AS BIGINT) AS null_customer,
       CAST(count(*) FILTER (WHERE t.transaction_id IS NULL) AS BIGINT) AS null_id,
       CAST(count(*) FILTER (WHERE t.transaction_date IS NULL) AS BIGINT) AS null_date,
       CAST(count(*) FILTER (WHERE t.credit_debit_code IS NOT NULL AND t.credit_debit_code NOT IN ('C', 'D')) AS BIGINT) AS bad_direction,
       CAST(count(*) FILTER (WHERE t.transaction_value < 0) AS BIGINT) AS negative_value,
       CAST(count(*) FILTER (WHERE t.transaction_type_code IS NOT NULL AND k.transaction_type_code IS NULL) AS BIGINT) AS orphan_rows"""

VIOLATION_COUNTS_SQL = f"""WITH {TYPED_CTE}, {KNOWN_CODES_CTE}
SELECT {VIOLATION_COUNT_COLUMNS_SQL}
FROM typed t LEFT JOIN known k ON t.transaction_type_code = k.transaction_type_code"""

QUALITY_TREND_BY_LOAD_DAY_SQL = f"""WITH {TYPED_CTE}, {KNOWN_CODES_CTE}
SELECT CAST(timezone('UTC', t.loaded_at) AS DATE) AS load_date, CAST(count(*) AS BIGINT) AS rows,
       {VIOLATION_COUNT_COLUMNS_SQL}
FROM typed t LEFT JOIN known k ON t.transaction_type_code = k.transaction_type_code
GROUP BY 1"""

ORPHAN_TYPE_CODES_SQL = f"""WITH {KNOWN_CODES_CTE}
SELECT r.transaction_type_code, CAST(count(*) AS BIGINT) AS rows
FROM txn_raw r LEFT JOIN known k ON r.transaction_type_code = k.transaction_type_code
WHERE r.transaction_type_code IS NOT NULL AND k.transaction_type_code IS NULL
GROUP BY r.transaction_type_code"""

DISTINCT_TYPE_CODES_SQL = "SELECT DISTINCT transaction_type_code FROM txn_raw"

BAD_DIRECTION_VALUES_SQL = """SELECT credit_debit_code, CAST(count(*) AS BIGINT) AS rows FROM txn_raw
WHERE credit_debit_code IS NOT NULL AND credit_debit_code NOT IN ('C', 'D') GROUP BY credit_debit_code"""

NEGATIVE_AMOUNT_ROWS_SQL = f"""WITH {TYPED_CTE}
SELECT customer_id, transaction_id, transaction_date, transaction_value, loaded_at FROM typed WHERE transaction_value < 0"""
