"""Profiles of the landed records: types, missing values, a numeric summary and the shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailwin.operators import profiling as px
from trailwin.plans.common import TYPED_CTE, raw_records, typed
from trailwin.sources.landed import AMOUNT, CUSTOMER, LOADED_AT, TRANSACTION_ID


def profile_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five landed rows in landing order."""
    raw = raw_records(spark, folder)
    rest = [c for c in raw.columns if c not in (LOADED_AT, TRANSACTION_ID)]
    return px.head(raw, 5, [LOADED_AT, TRANSACTION_ID, *rest])


def profile_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed customer id, compared exactly."""
    return raw_records(spark, folder).select(CUSTOMER).distinct()


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed column's position, name, type and non-missing count."""
    return px.column_profile(raw_records(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL or empty text) per landed column."""
    return px.null_counts(raw_records(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the parsed amounts: count, mean, deviation, quartiles, range."""
    return px.numeric_summary(typed(spark, folder), AMOUNT)


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the landed table."""
    return px.shape(raw_records(spark, folder))


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profile of the typed rows in long form, from one scan."""
    return px.table_profile(typed(spark, folder), [AMOUNT])


# Reference SQL (DuckDB) for the queries above.
RAW_COLUMNS = (
    ("customer_id", "string"),
    ("transaction_id", "string"),
    ("transaction_date", "string"),
    ("credit_debit_code", "string"),
    ("transaction_type_code", "string"),
    ("transaction_value", "string"),
    ("channel", "string"),
    ("narrative", "string"),
    ("loaded_at", "timestamp"),
)


def _missing_sql(name: str, typ: str) -> str:
    return f"({name} IS NULL OR {name} = '')" if typ == "string" else f"{name} IS NULL"


PROFILE_HEAD_SQL = """WITH n AS (
  SELECT CAST(row_number() OVER (ORDER BY loaded_at NULLS LAST, transaction_id NULLS LAST, customer_id NULLS LAST,
         transaction_date NULLS LAST, credit_debit_code NULLS LAST, transaction_type_code NULLS LAST,
         transaction_value NULLS LAST, channel NULLS LAST, narrative NULLS LAST) AS INTEGER) AS row_no, *
  FROM txn_raw)
SELECT * FROM n WHERE row_no <= 5"""

PROFILE_DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM txn_raw"

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE NOT {_missing_sql(c, t)}) AS BIGINT) AS non_missing FROM txn_raw"
    for i, (c, t) in enumerate(RAW_COLUMNS)
)

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c, t)}) AS BIGINT) AS missing FROM txn_raw"
    for c, t in RAW_COLUMNS
)

PROFILE_NUMERIC_SQL = f"""WITH {TYPED_CTE}
SELECT CAST(count(transaction_value) AS BIGINT) AS count, avg(transaction_value) AS mean,
       stddev_samp(transaction_value) AS std, min(transaction_value) AS min,
       quantile_cont(transaction_value, 0.25) AS p25, quantile_cont(transaction_value, 0.5) AS p50,
       quantile_cont(transaction_value, 0.75) AS p75, max(transaction_value) AS max
FROM typed WHERE transaction_value IS NOT NULL"""

PROFILE_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(RAW_COLUMNS)} AS INTEGER) AS columns FROM txn_raw"

TYPED_COLUMNS = (
    ("customer_id", "string"),
    ("transaction_id", "string"),
    ("transaction_date", "date"),
    ("credit_debit_code", "string"),
    ("transaction_type_code", "string"),
    ("transaction_value", "double"),
    ("channel", "string"),
    ("narrative", "string"),
    ("loaded_at", "timestamp"),
)

_PROFILE_PARTS = []
for _c, _t in TYPED_COLUMNS:
    _m = _missing_sql(_c, _t)
    _PROFILE_PARTS += [
        f"SELECT 'info' AS section, '{_c}' AS column_name, 'type' AS measure, '{_t}' AS text_value, "
        "CAST(NULL AS DOUBLE) AS num_value",
        f"SELECT 'info', '{_c}', 'non_missing', NULL, CAST(count(*) FILTER (WHERE NOT {_m}) AS DOUBLE) FROM typed",
        f"SELECT 'missing', '{_c}', 'missing', NULL, CAST(count(*) FILTER (WHERE {_m}) AS DOUBLE) FROM typed",
    ]
for _measure, _expr in [
    ("count", "count(transaction_value)"),
    ("mean", "avg(transaction_value)"),
    ("std", "stddev_samp(transaction_value)"),
    ("min", "min(transaction_value)"),
    ("25%", "quantile_cont(transaction_value, 0.25)"),
    ("50%", "quantile_cont(transaction_value, 0.5)"),
    ("75%", "quantile_cont(transaction_value, 0.75)"),
    ("max", "max(transaction_value)"),
]:
    _PROFILE_PARTS.append(
        f"SELECT 'describe', 'transaction_value', '{_measure}', NULL, CAST({_expr} AS DOUBLE) FROM typed"
    )
_PROFILE_PARTS += [
    "SELECT 'shape', '*', 'rows', NULL, CAST(count(*) AS DOUBLE) FROM typed",
    f"SELECT 'shape', '*', 'columns', NULL, CAST({len(TYPED_COLUMNS)} AS DOUBLE)",
]
TABLE_PROFILE_JOB_SQL = f"WITH {TYPED_CTE}\n" + "\nUNION ALL\n".join(_PROFILE_PARTS)
