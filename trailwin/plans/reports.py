"""Activity, history and estimate reports over the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.operators import activity as ax
from trailwin.operators import history as hx
from trailwin.operators import sketches as sx
from trailwin.plans.common import ENRICHED_CTE, TYPED_CTE, enriched, raw_records, transaction_types, typed
from trailwin.sources.landed import AMOUNT, CUSTOMER, DATE, TYPE_LABEL, enrich, typed_records

LARGE_AMOUNT = 10_000.00
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250630


def daily_volume_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, credits, debits, amount and distinct customers per type."""
    return ax.daily_volume(enriched(spark, folder))


def type_direction_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts by type and direction with subtotals and a grand total."""
    return ax.type_direction_cube(enriched(spark, folder))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows and amounts per type, per month and overall."""
    return ax.monthly_rollup(enriched(spark, folder))


def customer_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's rows by type family over the whole history."""
    return ax.type_family_counts(enriched(spark, folder))


def top_card_spenders_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the ten customers with the largest card value."""
    return ax.top_card_spenders(enriched(spark, folder), 10)


def customer_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and last date, rows and active days."""
    return ax.first_last_seen(typed(spark, folder))


def inter_transaction_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's active days, longest gap and mean gap."""
    return ax.activity_gaps(typed(spark, folder))


def running_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's daily net flow and its running total."""
    return ax.running_net_flow(typed(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-activity month active in each later month."""
    return ax.cohort_retention(typed(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amounts per origin channel and direction."""
    return ax.channel_mix(typed(spark, folder))


def large_transaction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows of at least 10,000.00, for review."""
    return ax.large_records(enriched(spark, folder), LARGE_AMOUNT)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, amount total and mean per weekday and type."""
    return ax.weekday_profile(enriched(spark, folder))


def customer_median_card_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's card rows and exact median card amount."""
    return ax.median_card_value(enriched(spark, folder))


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows occurring more than once, identical in every column."""
    return hx.duplicate_rows(raw_records(spark, folder), narrow=True)


def conflicting_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that landed with differing content."""
    return hx.conflicting_ids(raw_records(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing day: rows, dated, late and early rows and the largest delay."""
    return hx.late_arrivals(typed(spark, folder))


def near_duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that differ only by case or surrounding white space."""
    return hx.near_duplicate_ids(raw_records(spark, folder))


def hot_customer_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of all landed rows."""
    return hx.heavy_share(raw_records(spark, folder), 0.01)


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per day, from a fixed-size sketch."""
    return sx.approx_distinct_by(typed(spark, folder), DATE, CUSTOMER, rsd=0.01)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per type."""
    return sx.approx_quantiles_by(enriched(spark, folder), TYPE_LABEL, AMOUNT)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least 1% of all rows, from bounded-memory summaries."""
    return sx.heavy_hitters(raw_records(spark, folder), CUSTOMER, 0.01)


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of enriched rows within each type.

    Each row is drawn by its place in the landed files and that of its lookup match, so
    the sample does not depend on how Spark splits the files.
    """
    def placed(df: DataFrame, name: str) -> DataFrame:
        return df.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias(name))

    records = placed(raw_records(spark, folder), "_record")
    rows = enrich(typed_records(records), placed(transaction_types(spark, folder), "_match"))
    return sx.bernoulli_sample(rows, SAMPLE_FRACTION, SAMPLE_SEED, TYPE_LABEL, ["_record", "_match"]).drop("_record", "_match")


# Reference SQL (DuckDB) for the queries above.
EXACT_AMOUNT_SUM_SQL = "CAST(SUM(CAST(transaction_value AS DECIMAL(38,12))) AS DOUBLE)"

DAILY_VOLUME_BY_TYPE_SQL = f"""WITH {ENRICHED_CTE}
SELECT transaction_date, transaction_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE credit_debit_code = 'C') AS BIGINT) AS credit_rows,
       CAST(count(*) FILTER (WHERE credit_debit_code = 'D') AS BIGINT) AS debit_rows,
       {EXACT_AMOUNT_SUM_SQL} AS amount_sum,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM enriched GROUP BY transaction_date, transaction_type"""

TYPE_DIRECTION_CUBE_SQL = f"""WITH {ENRICHED_CTE}
SELECT transaction_type, credit_debit_code,
       grouping(transaction_type) = 1 AS all_types, grouping(credit_debit_code) = 1 AS all_directions,
       CAST(count(*) AS BIGINT) AS rows, {EXACT_AMOUNT_SUM_SQL} AS amount_sum
FROM enriched GROUP BY CUBE (transaction_type, credit_debit_code)"""

MONTHLY_ROLLUP_SQL = f"""WITH {ENRICHED_CTE},
m AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, * FROM enriched WHERE transaction_date IS NOT NULL)
SELECT CASE grouping(month, transaction_type) WHEN 0 THEN 'type' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, transaction_type, CAST(count(*) AS BIGINT) AS rows, {EXACT_AMOUNT_SUM_SQL} AS amount_sum
FROM m GROUP BY ROLLUP (month, transaction_type)"""

CUSTOMER_TYPE_PIVOT_SQL = f"""WITH {ENRICHED_CTE}
SELECT customer_id,
       CAST(count(*) FILTER (WHERE transaction_type = 'card') AS BIGINT) AS card_rows,
       CAST(count(*) FILTER (WHERE transaction_type = 'wire') AS BIGINT) AS wire_rows,
       CAST(count(*) FILTER (WHERE transaction_type = 'cash') AS BIGINT) AS cash_rows,
       CAST(count(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN ('card', 'wire', 'cash')) AS BIGINT) AS other_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM enriched GROUP BY customer_id"""

TOP_CARD_SPENDERS_MONTHLY_SQL = f"""WITH {ENRICHED_CTE},
v AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, customer_id,
             SUM(CAST(transaction_value AS DECIMAL(38,12))) AS card_value
      FROM enriched WHERE transaction_type = 'card' AND customer_id IS NOT NULL
        AND transaction_date IS NOT NULL AND transaction_value IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY card_value DESC, customer_id) AS INTEGER) AS rank,
             customer_id, CAST(card_value AS DOUBLE) AS card_value FROM v)
SELECT * FROM r WHERE rank <= 10"""

CUSTOMER_FIRST_LAST_SEEN_SQL = f"""WITH {TYPED_CTE}
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT transaction_date) AS BIGINT) AS active_days
FROM typed WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_id"""

INTER_TRANSACTION_GAPS_SQL = f"""WITH {TYPED_CTE},
d AS (SELECT DISTINCT customer_id, transaction_date FROM typed WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT customer_id, transaction_date,
             transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS active_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN count(*) > 1 THEN CAST(max(transaction_date) - min(transaction_date) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days
FROM g GROUP BY customer_id"""

RUNNING_NET_FLOW_SQL = f"""WITH {TYPED_CTE},
d AS (SELECT customer_id, transaction_date,
             SUM(CASE WHEN credit_debit_code = 'C' THEN CAST(transaction_value AS DECIMAL(38,12))
                      ELSE -CAST(transaction_value AS DECIMAL(38,12)) END) AS net
      FROM typed WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_value IS NOT NULL
        AND credit_debit_code IN ('C', 'D')
      GROUP BY 1, 2)
SELECT customer_id, transaction_date, CAST(net AS DOUBLE) AS day_net,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY transaction_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_net
FROM d"""

MONTHLY_COHORT_RETENTION_SQL = f"""WITH {TYPED_CTE},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
      FROM typed WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM m GROUP BY 1),
a AS (SELECT c.cohort_month, m.activity_month, count(*) AS active_customers FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT a.cohort_month, a.activity_month, CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)"""

CHANNEL_MIX_SQL = f"""WITH {TYPED_CTE}
SELECT channel, credit_debit_code, CAST(count(*) AS BIGINT) AS rows, {EXACT_AMOUNT_SUM_SQL} AS amount_sum
FROM typed GROUP BY channel, credit_debit_code"""

LARGE_TRANSACTION_ALERTS_SQL = f"""WITH {ENRICHED_CTE}
SELECT customer_id, transaction_id, transaction_date, credit_debit_code, transaction_value, transaction_type
FROM enriched WHERE transaction_value >= 10000.00"""

WEEKDAY_PROFILE_SQL = f"""WITH {ENRICHED_CTE}
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, transaction_type, CAST(count(*) AS BIGINT) AS rows,
       {EXACT_AMOUNT_SUM_SQL} AS amount_sum, avg(transaction_value) AS mean_amount
FROM enriched WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_MEDIAN_CARD_VALUE_SQL = f"""WITH {ENRICHED_CTE}
SELECT customer_id, CAST(count(*) AS BIGINT) AS card_rows, median(transaction_value) AS median_value
FROM enriched WHERE transaction_type = 'card' AND customer_id IS NOT NULL AND transaction_value IS NOT NULL
GROUP BY customer_id"""

DUPLICATE_ROW_REPORT_SQL = """SELECT customer_id, transaction_id, transaction_date, credit_debit_code, transaction_type_code,
       transaction_value, channel, narrative, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM txn_raw GROUP BY ALL HAVING count(*) >= 2"""

CONFLICTING_TRANSACTION_IDS_SQL = """WITH v AS (
  SELECT transaction_id, count(*) AS n, min(loaded_at) AS f, max(loaded_at) AS l FROM txn_raw
  WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, customer_id, transaction_date, credit_debit_code, transaction_type_code,
           transaction_value, channel, narrative)
SELECT transaction_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows,
       min(f) AS first_loaded, max(l) AS last_loaded
FROM v GROUP BY transaction_id HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {TYPED_CTE},
l AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, transaction_date FROM typed)
SELECT load_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(transaction_date) AS BIGINT) AS dated_rows,
       CAST(count(*) FILTER (WHERE load_date - transaction_date > 2) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE load_date < transaction_date) AS BIGINT) AS early_rows,
       CAST(max(load_date - transaction_date) AS INTEGER) AS max_delay_days
FROM l GROUP BY load_date"""

NEAR_DUPLICATE_CUSTOMER_IDS_SQL = r"""SELECT upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS normalized_id,
       list_sort(list(DISTINCT customer_id)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM txn_raw WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

HOT_CUSTOMER_DETECTION_SQL = """SELECT customer_id, CAST(count(*) AS BIGINT) AS rows,
       count(*) / (SELECT count(*) FROM txn_raw) AS share
FROM txn_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM txn_raw)"""
