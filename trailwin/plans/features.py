"""Feature tables of the transaction job: flagship, backfill and derived views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.functions.aggregates import SUM_SCALE
from trailwin.operators import features as fx
from trailwin.operators.windows import REF_DATE, WINDOW_DAYS, TrailingWindow, assign_windows
from trailwin.plans.common import (
    AS_OF,
    ENRICHED_CTE,
    FEATURE_SUMS_SQL,
    JOB_DATES_SQL,
    JOB_FEATURES_CTE,
    JOB_WINDOW_DAYS,
    WINDOW_FEATURES_SELECT,
    enriched,
    job_features,
    job_window,
    window_rows,
)
from trailwin.sources.tables import read_table
from trailwin.sources.landed import CUSTOMER, LOADED_AT

LAST_JOB_DATE = date(2025, 6, 30)


def trailing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Credit wires, debit wires and card value over 7 days as of the three job dates."""
    window = job_window()
    return fx.trailing_features(window_rows(spark, folder, window), window, job_features())


def join_trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows paired with each job date whose 7-day window holds them."""
    window = job_window()
    return assign_windows(window_rows(spark, folder, window), window, "transaction_date").drop(WINDOW_DAYS)


def backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship features for every date of the reference-date table."""
    window = TrailingWindow.from_table(read_table(spark, folder, AS_OF), REF_DATE, JOB_WINDOW_DAYS)
    return fx.trailing_features(window_rows(spark, folder, window), window, job_features())


def features_multi_window(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship features over 7, 30 and 90 days as of the last job date."""
    window = TrailingWindow.of([LAST_JOB_DATE], (7, 30, 90))
    rows = window_rows(spark, folder, window)
    out = fx.trailing_features(rows, window, job_features(), by_window_length=True)
    return out.drop(REF_DATE)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship features as a run right after each reference day saw them.

    Rows that landed on or after the next day (UTC) are left out.
    """
    window = job_window()
    rows = window_rows(spark, folder, window)
    return fx.trailing_features(rows, window, job_features(), strategy="join", landed_at=LOADED_AT)


def late_row_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows that differ between the point-in-time and the final run.

    A row landed late is in a window of the final run but not of the daily
    run; both runs are computed in one pass.
    """
    window = job_window()
    return fx.landing_drift(window_rows(spark, folder, window), window, job_features(), landed_at=LOADED_AT)


def feature_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of the flagship features on the job's later dates."""
    dates = job_window().dates
    return fx.feature_deltas(trailing_features(spark, folder), dates[1:])


def feature_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference date: customers, all-zero rows, feature means and maxima."""
    return fx.feature_summary(trailing_features(spark, folder))


def features_wide_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer with a column per feature and job date."""
    return fx.features_wide(trailing_features(spark, folder), job_window().dates)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each feature pair on the last job date."""
    return fx.feature_correlations(trailing_features(spark, folder), LAST_JOB_DATE)


def wire_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least five wires in a 7-day window."""
    return fx.wire_velocity_alerts(trailing_features(spark, folder), threshold=5)


def card_spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled card value far above the customer's own earlier values."""
    return fx.card_spend_anomalies(backfill_features(spark, folder))


def recency_features(spark: SparkSession, folder: str) -> DataFrame:
    """Days since the last transaction, wire and card payment per job date."""
    dates = job_window().dates
    rows = enriched(spark, folder, None, max(dates))
    return fx.recency_features(rows, dates)


def customer_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer and day with the mergeable parts of the features."""
    parts = fx.flagship_features(exact_scale=SUM_SCALE, names=("wire_credits", "wire_debits", "card_value"))
    daily = fx.daily_rollup(enriched(spark, folder), parts)
    return daily.select(
        CUSTOMER,
        "transaction_date",
        F.col("rows").cast("long"),
        *[part.result() for part in parts],
    )


def features_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 flagship rows in (ref_date, customer) order, numbered."""
    return fx.preview_features(trailing_features(spark, folder), 20)


# Reference SQL (DuckDB) for the queries above.
JOIN_TRAILING_WINDOW_SQL = f"""WITH {ENRICHED_CTE}, ref AS ({JOB_DATES_SQL})
SELECT e.*, r.ref_date FROM enriched e JOIN ref r ON e.transaction_date BETWEEN r.ref_date - 6 AND r.ref_date"""

TRAILING_FEATURES_SQL = f"WITH {JOB_FEATURES_CTE} SELECT * FROM tf"

BACKFILL_FEATURES_SQL = f"""WITH {ENRICHED_CTE},
ref AS (SELECT DISTINCT ref_date FROM as_of_dates WHERE ref_date IS NOT NULL)
{WINDOW_FEATURES_SELECT}"""

FEATURES_MULTI_WINDOW_SQL = f"""WITH {ENRICHED_CTE},
w AS (SELECT * FROM (VALUES (7), (30), (90)) v(window_days))
SELECT CAST(w.window_days AS INTEGER) AS window_days, e.customer_id,
       {FEATURE_SUMS_SQL}
FROM enriched e JOIN w ON e.transaction_date BETWEEN DATE '2025-06-30' - (w.window_days - 1) AND DATE '2025-06-30'
GROUP BY w.window_days, e.customer_id"""

POINT_IN_TIME_SELECT = f"""SELECT r.ref_date, e.customer_id,
       {FEATURE_SUMS_SQL}
FROM enriched e JOIN ref r ON e.transaction_date BETWEEN r.ref_date - 6 AND r.ref_date
 AND timezone('UTC', e.loaded_at) < CAST(r.ref_date + 1 AS TIMESTAMP)
GROUP BY r.ref_date, e.customer_id"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH {ENRICHED_CTE}, ref AS ({JOB_DATES_SQL})
{POINT_IN_TIME_SELECT}"""

LATE_ROW_FEATURE_DRIFT_SQL = f"""WITH {JOB_FEATURES_CTE}, pit AS ({POINT_IN_TIME_SELECT})
SELECT COALESCE(p.ref_date, f.ref_date) AS ref_date,
       CASE WHEN p.ref_date IS NOT NULL THEN p.customer_id ELSE f.customer_id END AS customer_id,
       p.feature_1 AS pit_feature_1, p.feature_2 AS pit_feature_2, p.feature_3 AS pit_feature_3,
       f.feature_1 AS final_feature_1, f.feature_2 AS final_feature_2, f.feature_3 AS final_feature_3
FROM pit p FULL OUTER JOIN tf f ON p.ref_date = f.ref_date AND p.customer_id IS NOT DISTINCT FROM f.customer_id
WHERE p.ref_date IS NULL OR f.ref_date IS NULL
   OR p.feature_1 IS DISTINCT FROM f.feature_1 OR p.feature_2 IS DISTINCT FROM f.feature_2
   OR (p.feature_3 IS NULL) <> (f.feature_3 IS NULL)
   OR abs(p.feature_3 - f.feature_3) > 1e-9 * greatest(abs(p.feature_3), abs(f.feature_3))"""

FEATURE_DELTAS_SQL = f"""WITH {JOB_FEATURES_CTE}
SELECT c.ref_date, c.customer_id, c.feature_1 - p.feature_1 AS delta_1,
       c.feature_2 - p.feature_2 AS delta_2, c.feature_3 - p.feature_3 AS delta_3
FROM tf c JOIN tf p ON c.ref_date = p.ref_date + 1 AND c.customer_id IS NOT DISTINCT FROM p.customer_id
WHERE c.ref_date IN (DATE '2025-06-29', DATE '2025-06-30')"""

FEATURE_SUMMARY_STATS_SQL = f"""WITH {JOB_FEATURES_CTE}
SELECT ref_date, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE feature_1 = 0 AND feature_2 = 0 AND feature_3 = 0) AS BIGINT) AS zero_rows,
       avg(feature_1) AS mean_feature_1, avg(feature_2) AS mean_feature_2, avg(feature_3) AS mean_feature_3,
       max(feature_1) AS max_feature_1, max(feature_2) AS max_feature_2, max(feature_3) AS max_feature_3
FROM tf GROUP BY ref_date"""

FEATURES_WIDE_BY_DATE_SQL = f"""WITH {JOB_FEATURES_CTE}
SELECT customer_id,
  max(CASE WHEN ref_date = DATE '2025-06-28' THEN feature_1 END) AS f1_0628,
  max(CASE WHEN ref_date = DATE '2025-06-28' THEN feature_2 END) AS f2_0628,
  max(CASE WHEN ref_date = DATE '2025-06-28' THEN feature_3 END) AS f3_0628,
  max(CASE WHEN ref_date = DATE '2025-06-29' THEN feature_1 END) AS f1_0629,
  max(CASE WHEN ref_date = DATE '2025-06-29' THEN feature_2 END) AS f2_0629,
  max(CASE WHEN ref_date = DATE '2025-06-29' THEN feature_3 END) AS f3_0629,
  max(CASE WHEN ref_date = DATE '2025-06-30' THEN feature_1 END) AS f1_0630,
  max(CASE WHEN ref_date = DATE '2025-06-30' THEN feature_2 END) AS f2_0630,
  max(CASE WHEN ref_date = DATE '2025-06-30' THEN feature_3 END) AS f3_0630
FROM tf GROUP BY customer_id"""

FEATURE_CORRELATIONS_SQL = f"""WITH {JOB_FEATURES_CTE},
x AS (SELECT CAST(feature_1 AS DOUBLE) AS a1, CAST(feature_2 AS DOUBLE) AS a2, feature_3 AS a3 FROM tf
      WHERE ref_date = DATE '2025-06-30' AND feature_1 IS NOT NULL AND feature_2 IS NOT NULL AND feature_3 IS NOT NULL)
SELECT 'feature_1' AS feature_a, 'feature_2' AS feature_b, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(a1) > 0 AND var_pop(a2) > 0 THEN corr(a1, a2) END AS correlation FROM x
UNION ALL
SELECT 'feature_1', 'feature_3', CAST(count(*) AS BIGINT),
       CASE WHEN var_pop(a1) > 0 AND var_pop(a3) > 0 THEN corr(a1, a3) END FROM x
UNION ALL
SELECT 'feature_2', 'feature_3', CAST(count(*) AS BIGINT),
       CASE WHEN var_pop(a2) > 0 AND var_pop(a3) > 0 THEN corr(a2, a3) END FROM x"""

WIRE_VELOCITY_ALERTS_SQL = f"""WITH {JOB_FEATURES_CTE}
SELECT ref_date, customer_id, feature_1 + feature_2 AS wires FROM tf WHERE feature_1 + feature_2 >= 5"""

CARD_SPEND_ANOMALIES_SQL = f"""WITH {ENRICHED_CTE},
ref AS (SELECT DISTINCT ref_date FROM as_of_dates WHERE ref_date IS NOT NULL),
bf AS ({WINDOW_FEATURES_SELECT}),
h AS (SELECT ref_date, customer_id, feature_3,
             count(feature_3) OVER w AS history_count, avg(feature_3) OVER w AS history_mean,
             stddev_samp(feature_3) OVER w AS history_std
      FROM bf WHERE feature_3 IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY ref_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ref_date, customer_id, feature_3, CAST(history_count AS BIGINT) AS history_count, history_mean, history_std,
       (feature_3 - history_mean) / history_std AS z
FROM h WHERE history_count >= 4 AND history_std > 0 AND (feature_3 - history_mean) / history_std >= 3"""

RECENCY_FEATURES_SQL = f"""WITH {ENRICHED_CTE}, ref AS ({JOB_DATES_SQL})
SELECT r.ref_date, e.customer_id,
       CAST(r.ref_date - max(e.transaction_date) AS INTEGER) AS days_since_any,
       CAST(r.ref_date - max(CASE WHEN e.transaction_type = 'wire' THEN e.transaction_date END) AS INTEGER) AS days_since_wire,
       CAST(r.ref_date - max(CASE WHEN e.transaction_type = 'card' THEN e.transaction_date END) AS INTEGER) AS days_since_card
FROM enriched e JOIN ref r ON e.transaction_date <= r.ref_date
GROUP BY r.ref_date, e.customer_id"""

CUSTOMER_DAILY_ROLLUP_SQL = f"""WITH {ENRICHED_CTE}
SELECT e.customer_id, e.transaction_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN e.transaction_type = 'wire' AND e.credit_debit_code = 'C' THEN 1 ELSE 0 END) AS BIGINT) AS wire_credits,
       CAST(SUM(CASE WHEN e.transaction_type = 'wire' AND e.credit_debit_code = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS wire_debits,
       CAST(SUM(CASE WHEN e.transaction_type = 'card' THEN CAST(e.transaction_value AS DECIMAL(38,12)) ELSE 0 END) AS DOUBLE) AS card_value
FROM enriched e WHERE e.transaction_date IS NOT NULL
GROUP BY e.customer_id, e.transaction_date"""

FEATURES_PREVIEW_SQL = f"""WITH {JOB_FEATURES_CTE},
n AS (SELECT CAST(row_number() OVER (ORDER BY ref_date, customer_id NULLS FIRST) AS INTEGER) AS row_no, * FROM tf)
SELECT * FROM n WHERE row_no <= 20"""
