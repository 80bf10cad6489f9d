"""Jobs on the backfilled features of successive reference dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailwin.operators import feature_runs as rx
from trailwin.operators import features as fx
from trailwin.operators.windows import REF_DATE, TrailingWindow
from trailwin.plans.common import AS_OF, ENRICHED_CTE, JOB_WINDOW_DAYS, WINDOW_FEATURES_SELECT, job_features, window_rows
from trailwin.sources.tables import read_table

SUNDAY = 6


def listed_dates(spark: SparkSession, folder: str) -> tuple[date, ...]:
    """The distinct dates of the reference-date table, in order."""
    return TrailingWindow.from_table(read_table(spark, folder, AS_OF), REF_DATE, JOB_WINDOW_DAYS).dates


def features_at(spark: SparkSession, folder: str, dates: tuple[date, ...]) -> DataFrame:
    """The job's features at the given dates."""
    window = TrailingWindow.of(dates, JOB_WINDOW_DAYS)
    return fx.trailing_features(window_rows(spark, folder, window), window, job_features())


def weekly_dates(spark: SparkSession, folder: str) -> tuple[date, ...]:
    """The Sundays among the reference dates."""
    return tuple(d for d in listed_dates(spark, folder) if d.weekday() == SUNDAY)


def feature_store_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The puts and deletes that keep an online feature store at the latest run."""
    dates = listed_dates(spark, folder)
    return rx.feature_changes(features_at(spark, folder, dates), dates)


def feature_distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's distribution over customers moved since the date before."""
    dates = listed_dates(spark, folder)
    return rx.distribution_shift(features_at(spark, folder, dates), dates)


def customer_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's weekly features as one vector of fixed length."""
    dates = weekly_dates(spark, folder)
    return rx.feature_history(features_at(spark, folder, dates), dates)


# Reference SQL (DuckDB) for the queries above.
_BACKFILL = f"""WITH {ENRICHED_CTE},
ref AS (SELECT DISTINCT ref_date FROM as_of_dates WHERE ref_date IS NOT NULL),
bf AS ({WINDOW_FEATURES_SELECT}),
runs AS (SELECT ref_date, lag(ref_date) OVER (ORDER BY ref_date) AS previous_date FROM ref)"""

FEATURE_STORE_SYNC_SQL = f"""{_BACKFILL},
c AS (SELECT DISTINCT customer_id FROM bf WHERE customer_id IS NOT NULL),
x AS (SELECT r.ref_date, c.customer_id, n.ref_date IS NOT NULL AS has, p.ref_date IS NOT NULL AS had,
             n.feature_1, n.feature_2, n.feature_3, p.feature_1 AS p1, p.feature_2 AS p2, p.feature_3 AS p3
      FROM runs r CROSS JOIN c LEFT JOIN bf n ON n.ref_date = r.ref_date AND n.customer_id = c.customer_id
      LEFT JOIN bf p ON p.ref_date = r.previous_date AND p.customer_id = c.customer_id)
SELECT ref_date, customer_id, CASE WHEN has THEN 'put' ELSE 'delete' END AS op, feature_1, feature_2, feature_3
FROM x WHERE has <> had OR has AND (feature_1 <> p1 OR feature_2 <> p2 OR (feature_3 IS NULL) <> (p3 IS NULL)
                                    OR abs(feature_3 - p3) > 1e-9 * greatest(abs(feature_3), abs(p3)))"""

FEATURE_DISTRIBUTION_SHIFT_SQL = f"""{_BACKFILL},
v AS (SELECT ref_date, 'feature_1' AS feature, CAST(feature_1 AS DOUBLE) AS value FROM bf
      UNION ALL SELECT ref_date, 'feature_2', feature_2 FROM bf
      UNION ALL SELECT ref_date, 'feature_3', round(feature_3, 2) FROM bf WHERE feature_3 IS NOT NULL),
f AS (SELECT unnest(['feature_1', 'feature_2', 'feature_3']) AS feature),
n AS (SELECT ref_date, feature, count(*) AS n FROM v GROUP BY ALL),
d AS (SELECT DISTINCT r.ref_date, r.previous_date, v.feature, v.value FROM runs r JOIN v ON v.ref_date IN (r.ref_date, r.previous_date)),
u AS (SELECT ref_date, feature, value, count(*) AS n FROM v GROUP BY ALL),
s AS (SELECT d.ref_date, d.feature,
             sum(coalesce(a.n, 0)) OVER w AS now, sum(coalesce(b.n, 0)) OVER w AS before
      FROM d LEFT JOIN u a ON a.ref_date = d.ref_date AND a.feature = d.feature AND a.value = d.value
      LEFT JOIN u b ON b.ref_date = d.previous_date AND b.feature = d.feature AND b.value = d.value
      WINDOW w AS (PARTITION BY d.ref_date, d.feature ORDER BY d.value))
SELECT r.ref_date, f.feature, r.previous_date, CAST(coalesce(any_value(b.n), 0) AS BIGINT) AS n_before,
       CAST(coalesce(any_value(a.n), 0) AS BIGINT) AS n_now, max(abs(s.now / a.n - s.before / b.n)) AS shift
FROM runs r CROSS JOIN f LEFT JOIN n a ON a.ref_date = r.ref_date AND a.feature = f.feature
LEFT JOIN n b ON b.ref_date = r.previous_date AND b.feature = f.feature
LEFT JOIN s ON s.ref_date = r.ref_date AND s.feature = f.feature
WHERE r.previous_date IS NOT NULL GROUP BY r.ref_date, f.feature, r.previous_date"""

CUSTOMER_FEATURE_HISTORY_SQL = f"""{_BACKFILL},
w AS (SELECT ref_date FROM ref WHERE isodow(ref_date) = 7),
c AS (SELECT DISTINCT customer_id FROM bf JOIN w USING (ref_date))
SELECT c.customer_id, flatten(list([coalesce(CAST(bf.feature_1 AS DOUBLE), 0), coalesce(CAST(bf.feature_2 AS DOUBLE), 0),
                                    coalesce(bf.feature_3, 0)] ORDER BY w.ref_date)) AS history
FROM c CROSS JOIN w LEFT JOIN bf ON bf.ref_date = w.ref_date AND bf.customer_id IS NOT DISTINCT FROM c.customer_id
GROUP BY c.customer_id"""
