"""Small stored summaries that answer questions about any period without its rows.

Each job writes one sketch per day or month as a table. Sketches merge, so the answer
for a period comes from the sketches in it, whatever the number of landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.operators.windows import REF_DATE, WINDOW_DAYS, TrailingWindow, assign_windows
from trailwin.plans.common import AS_OF, enriched, typed
from trailwin.sources.landed import AMOUNT, CUSTOMER, DATE, TYPE_LABEL
from trailwin.sources.tables import new_run_dir, read_table

DAY, MONTH = "day", "month"
PERIOD_DAYS = (7, 30, 90)
QUANTILES = (0.5, 0.9, 0.99)

# Values that a KLL sketch keeps at its top level: with 2,000 a rank is off by about 0.2%
# of the rows, and at most some 50 kB are stored per day and type.
KLL_SIZE = 2_000
# Base-2 logarithm of the hashes that a theta sketch keeps: with 16,384 (128 kB a month) a
# count is off by less than 1% of the two months' customers, and exact up to 16,384.
THETA_LOG_SIZE = 14


def daily_amounts(rows: DataFrame, size: int = KLL_SIZE) -> DataFrame:
    """Per day and transaction type: the number of amounts and a quantile sketch of them."""
    dated = rows.where(F.col(DATE).isNotNull() & F.col(AMOUNT).isNotNull())
    sketch = F.kll_sketch_agg_double(AMOUNT, size).alias("sketch")
    return dated.groupBy(F.col(DATE).alias(DAY), TYPE_LABEL).agg(F.count(AMOUNT).alias("n"), sketch)


def period_quantiles(summaries: DataFrame, periods: TrailingWindow, size: int = KLL_SIZE) -> DataFrame:
    """Count and estimated quantiles of the amounts of each period, from daily summaries alone."""
    merged = (
        assign_windows(summaries, periods, DAY)
        .groupBy(REF_DATE, WINDOW_DAYS, TYPE_LABEL)
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", size).alias("_all"))
    )
    found = [F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(f"p{round(q * 100)}") for q in QUANTILES]
    return merged.select(REF_DATE, WINDOW_DAYS, TYPE_LABEL, "n", *found)


def monthly_customers(rows: DataFrame, log_size: int = THETA_LOG_SIZE) -> DataFrame:
    """Per month: a sketch of its distinct customers. Rows without a date or customer are left out."""
    active = rows.where(F.col(DATE).isNotNull() & F.col(CUSTOMER).isNotNull())
    # The sketch skips empty text, which is a customer id like any other here.
    customer = F.concat(F.lit("="), F.col(CUSTOMER))
    month = F.trunc(DATE, "month").alias(MONTH)
    return active.groupBy(month).agg(F.theta_sketch_agg(customer, log_size).alias("sketch"))


def month_overlaps(summaries: DataFrame) -> DataFrame:
    """For each two months: estimated customers in both, and in only one of them.

    Each month is joined to the later ones by name, so that only pairs of months, of
    which the calendar holds few, meet.
    """
    last = summaries.agg(F.max(MONTH)).scalar()
    following = F.sequence(F.add_months(MONTH, 1), last, F.expr("interval 1 month"))
    later = F.explode(F.when(F.col(MONTH) < last, following)).alias("month_b")
    a = summaries.select(F.col(MONTH).alias("month_a"), F.col("sketch").alias("_a"), later)
    b = summaries.select(F.col(MONTH).alias("month_b"), F.col("sketch").alias("_b"))
    return a.join(b, "month_b").select(
        "month_a",
        "month_b",
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_difference("_a", "_b")).alias("only_a"),
        F.theta_sketch_estimate(F.theta_difference("_b", "_a")).alias("only_b"),
    )


def period_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and extreme amounts per type for the 7, 30 and 90 days up to each reference date."""
    periods = TrailingWindow.from_table(read_table(spark, folder, AS_OF), REF_DATE, PERIOD_DAYS)
    path = f"{new_run_dir(spark, 'period_amount_quantiles')}/daily_amounts"
    daily_amounts(enriched(spark, folder)).write.parquet(path)
    return period_quantiles(spark.read.parquet(path), periods)


def period_customer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers any two months share, and how many are active in only one."""
    path = f"{new_run_dir(spark, 'period_customer_overlap')}/monthly_customers"
    monthly_customers(typed(spark, folder)).write.parquet(path)
    return month_overlaps(spark.read.parquet(path))
