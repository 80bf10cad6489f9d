"""Activity reports over typed or enriched records.

Grouped reports that need distinct customers first reduce the rows to one per
(group, customer) with a map-side partial aggregation, then count those: a
busy customer shrinks to one row per group before anything is shuffled, and
no distinct aggregate has to expand the rows. Per-customer timelines are
built on (customer, day) or (customer, month) rows, which the calendar
bounds, so windows over them stay small even for the busiest customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwin.functions.aggregates import count_where, exact_parts, exact_sum, parts_total, sum_parts
from trailwin.operators.ranks import exact_quantiles_by
from trailwin.sources.landed import AMOUNT, CUSTOMER, DATE, DIRECTION, TYPE_LABEL

def month_of(day: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def daily_volume(
    rows: DataFrame, day: str = DATE, label: str = TYPE_LABEL, credit: str = "C", debit: str = "D"
) -> DataFrame:
    """Per (day, type): rows, credits, debits, amount total and distinct customers.

    A NULL day or type is its own group; directions compare exactly.
    """
    d = F.col(DIRECTION)
    per_customer = rows.groupBy(day, label, CUSTOMER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(count_where(d == F.lit(credit))).alias("credit_rows"),
        F.sum(count_where(d == F.lit(debit))).alias("debit_rows"),
        sum_parts(exact_parts(F.col(AMOUNT))).alias("amount_sum"),
    )
    return per_customer.groupBy(day, label).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("credit_rows").cast("long").alias("credit_rows"),
        F.sum("debit_rows").cast("long").alias("debit_rows"),
        parts_total(sum_parts(F.col("amount_sum"))).alias("amount_sum"),
        F.count(CUSTOMER).cast("long").alias("customers"),
    )


def type_direction_cube(rows: DataFrame, label: str = TYPE_LABEL, direction: str = DIRECTION) -> DataFrame:
    """Rows and amounts for each (type, direction), each type, each direction and all.

    ``all_types``/``all_directions`` mark the rolled-up column, which is then
    NULL; a NULL in a row that is not rolled up is a real NULL value. Rows are
    first summed per (type, direction), so the cube expands a few hundred
    partial rows rather than every input row.
    """
    finest = rows.groupBy(label, direction).agg(
        F.count(F.lit(1)).alias("_n"), sum_parts(exact_parts(F.col(AMOUNT))).alias("_s")
    )
    out = finest.cube(label, direction).agg(
        F.grouping(label).alias("_gt"),
        F.grouping(direction).alias("_gd"),
        F.sum("_n").alias("rows"),
        parts_total(sum_parts(F.col("_s"))).alias("amount_sum"),
    )
    return out.select(
        label,
        direction,
        (F.col("_gt") == 1).alias("all_types"),
        (F.col("_gd") == 1).alias("all_directions"),
        F.col("rows").cast("long"),
        "amount_sum",
    )


def monthly_rollup(rows: DataFrame, day: str = DATE, label: str = TYPE_LABEL) -> DataFrame:
    """Per (month, type), per month and overall: rows and amount total.

    ``level`` is ``type``, ``month`` or ``all``. Rows without a date are left
    out. Rows are first summed per (month, type), so the rollup expands only
    those partial rows.
    """
    dated = rows.where(F.col(day).isNotNull()).withColumn("month", month_of(day))
    finest = dated.groupBy("month", label).agg(F.count(F.lit(1)).alias("_n"), sum_parts(exact_parts(F.col(AMOUNT))).alias("_s"))
    out = finest.rollup("month", label).agg(
        F.grouping_id().alias("_g"),
        F.sum("_n").alias("rows"),
        parts_total(sum_parts(F.col("_s"))).alias("amount_sum"),
    )
    level = F.when(F.col("_g") == 0, "type").when(F.col("_g") == 1, "month").otherwise("all")
    return out.select(level.alias("level"), "month", label, F.col("rows").cast("long"), "amount_sum")


def type_family_counts(
    rows: DataFrame,
    families: tuple[str, ...] = ("card", "wire", "cash"),
    label: str = TYPE_LABEL,
    entity: str = CUSTOMER,
) -> DataFrame:
    """Per entity, rows per exact label family, other labels and all rows.

    A fixed family list gives fixed columns (``card_rows`` and so on), with 0
    when a family is absent.
    """
    lab = F.col(label)
    aggs = [F.sum(count_where(lab == F.lit(f))).alias(f"{f}_rows") for f in families]
    known = lab.isin(*families)
    aggs.append(F.sum(count_where(~known | lab.isNull())).alias("other_rows"))
    aggs.append(F.count(F.lit(1)).alias("total_rows"))
    out = rows.groupBy(entity).agg(*aggs)
    return out.select(entity, *[F.col(c).cast("long").alias(c) for c in out.columns if c != entity])


def top_card_spenders(
    rows: DataFrame, k: int = 10, label: str = TYPE_LABEL, card: str = "card", day: str = DATE
) -> DataFrame:
    """Per month, the ``k`` customers with the largest card value.

    Ranked by value descending, then customer id ascending. The rank filter is
    planned with a partial per-partition top-``k`` before the shuffle by month,
    so a month's full customer list never meets in one task.
    """
    card_rows = rows.where(
        (F.col(label) == F.lit(card))
        & F.col(CUSTOMER).isNotNull()
        & F.col(day).isNotNull()
        & F.col(AMOUNT).isNotNull()
    )
    totals = card_rows.groupBy(month_of(day).alias("month"), CUSTOMER).agg(
        exact_sum(AMOUNT).alias("_v")
    )
    w = Window.partitionBy("month").orderBy(F.col("_v").desc(), F.col(CUSTOMER).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), CUSTOMER, F.col("_v").alias("card_value"))


def _customer_days(rows: DataFrame, day: str = DATE) -> DataFrame:
    return (
        rows.where(F.col(CUSTOMER).isNotNull() & F.col(day).isNotNull())
        .groupBy(CUSTOMER, day)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def first_last_seen(rows: DataFrame, day: str = DATE) -> DataFrame:
    """Per customer: first and last date, rows and active days."""
    daily = _customer_days(rows, day)
    return daily.groupBy(CUSTOMER).agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )


def activity_gaps(rows: DataFrame, day: str = DATE) -> DataFrame:
    """Per customer: active days, longest gap and mean gap between active days."""
    daily = _customer_days(rows, day)
    w = Window.partitionBy(CUSTOMER).orderBy(day)
    gaps = daily.withColumn("_gap", F.datediff(F.col(day), F.lag(day).over(w)))
    out = gaps.groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.max("_gap").alias("max_gap_days"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    n = F.col("active_days")
    mean_gap = F.when(n > 1, F.datediff("_last", "_first") / (n - 1))
    return out.select(
        CUSTOMER,
        n.cast("long").alias("active_days"),
        F.col("max_gap_days").cast("int"),
        mean_gap.cast("double").alias("mean_gap_days"),
    )


def running_net_flow(rows: DataFrame, day: str = DATE, credit: str = "C", debit: str = "D") -> DataFrame:
    """Per customer and day: credits minus debits, and the running total.

    Only rows with a customer, a date, an amount and a direction of exactly
    C or D count. Sums are exact, so the running total does not drift.
    """
    d = F.col(DIRECTION)
    use = rows.where(
        F.col(CUSTOMER).isNotNull() & F.col(day).isNotNull() & F.col(AMOUNT).isNotNull() & d.isin(credit, debit)
    )
    signed = F.when(d == F.lit(credit), F.col(AMOUNT)).otherwise(-F.col(AMOUNT))
    daily = use.groupBy(CUSTOMER, day).agg(sum_parts(exact_parts(signed)).alias("_net"))
    w = Window.partitionBy(CUSTOMER).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        CUSTOMER,
        day,
        parts_total(F.col("_net")).alias("day_net"),
        parts_total(sum_parts(F.col("_net"), w)).alias("cumulative_net"),
    )


def cohort_retention(rows: DataFrame, day: str = DATE) -> DataFrame:
    """Customers of each first-activity month still active in each later month.

    Each customer's active months (a set the calendar bounds) and first month
    are gathered in one grouping by customer, then counted per (cohort,
    month).
    """
    per_customer = (
        rows.where(F.col(CUSTOMER).isNotNull() & F.col(day).isNotNull())
        .groupBy(CUSTOMER)
        .agg(F.collect_set(month_of(day)).alias("_months"))
    )
    tagged = per_customer.select(
        F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("activity_month")
    )
    counts = tagged.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active_customers"))).over(by_cohort)
    out = counts.withColumn("cohort_size", size)
    return out.select(
        "cohort_month",
        "activity_month",
        F.col("active_customers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def channel_mix(rows: DataFrame, channel: str = "channel", direction: str = DIRECTION) -> DataFrame:
    """Rows and amount total per (channel, direction) as landed."""
    return rows.groupBy(channel, direction).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        exact_sum(AMOUNT).alias("amount_sum"),
    )


def large_records(rows: DataFrame, threshold: float = 10000.0) -> DataFrame:
    """Enriched rows with an amount of at least ``threshold``, either direction."""
    return rows.where(F.col(AMOUNT) >= F.lit(threshold)).select(
        CUSTOMER, "transaction_id", DATE, DIRECTION, AMOUNT, TYPE_LABEL
    )


def weekday_profile(rows: DataFrame, day: str = DATE, label: str = TYPE_LABEL) -> DataFrame:
    """Per (weekday, type): rows, amount total and mean; Monday is 1, Sunday 7."""
    dated = rows.where(F.col(day).isNotNull())
    out = dated.groupBy((F.weekday(day) + 1).alias("weekday"), label).agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum(AMOUNT).alias("_sum"),
        F.count(AMOUNT).alias("_n"),
    )
    return out.select(
        F.col("weekday").cast("int"),
        label,
        F.col("rows").cast("long"),
        F.col("_sum").alias("amount_sum"),
        (F.col("_sum") / F.col("_n")).alias("mean_amount"),
    )


def median_card_value(rows: DataFrame, label: str = TYPE_LABEL, card: str = "card") -> DataFrame:
    """Per customer: card rows and the exact median card amount.

    The median of an even count is the mean of the two middle amounts. It is
    found by :func:`trailwin.operators.ranks.exact_quantiles_by`, which spreads
    a customer with very many card payments over several tasks.
    """
    use = rows.where((F.col(label) == F.lit(card)) & F.col(CUSTOMER).isNotNull() & F.col(AMOUNT).isNotNull())
    return exact_quantiles_by(use, [CUSTOMER], AMOUNT, [0.5], ["median_value"], "card_rows")
