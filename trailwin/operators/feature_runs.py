"""Successive feature runs: what changed between them, how far values moved, and each entity's history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwin.operators.features import FEATURE_1, FEATURE_2, FEATURE_3
from trailwin.operators.ranks import running_totals
from trailwin.operators.windows import REF_DATE
from trailwin.sources.landed import CUSTOMER

FEATURES = (FEATURE_1, FEATURE_2, FEATURE_3)
PUT, DELETE = "put", "delete"


def _beside(dates: Sequence[date], step: int) -> Column:
    """The listed date ``step`` places after the reference date, NULL beyond the list."""
    pairs = [F.lit(d) for pair in zip(dates[max(0, -step) :], dates[max(0, step) :]) for d in pair]
    return F.try_element_at(F.create_map(*pairs), F.col(REF_DATE)) if pairs else F.lit(None).cast("date")


def feature_changes(
    features: DataFrame,
    dates: Sequence[date],
    entity: str = CUSTOMER,
    names: Sequence[str] = FEATURES,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """The puts and deletes that turn each run's features into those of the next.

    ``dates`` are the runs. A row is put when the entity had none at the run before or
    when a feature differs: is NULL on one side only, or is off by more than ``rel_tol``
    relative. An entity that has a row no more is deleted, with NULL features. Rows
    without an entity are left out. Applied in order, the changes up to a run give its
    rows. Each entity's runs are compared in one pass over its own rows, of which there
    are no more than runs.
    """
    dates = sorted(set(dates))
    runs = Window.partitionBy(entity).orderBy(REF_DATE)
    rows = features.where(F.col(entity).isNotNull() & F.col(REF_DATE).isin([F.lit(d) for d in dates])).select(
        REF_DATE,
        entity,
        *names,
        F.lag(REF_DATE).over(runs).alias("_last"),
        F.lead(REF_DATE).over(runs).alias("_next"),
        *[F.lag(n).over(runs).alias(f"_last_{n}") for n in names],
    )
    differs = F.lit(False)
    for n in names:
        now, before = F.col(n), F.col(f"_last_{n}")
        far = F.abs(now - before) > F.lit(rel_tol) * F.greatest(F.abs(now), F.abs(before))
        differs = differs | (now.isNull() != before.isNull()) | F.coalesce(far, F.lit(False))
    is_put = ~F.col("_last").eqNullSafe(_beside(dates, -1)) | F.col("_last").isNull() | differs
    following = _beside(dates, 1)
    is_deleted = following.isNotNull() & ~F.col("_next").eqNullSafe(following)
    kinds = dict(features.dtypes)
    put = F.struct(F.col(REF_DATE).alias("at"), F.lit(PUT).alias("op"), *[F.col(n).alias(n) for n in names])
    delete = F.struct(following.alias("at"), F.lit(DELETE).alias("op"), *[F.lit(None).cast(kinds[n]).alias(n) for n in names])
    changes = F.array_compact(F.array(F.when(is_put, put), F.when(is_deleted, delete)))
    return rows.select(entity, F.inline(changes)).select(F.col("at").alias(REF_DATE), entity, "op", *names)


def distribution_shift(
    features: DataFrame, dates: Sequence[date], names: Sequence[str] = FEATURES, decimals: int = 2
) -> DataFrame:
    """How far each feature's distribution moved from one listed date to the next.

    ``shift`` is the two-sample Kolmogorov-Smirnov distance: the greatest difference
    between the shares of values up to any value, from 0 to 1, NULL when either date has
    no values. Values are rounded to ``decimals``; NULLs are left out. Only distinct
    values with their counts are sorted, over as many tasks as the session shuffles
    with, so a date with very many values is no single task's work.
    """
    dates = sorted(set(dates))
    entries = [F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), decimals).alias("value")) for n in names]
    counts = features.select(REF_DATE, F.inline(F.array(*entries))).where("value IS NOT NULL").groupBy(REF_DATE, "feature", "value")
    counts = counts.agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col(REF_DATE).alias("at"), F.col("n").alias("now"), none.alias("before")),
        F.struct(_beside(dates, 1).alias("at"), none.alias("now"), F.col("n").alias("before")),
    )
    pairs = counts.select("feature", "value", F.inline(sides)).where("at IS NOT NULL")
    pairs = pairs.groupBy("at", "feature", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    totals = running_totals(pairs, ["at", "feature"], "value", ["now", "before"])
    share = {side: F.col(f"{side}_upto") / F.nullif(F.col(f"{side}_all"), none) for side in ("now", "before")}
    found = totals.groupBy("at", "feature").agg(
        F.max("before_all").alias("n_before"), F.max("now_all").alias("n_now"), F.max(F.abs(share["now"] - share["before"])).alias("shift")
    )
    asked = features.sparkSession.createDataFrame(
        [(now, n, before) for before, now in zip(dates, dates[1:]) for n in names], f"{REF_DATE} date, feature string, previous_date date"
    )
    same = (F.col(REF_DATE) == F.col("at")) & (asked["feature"] == found["feature"])
    return asked.join(found, same, "left").select(
        REF_DATE, asked["feature"], "previous_date", *[F.coalesce(n, none).alias(n) for n in ("n_before", "n_now")], "shift"
    )


def feature_history(
    features: DataFrame, dates: Sequence[date], entity: str = CUSTOMER, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Each entity's features at all ``dates`` in one array, date by date.

    A date without a row and a NULL feature give 0, so every array has as many values
    as there are dates and features. An entity without a row at any date is left out;
    a NULL entity is one of its own.
    """
    dates = sorted(set(dates))
    values = F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names])
    listed = features.where(F.col(REF_DATE).isin([F.lit(d) for d in dates]))
    by_date = listed.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct(REF_DATE, values))).alias("_by_date"))
    idle = F.array(*[F.lit(0.0) for _ in names])
    every = F.transform(F.array(*[F.lit(d) for d in dates]), lambda d: F.coalesce(F.try_element_at(F.col("_by_date"), d), idle))
    return by_date.select(entity, F.flatten(every).alias("history"))
