"""Trailing-window features and the operators built on the feature table.

A :class:`Feature` is a per-row contribution whose SUM over the rows of a
window is the feature value. Counts contribute 0 or 1, value totals the
amount or 0. Because every feature is a SUM, daily partial sums merge into
window sums, which is what lets :func:`trailing_features` pre-aggregate by
(entity, day) before it expands rows into windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwin.functions.aggregates import count_where, parts_total, sum_parts, sum_where
from trailwin.functions.parsing import utc_day_start
from trailwin.operators.windows import (
    REF_DATE,
    WINDOW_DAY,
    WINDOW_DAYS,
    TrailingWindow,
    assign_windows,
    within_bounds,
)
from trailwin.sources.landed import AMOUNT, CUSTOMER, DATE, DIRECTION, TYPE_LABEL

FEATURE_1 = "feature_1"
FEATURE_2 = "feature_2"
FEATURE_3 = "feature_3"


@dataclass(frozen=True, eq=False)
class Feature:
    """A named per-row contribution, summed over each window.

    ``kind`` is ``"count"`` (result BIGINT), ``"sum"`` (result DOUBLE) or
    ``"exact"`` (result DOUBLE, from contributions split by ``exact_parts``).
    """

    name: str
    value: Column
    kind: str = "count"

    @property
    def result_type(self) -> str:
        return "bigint" if self.kind == "count" else "double"

    def partial(self, parts: Column | None = None) -> Column:
        """SUM of the contributions, or of such sums, that can be summed further."""
        parts = F.col(self.name) if parts is None else parts
        return (sum_parts(parts) if self.kind == "exact" else F.sum(parts)).alias(self.name)

    def result(self, partial: Column | None = None) -> Column:
        """The feature value that a partial sum stands for."""
        partial = F.col(self.name) if partial is None else partial
        return (parts_total(partial) if self.kind == "exact" else partial.cast(self.result_type)).alias(self.name)

    def total(self, parts: Column | None = None) -> Column:
        """SUM of the contributions, or of partial sums, as the feature value."""
        return self.result(self.partial(parts))


def count_feature(name: str, cond: Column) -> Feature:
    return Feature(name, count_where(cond), "count")


def sum_feature(name: str, value: Column, cond: Column, exact_scale: int | None = None) -> Feature:
    """Total of ``value`` over rows where ``cond`` holds.

    By default the total is a DOUBLE sum, so NaN and infinity propagate. With
    ``exact_scale`` the total keeps so many decimals exactly, for amounts of any
    size and independent of row order and partitioning (NaN and infinity count as
    NULL).
    """
    return Feature(name, sum_where(value, cond, exact_scale), "sum" if exact_scale is None else "exact")


def flagship_features(
    label: str = TYPE_LABEL,
    direction: str = DIRECTION,
    amount: str = AMOUNT,
    wire: str = "wire",
    card: str = "card",
    credit: str = "C",
    debit: str = "D",
    exact_scale: int | None = None,
    names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3),
) -> list[Feature]:
    """Credit wires, debit wires and card value, compared exactly.

    Labels and directions are matched case-sensitively, so only lowercased
    labels ``wire``/``card`` and directions exactly ``C``/``D`` count.
    Card credits and debits are added, not netted. ``exact_scale`` is passed
    to :func:`sum_feature`.
    """
    is_wire = F.col(label) == F.lit(wire)
    is_card = F.col(label) == F.lit(card)
    return [
        count_feature(names[0], is_wire & (F.col(direction) == F.lit(credit))),
        count_feature(names[1], is_wire & (F.col(direction) == F.lit(debit))),
        sum_feature(names[2], F.col(amount), is_card, exact_scale),
    ]


def daily_rollup(
    rows: DataFrame,
    features: Sequence[Feature],
    entity: str = CUSTOMER,
    day: str = DATE,
    count_column: str | None = "rows",
) -> DataFrame:
    """One row per (entity, day) with the partial sums of each feature.

    A NULL entity is its own group; rows without a day are left out. Summing
    an entity's days ``d - (W - 1) .. d`` gives its window value as of ``d``.
    """
    dated = rows.where(F.col(day).isNotNull())
    parts = dated.select(entity, day, *[f.value.alias(f.name) for f in features])
    aggs = [F.count(F.lit(1)).alias(count_column)] if count_column else []
    aggs += [f.partial() for f in features]
    return parts.groupBy(entity, day).agg(*aggs)


def trailing_features(
    rows: DataFrame,
    window: TrailingWindow,
    features: Sequence[Feature],
    entity: str = CUSTOMER,
    day: str = DATE,
    strategy: str = "auto",
    landed_at: str | None = None,
    by_window_length: bool = False,
    partial: bool = False,
) -> DataFrame:
    """Feature values per (ref_date, entity) over trailing windows.

    Output is sparse: an entity gets a row for a reference date only when it
    has at least one row in that window; one with only non-matching rows gets
    zeros. A NULL entity is a group of its own. Repeated rows count each time.

    ``strategy``:

    * ``"join"`` pairs each row with its windows (a broadcast hash join on the
      day) and aggregates; partial aggregation runs before the one shuffle.
    * ``"rollup"`` first sums rows per (entity, day), then pairs those daily
      partials with their windows. It pays a second shuffle to shrink the rows
      that are multiplied, which wins when a day falls in many windows.
    * ``"auto"`` picks ``"rollup"`` when a day can fall in more than 4 windows.

    With ``landed_at`` (a timestamp column), rows count for date ``d`` only if
    they landed before ``d + 1`` at 00:00 UTC; this needs ``"join"``.
    ``by_window_length`` adds ``window_days`` to the keys, for several lengths.
    ``partial`` returns partial sums, for results that are merged further (see
    :meth:`Feature.partial`).
    """
    if strategy == "auto":
        strategy = "rollup" if (window.multiplicity() > 4 and landed_at is None) else "join"
    if strategy not in ("join", "rollup"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "rollup" and landed_at is not None:
        raise ValueError("landing cut-offs need the 'join' strategy")
    if not by_window_length and len(window.days) > 1:
        raise ValueError("several window lengths need by_window_length=True")
    clash = [c for c in (REF_DATE, WINDOW_DAYS, WINDOW_DAY) if c in rows.columns]
    if clash:
        raise ValueError(f"input columns {clash} clash with the window columns of the same name")

    keep = [entity, day] + ([landed_at] if landed_at else [])
    contrib = rows.select(*keep, *[f.value.alias(f.name) for f in features])
    if strategy == "rollup":
        bounded = within_bounds(contrib, window, day)
        contrib = bounded.groupBy(entity, day).agg(*[f.partial() for f in features])
    windowed = assign_windows(contrib, window, day, landed_at)
    keys = [REF_DATE] + ([WINDOW_DAYS] if by_window_length else []) + [entity]
    out = windowed.groupBy(*keys).agg(*[f.partial() if partial else f.total() for f in features])
    if by_window_length:
        out = out.withColumn(WINDOW_DAYS, F.col(WINDOW_DAYS).cast("int"))
    return out.select(*keys, *[f.name for f in features])


def sort_features(df: DataFrame, entity: str = CUSTOMER) -> DataFrame:
    """Sort by reference date, then entity (NULL first), both ascending."""
    return df.orderBy(F.col(REF_DATE).asc_nulls_first(), F.col(entity).asc_nulls_first())


def preview_features(df: DataFrame, n: int = 20, entity: str = CUSTOMER) -> DataFrame:
    """The first ``n`` rows in (ref_date, entity) order, numbered from 1.

    Planned as a top-``n`` per partition followed by a merge of those few rows,
    so no task ever sorts the whole table.
    """
    order = [F.col(REF_DATE).asc_nulls_first(), F.col(entity).asc_nulls_first()]
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    return numbered.select(F.col("row_no").cast("int"), *df.columns)


def feature_deltas(
    features: DataFrame,
    dates: Sequence[date],
    entity: str = CUSTOMER,
    names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3),
    step_days: int = 1,
) -> DataFrame:
    """Change of each feature from ``ref_date - step_days`` to ``ref_date``.

    One row per entity and listed date where the entity has a row on both
    days; a NULL entity pairs with the NULL entity of the other date. Each
    entity's previous row comes from a window over its own reference-date
    rows (bounded by the date list), so the feature table is read once.
    """
    w = Window.partitionBy(entity).orderBy(REF_DATE)
    prev_date = F.lag(REF_DATE).over(w)
    lagged = features.select(
        REF_DATE, entity, *names, prev_date.alias("_prev_date"), *[F.lag(n).over(w).alias(f"_prev_{n}") for n in names]
    )
    keep = F.col(REF_DATE).isin([F.lit(d) for d in dates]) & (
        F.col("_prev_date") == F.date_sub(F.col(REF_DATE), step_days)
    )
    deltas = [(F.col(n) - F.col(f"_prev_{n}")).alias(f"delta_{i + 1}") for i, n in enumerate(names)]
    return lagged.where(keep).select(REF_DATE, entity, *deltas)


def feature_summary(
    features: DataFrame, names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3)
) -> DataFrame:
    """Per reference date: rows, all-zero rows, and mean and maximum of each feature."""
    all_zero = F.lit(True)
    for n in names:
        all_zero = all_zero & (F.col(n) == 0)
    aggs = [F.count(F.lit(1)).alias("customers"), F.count_if(all_zero).alias("zero_rows")]
    aggs += [F.avg(n).cast("double").alias(f"mean_{n}") for n in names]
    aggs += [F.max(n).alias(f"max_{n}") for n in names]
    return features.groupBy(REF_DATE).agg(*aggs)


def features_wide(
    features: DataFrame,
    dates: Sequence[date],
    entity: str = CUSTOMER,
    names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3),
    prefixes: Sequence[str] = ("f1", "f2", "f3"),
) -> DataFrame:
    """One row per entity, one column per (feature, date): ``f1_0628`` and so on.

    Columns of a date are NULL when the entity has no row that date. Written as
    conditional aggregates with a fixed column list, so no pivot values are
    collected first.
    """
    cols = []
    for d in dates:
        suffix = d.strftime("%m%d")
        on_day = F.col(REF_DATE) == F.lit(d)
        for n, p in zip(names, prefixes):
            cols.append(F.max(F.when(on_day, F.col(n))).alias(f"{p}_{suffix}"))
    return features.groupBy(entity).agg(*cols)


def feature_correlations(
    features: DataFrame,
    ref_date: date,
    names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3),
) -> DataFrame:
    """Pearson correlation of each feature pair on one reference date.

    Uses rows where every feature is non-NULL. The correlation is NULL when
    either feature has zero variance.
    """
    rows = features.where(F.col(REF_DATE) == F.lit(ref_date))
    for n in names:
        rows = rows.where(F.col(n).isNotNull())
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        varying = (F.var_pop(ca) > 0) & (F.var_pop(cb) > 0)
        aggs.append(F.when(varying, F.corr(ca, cb)).alias(f"c{i}"))
    one = rows.agg(*aggs)
    entries = [
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"c{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ]
    long = one.select(F.col("n").cast("long").alias("n"), F.explode(F.array(*entries)).alias("p"))
    return long.select("p.feature_a", "p.feature_b", "n", "p.correlation")


def wire_velocity_alerts(
    features: DataFrame,
    threshold: int = 5,
    entity: str = CUSTOMER,
    credit: str = FEATURE_1,
    debit: str = FEATURE_2,
) -> DataFrame:
    """Rows whose credit plus debit wires reach ``threshold``."""
    wires = (F.col(credit) + F.col(debit)).cast("long")
    return features.select(REF_DATE, entity, wires.alias("wires")).where(F.col("wires") >= threshold)


def card_spend_anomalies(
    features: DataFrame,
    entity: str = CUSTOMER,
    value: str = FEATURE_3,
    min_history: int = 4,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Reference dates where a value is far above the entity's own history.

    History is the entity's non-NULL values at earlier reference dates. With at
    least ``min_history`` of them and a positive sample deviation, rows with
    ``z >= z_threshold`` are returned. The window is partitioned by entity over
    its reference-date rows, which the date list bounds, so a busy entity
    does not make a large partition.
    """
    past = Window.partitionBy(entity).orderBy(REF_DATE).rowsBetween(Window.unboundedPreceding, -1)
    v = F.col(value)
    scored = (
        features.where(v.isNotNull())
        .select(
            REF_DATE,
            entity,
            v.alias(value),
            F.count(v).over(past).alias("history_count"),
            F.avg(v).over(past).alias("history_mean"),
            F.stddev_samp(v).over(past).alias("history_std"),
        )
        .withColumn("z", (v - F.col("history_mean")) / F.col("history_std"))
    )
    return scored.where(
        (F.col("history_count") >= min_history) & (F.col("history_std") > 0) & (F.col("z") >= z_threshold)
    ).select(REF_DATE, entity, value, F.col("history_count").cast("long"), "history_mean", "history_std", "z")


def recency_features(
    rows: DataFrame,
    dates: Sequence[date],
    entity: str = CUSTOMER,
    day: str = DATE,
    label: str = TYPE_LABEL,
    wire: str = "wire",
    card: str = "card",
) -> DataFrame:
    """Days since the latest row, wire and card row on or before each date.

    One aggregation per entity finds the latest days up to each reference
    date, a short list; one row per entity and date follows from it.
    """
    d = F.col(day)
    wanted = {"_any": F.lit(True), "_lw": F.col(label) == F.lit(wire), "_lc": F.col(label) == F.lit(card)}
    listed = sorted(set(dates))
    latest = (
        rows.where(d <= F.lit(listed[-1]))
        .groupBy(entity)
        .agg(*[F.max(F.when(cond & (d <= F.lit(ref)), d)).alias(f"{name}{i}") for i, ref in enumerate(listed) for name, cond in wanted.items()])
    )
    per_date = [F.struct(F.lit(ref).alias(REF_DATE), *[F.col(f"{name}{i}").alias(name) for name in wanted]) for i, ref in enumerate(listed)]
    agg = latest.select(entity, F.inline(F.array(*per_date))).where(F.col("_any").isNotNull())
    ref = F.col(REF_DATE)
    return agg.select(
        REF_DATE,
        entity,
        F.datediff(ref, F.col("_any")).cast("int").alias("days_since_any"),
        F.datediff(ref, F.col("_lw")).cast("int").alias("days_since_wire"),
        F.datediff(ref, F.col("_lc")).cast("int").alias("days_since_card"),
    )


def landing_drift(
    rows: DataFrame,
    window: TrailingWindow,
    features: Sequence[Feature],
    entity: str = CUSTOMER,
    day: str = DATE,
    landed_at: str = "loaded_at",
    prefixes: tuple[str, str] = ("pit_", "final_"),
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Keys whose features differ between a run right after each reference day
    and a run over all rows, with both sides, from one pass over the rows.

    Every row in a window counts for the final side; it also counts for the
    point-in-time side when it landed before ``ref_date + 1`` at 00:00 UTC.
    Both sides are summed in the same aggregation, so the rows are read and
    shuffled once. A key present on one side only, a count that differs, or a
    last feature that is NULL on one side or differs by more than ``rel_tol``
    (relative) is a difference; a missing side gives NULLs.
    """
    contrib = rows.select(entity, day, landed_at, *[f.value.alias(f.name) for f in features])
    windowed = assign_windows(contrib, window, day)
    early = F.col(landed_at) < utc_day_start(F.date_add(F.col(REF_DATE), 1))
    aggs = [F.count_if(early).alias("_pit_rows")]
    for f in features:
        aggs.append(f.total(F.when(early, F.col(f.name))).alias(prefixes[0] + f.name))
        aggs.append(f.total().alias(prefixes[1] + f.name))
    both = windowed.groupBy(REF_DATE, entity).agg(*aggs)
    in_pit = F.col("_pit_rows") > 0
    pit = {f.name: F.when(in_pit, F.col(prefixes[0] + f.name)) for f in features}
    fin = {f.name: F.col(prefixes[1] + f.name) for f in features}
    differs = ~in_pit
    for f in features[:-1]:
        differs = differs | ~pit[f.name].eqNullSafe(fin[f.name])
    last = features[-1].name
    x, y = pit[last], fin[last]
    far = F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
    differs = differs | (x.isNull() != y.isNull()) | F.coalesce(far, F.lit(False))
    values = [pit[f.name].alias(prefixes[0] + f.name) for f in features]
    values += [fin[f.name].alias(prefixes[1] + f.name) for f in features]
    return both.where(differs).select(REF_DATE, entity, *values)


def feature_drift(
    before: DataFrame,
    after: DataFrame,
    entity: str = CUSTOMER,
    names: Sequence[str] = (FEATURE_1, FEATURE_2, FEATURE_3),
    prefixes: tuple[str, str] = ("pit_", "final_"),
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Keys whose feature values differ between two feature tables, with both sides.

    A key present on one side only, a count that differs, or a last feature
    that is NULL on one side or differs by more than ``rel_tol`` (relative) is
    a difference; a missing side gives NULLs. Use :func:`landing_drift` when
    both tables come from the same rows, to read them once.
    """
    b, a = before.alias("b"), after.alias("a")
    cond = (F.col(f"b.{REF_DATE}") == F.col(f"a.{REF_DATE}")) & F.col(f"b.{entity}").eqNullSafe(
        F.col(f"a.{entity}")
    )
    joined = b.join(a, cond, "full_outer")
    in_b = F.col(f"b.{REF_DATE}").isNotNull()
    in_a = F.col(f"a.{REF_DATE}").isNotNull()
    differs = ~in_b | ~in_a
    for n in names[:-1]:
        differs = differs | ~F.col(f"b.{n}").eqNullSafe(F.col(f"a.{n}"))
    last = names[-1]
    x, y = F.col(f"b.{last}"), F.col(f"a.{last}")
    far = F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))
    differs = differs | (x.isNull() != y.isNull()) | F.coalesce(far, F.lit(False))
    key_date = F.coalesce(F.col(f"b.{REF_DATE}"), F.col(f"a.{REF_DATE}")).alias(REF_DATE)
    key_entity = F.when(in_b, F.col(f"b.{entity}")).otherwise(F.col(f"a.{entity}")).alias(entity)
    values = [F.col(f"b.{n}").alias(prefixes[0] + n) for n in names]
    values += [F.col(f"a.{n}").alias(prefixes[1] + n) for n in names]
    return joined.where(differs).select(key_date, key_entity, *values)
