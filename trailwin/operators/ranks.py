"""Exact quantiles without gathering a group in one task.

Values are first reduced to distinct (group, value) rows with their counts,
then range-partitioned by (group, value), so a group with many distinct
values is spread over several tasks in sorted order. Each task's share of a
group is summed into a small table of (partition, group) segment sizes; a
window over a group's segments (at most one per partition) gives the number
of values before each segment. A running count inside each segment then
places every distinct value at its global rank, and only the values at the
wanted ranks are kept. Quantiles interpolate linearly at the 0-based
position ``q * (n - 1)`` of the sorted values, like SQL ``percentile`` and
pandas.

The range-partitioned rows are checkpointed to the shared folder, which fixes
the partition assignment for the passes that follow.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwin.sources.tables import ensure_checkpoint_dir


def _same(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    conds = [a[k].eqNullSafe(b[k]) for k in keys]
    return reduce(lambda x, y: x & y, conds)


def running_totals(
    rows: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Totals of ``sums`` over each group's rows up to a value, and over the whole group.

    ``rows`` holds each (group, value) once. Returns the keys, the value, ``sums``, and
    for each of them ``<name>_upto`` and ``<name>_all``. NULL keys form their own group.
    """
    keys, spark = list(keys), rows.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    segments = ranged.groupBy("_pid", *keys).agg(*[F.sum(s).alias(s) for s in sums])
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    earlier = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_pid",
        *keys,
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sums],
        *[F.sum(s).over(by_group).alias(f"{s}_all") for s in sums],
    )

    in_segment = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(s).over(in_segment).alias(f"{s}_here") for s in sums])
    # Without group keys there is one offset row per partition: a proven bound.
    o = (F.broadcast(offsets) if not keys else offsets).alias("o")
    left = local.alias("l")
    on = _same(left, o, ["_pid", *keys]) if keys else F.col("l._pid") == F.col("o._pid")
    return left.join(o, on).select(
        *[F.col(f"l.{c}").alias(c) for c in (*keys, value, *sums)],
        *[(F.col(f"o.{s}_before") + F.col(f"l.{s}_here")).alias(f"{s}_upto") for s in sums],
        *[F.col(f"o.{s}_all").alias(f"{s}_all") for s in sums],
    )


def exact_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str] | None = None,
    count_name: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """Per group of ``keys``: the count of values and exact quantiles.

    NULL and NaN values are left out.

    Returns the keys, ``count_name`` and one DOUBLE column per quantile
    (``names``, default ``q25`` style). NULL keys form their own group.
    """
    keys = list(keys)
    names = list(names or [f"q{round(q * 100)}" for q in qs])
    v = F.col(value).cast("double")
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    placed = running_totals(counts, keys, "_v", ["_c"], partitions).select(
        *keys, "_v", (F.col("_c_upto") - F.col("_c")).alias("_lo"), F.col("_c_upto").alias("_hi"), F.col("_c_all").alias("_n")
    )

    hits = F.lit(False)
    picks = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        k_lo, k_hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_lo") <= k_lo) & (k_lo < F.col("_hi"))
        at_hi = (F.col("_lo") <= k_hi) & (k_hi < F.col("_hi"))
        hits = hits | at_lo | at_hi
        picks += [
            F.max(F.when(at_lo, F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(at_hi, F.col("_v"))).alias(f"_hi{i}"),
            F.max(pos - k_lo).alias(f"_f{i}"),
        ]
    grouped = placed.where(hits).groupBy(*keys) if keys else placed.where(hits)
    found = grouped.agg(F.max("_n").alias(count_name), *picks)
    out = [F.col(count_name).cast("long").alias(count_name)]
    for i, n in enumerate(names):
        lo, hi, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        out.append((lo + frac * (hi - lo)).cast("double").alias(n))
    return found.select(*keys, *out)
