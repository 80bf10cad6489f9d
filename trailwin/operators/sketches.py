"""Bounded-memory estimates and sampling.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
* Samples keep each row independently with a seeded draw per row, repeatable by the row's place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(
    df: DataFrame, key: str, value: str, rsd: float = 0.01, name: str = "approx_customers"
) -> DataFrame:
    """Per non-NULL ``key``: estimated distinct non-NULL ``value`` count.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch; the
    sketch merges partially, so each task holds one small register array per key.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles_by(
    df: DataFrame, key: str, value: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per ``key``: exact count of non-NULL values and estimated quantiles.

    The rank error of each estimate is at most ``n / accuracy``.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull())
    out = rows.groupBy(key).agg(
        F.count(v).cast("long").alias("n"), F.percentile_approx(v, list(qs), accuracy).alias("_q")
    )
    names = [f"p{round(q * 100)}" for q in qs]
    return out.select(key, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Non-NULL values holding at least ``min_share`` of all rows, in one pass.

    A frequent-items sketch keeps at most ``tracked`` values per task. It never
    counts too few, so every value with ``min_share`` of the rows is reported;
    ``est_rows`` is at most ``3.5 / tracked`` of all rows too high. That must be
    less than half of ``min_share``.
    """
    if 7 / tracked > min_share:
        raise ValueError(f"{tracked} tracked values are too few for a share of {min_share}")
    most = int(2 / min_share) + 1  # no more values can reach the share, one place being for NULL
    value = F.col(column).cast("string")
    found = df.agg(
        F.call_function("approx_top_k", value, F.lit(most), F.lit(tracked)).alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    rows = found.select("_total", F.inline("_top"))
    keep = F.col("item").isNotNull() & (F.col("count") >= F.lit(min_share) * F.col("_total"))
    return rows.where(keep).select(F.col("item").alias(column), F.col("count").cast("long").alias("est_rows"))


def bernoulli_sample(
    df: DataFrame,
    fraction: float | Mapping[str, float],
    seed: int,
    stratum: str | None = None,
    place: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``stratum`` and a mapping, each stratum has its own fraction (strata
    not in the mapping are dropped). Copies of a row are drawn independently.
    ``place`` names what tells each row from all others, such as its file and position
    there. The same seed then gives the same sample however the input is split; without
    ``place`` only on the same partitioning.
    """
    # The upper 53 bits of the hash are a fraction in [0, 1).
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *place), 11) / F.lit(float(2**53)) if place else F.rand(seed)
    if isinstance(fraction, Mapping):
        if stratum is None:
            raise ValueError("per-stratum fractions need a stratum column")
        lookup: Column = F.create_map(*[x for kv in fraction.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))])
        p = F.coalesce(F.try_element_at(lookup, F.col(stratum)), F.lit(0.0))
    else:
        if not 0.0 <= fraction <= 1.0:
            raise ValueError("fraction must lie in [0, 1]")
        p = F.lit(float(fraction))
    return df.where(draw < p)
