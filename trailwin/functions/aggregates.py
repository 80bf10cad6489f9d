"""Conditional aggregates with the NULL behaviour of the feature job.

``count_where`` and ``sum_where`` return per-row contributions whose SUM is
the aggregate. Keeping every aggregate a plain SUM makes them mergeable:
partial sums from days, partitions or incremental runs add up to the same
result as a single pass.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

#: Decimals that sums of amounts keep exactly.
SUM_SCALE = 12


def count_where(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))


def exact_parts(value: Column, scale: int = SUM_SCALE) -> Column:
    """``value`` (a DOUBLE) split for summing: a decimal part and what does not fit it.

    ``exact`` holds values below 1e16 to ``scale`` decimals. ``rest`` holds larger
    values whole and the digits that rounding to ``scale`` cut off. Both are NULL
    when the value is NULL, NaN or infinite. Sums of the parts merge, see
    :func:`sum_parts`.
    """
    decimal = value.try_cast(f"decimal(28,{scale})")
    finite = F.abs(value) <= sys.float_info.max
    return F.struct(
        F.when(finite, F.coalesce(decimal, F.lit(0).cast(f"decimal(28,{scale})"))).alias("exact"),
        F.when(finite, F.coalesce(value - decimal.cast("double"), value)).alias("rest"),
    )


def sum_parts(parts: Column, over: WindowSpec | None = None) -> Column:
    """The SUM of :func:`exact_parts`, or of such sums, in the same two parts.

    With ``over``, the sum over that window of rows.
    """
    sums = {name: F.sum(parts[name]) for name in ("exact", "rest")}
    return F.struct(*[(s.over(over) if over else s).alias(name) for name, s in sums.items()])


def parts_total(parts: Column) -> Column:
    """The DOUBLE that two parts stand for."""
    return parts["exact"].cast("double") + parts["rest"]


def exact_sum(value: Column | str, scale: int = SUM_SCALE) -> Column:
    """SUM of a DOUBLE of any size as DOUBLE, NULL when there is no value.

    Amounts below 1e16 add up exactly, whatever the order of the rows; larger ones
    do not push them out, and no total overflows.
    """
    return parts_total(sum_parts(exact_parts(F.col(value) if isinstance(value, str) else value, scale)))


def sum_where(value: Column, cond: Column, exact_scale: int | None = None) -> Column:
    """``value`` when ``cond`` is true, 0 when it is false or NULL.

    Summed, this gives NULL only when every row matched ``cond`` and had a NULL
    value: any non-matching row adds 0. With ``exact_scale`` the result is split by
    :func:`exact_parts`, so that totals do not depend on row order or partitioning.
    """
    chosen = F.when(cond, value).otherwise(F.lit(0.0))
    return chosen if exact_scale is None else exact_parts(chosen, exact_scale)
