"""Trailing windows as of reference dates.

A trailing window of ``W`` days as of reference date ``d`` holds the days
``d - (W - 1)`` through ``d``, both ends included. Assigning rows to windows
is a range join; it is planned here as an equi-join on the day against a small
table with one row per (reference date, window length, day in the window).
That table has ``sum(W) x R`` rows, fixed by the parameters rather than by the
data, so it is broadcast and each fact row finds its windows with one hash
lookup: no shuffle, no nested-loop comparisons, no Cartesian product.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwin.functions.parsing import utc_day_start

REF_DATE = "ref_date"
WINDOW_DAYS = "window_days"
WINDOW_DAY = "window_day"

# Largest (reference date, window, day) table shipped to every task (12 bytes a row);
# a larger one is joined by a shuffle on the day.
BROADCAST_WINDOW_DAYS = 5_000_000

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _to_date(value: str | date) -> date:
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.match(value):
        raise ValueError(f"reference date {value!r} is not yyyy-MM-dd")
    try:
        return date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"reference date {value!r} is not a real day") from exc


@dataclass(frozen=True)
class TrailingWindow:
    """Reference dates and window lengths, checked and normalised.

    Dates are deduplicated and sorted, so a date listed twice counts once.
    ``days`` may be one length or several; every length must be a positive
    integer.
    """

    dates: tuple[date, ...]
    days: tuple[int, ...] = field(default=(7,))

    def __post_init__(self) -> None:
        days = (self.days,) if isinstance(self.days, int) else tuple(self.days)
        if not days:
            raise ValueError("at least one window length is needed")
        for w in days:
            if isinstance(w, bool) or not isinstance(w, int) or w <= 0:
                raise ValueError(f"window length must be a positive integer, got {w!r}")
        dates = tuple(sorted({_to_date(d) for d in self.dates}))
        if not dates:
            raise ValueError("at least one reference date is needed")
        object.__setattr__(self, "dates", dates)
        object.__setattr__(self, "days", tuple(sorted(set(days))))

    @classmethod
    def of(cls, dates: Iterable[str | date], days: int | Iterable[int] = 7) -> "TrailingWindow":
        if isinstance(dates, (str, date)):
            dates = [dates]
        days_t = (days,) if isinstance(days, int) else tuple(days)
        return cls(tuple(dates), days_t)

    @classmethod
    def daily(
        cls, first: str | date, last: str | date, days: int | Iterable[int] = 7, step_days: int = 1
    ) -> "TrailingWindow":
        """Windows as of every ``step_days``-th day from ``first`` through ``last``."""
        start, end = _to_date(first), _to_date(last)
        if end < start or step_days <= 0:
            raise ValueError("need first <= last and a positive step")
        count = (end - start).days // step_days + 1
        return cls.of([start + timedelta(days=i * step_days) for i in range(count)], days)

    @classmethod
    def from_table(
        cls, df: DataFrame, column: str = REF_DATE, days: int | Iterable[int] = 7
    ) -> "TrailingWindow":
        """Windows for the distinct non-NULL dates of a date list table.

        A reference-date list is bounded by the calendar, so its distinct
        values are fetched to build the window table.
        """
        rows = df.where(F.col(column).isNotNull()).select(column).distinct().collect()
        return cls.of([r[0] for r in rows], days)

    @property
    def first_day(self) -> date:
        return self.dates[0] - timedelta(days=max(self.days) - 1)

    @property
    def last_day(self) -> date:
        return self.dates[-1]

    @property
    def table_rows(self) -> int:
        return len(self.dates) * sum(self.days)

    def multiplicity(self) -> int:
        """Largest number of windows that hold one day."""
        hits: Counter[date] = Counter()
        for d in self.dates:
            for w in self.days:
                for k in range(w):
                    hits[d - timedelta(days=k)] += 1
        return max(hits.values())


def window_day_table(spark: SparkSession, window: TrailingWindow) -> DataFrame:
    """One row per (ref_date, window_days, window_day) with the day in the window."""
    schema = T.StructType(
        [
            T.StructField(REF_DATE, T.DateType(), False),
            T.StructField(WINDOW_DAYS, T.IntegerType(), False),
        ]
    )
    pairs = spark.createDataFrame([(d, w) for d in window.dates for w in window.days], schema)
    first = F.date_sub(F.col(REF_DATE), F.col(WINDOW_DAYS) - 1)
    return pairs.select(
        REF_DATE, WINDOW_DAYS, F.explode(F.sequence(first, F.col(REF_DATE))).alias(WINDOW_DAY)
    )


def within_bounds(df: DataFrame, window: TrailingWindow, day: str) -> DataFrame:
    """Rows whose day lies between the first and last day of any window."""
    c = F.col(day)
    return df.where(c.between(F.lit(window.first_day), F.lit(window.last_day)))


def assign_windows(
    df: DataFrame,
    window: TrailingWindow,
    day: str,
    landed_at: str | None = None,
) -> DataFrame:
    """Pair each row with every (ref_date, window_days) whose window holds its day.

    Rows outside every window drop; a row in three windows appears three
    times. With ``landed_at``, a row only counts for reference date ``d`` when
    that timestamp is before ``d + 1`` at 00:00 UTC, as a run right after day
    ``d`` would have seen it.
    """
    spark = df.sparkSession
    days = window_day_table(spark, window)
    if window.table_rows <= BROADCAST_WINDOW_DAYS:
        days = F.broadcast(days)
    rows = within_bounds(df, window, day)
    cond: Column = rows[day] == days[WINDOW_DAY]
    if landed_at is not None:
        cutoff = utc_day_start(F.date_add(days[REF_DATE], 1))
        cond = cond & (rows[landed_at] < cutoff)
    return rows.join(days, cond, "inner").drop(WINDOW_DAY)
