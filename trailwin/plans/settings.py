"""One checked specification of a feature job: columns in and out, labels, codes, dates and window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.functions.aggregates import SUM_SCALE
from trailwin.operators import features as fx
from trailwin.operators.windows import REF_DATE, TrailingWindow
from trailwin.plans.common import JOB_DATES, JOB_WINDOW_DAYS
from trailwin.sources.landed import CUSTOMER, REQUIRED_COLUMNS, TYPE_CODE, TYPE_LABEL, enrich, lowercase_labels, restrict_dates, typed_records

#: The columns of a feature table under the library's names.
FEATURE_COLUMNS = (REF_DATE, CUSTOMER, fx.FEATURE_1, fx.FEATURE_2, fx.FEATURE_3)


def _checked_names(what: str, names: Mapping[str, str], known: Sequence[str]) -> None:
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"{what} {unknown} are unknown; there are {list(known)}")
    used = [names.get(n, n) for n in known]
    if not all(isinstance(n, str) and n for n in used) or len(set(used)) < len(used):
        raise ValueError(f"{what} need names that differ and are not empty, got {used}")


@dataclass(frozen=True)
class JobSettings:
    """What a feature job reads, counts and writes. Wrong settings raise ``ValueError`` when they are made.

    ``columns`` and ``lookup_columns`` map the library's column names to those of the
    records and of the type lookup, ``output`` those of the feature table to the names
    written. ``wire`` and ``card`` are the labels whose rows are counted and summed,
    compared with labels in lower case; ``credit`` and ``debit`` are the direction codes.
    """

    dates: Sequence[str | date] = JOB_DATES
    window_days: int = JOB_WINDOW_DAYS
    columns: Mapping[str, str] = field(default_factory=dict)
    lookup_columns: Mapping[str, str] = field(default_factory=dict)
    output: Mapping[str, str] = field(default_factory=dict)
    wire: str = "wire"
    card: str = "card"
    credit: str = "C"
    debit: str = "D"

    def __post_init__(self) -> None:
        TrailingWindow.of(self.dates, self.window_days)
        _checked_names("record columns", self.columns, REQUIRED_COLUMNS)
        _checked_names("lookup columns", self.lookup_columns, (TYPE_CODE, TYPE_LABEL))
        _checked_names("output columns", self.output, FEATURE_COLUMNS)
        for a, b in ((self.wire, self.card), (self.credit, self.debit)):
            if not a or not b or a == b:
                raise ValueError(f"labels and codes must differ and not be empty, got {a!r} and {b!r}")
        for label in (self.wire, self.card):
            if label != label.lower():
                raise ValueError(f"label {label!r} can't occur: labels are compared in lower case")

    @property
    def window(self) -> TrailingWindow:
        return TrailingWindow.of(self.dates, self.window_days)

    def records(self, raw: DataFrame) -> DataFrame:
        """Landed records under the library's names.

        A column whose name is needed for another one is left out; a missing one stays
        missing, for the checks to report.
        """
        taken = {self.columns.get(c, c): c for c in REQUIRED_COLUMNS}
        kept = [c for c in raw.columns if c in taken or c not in REQUIRED_COLUMNS]
        return raw.select(*[F.col(f"`{c}`").alias(taken.get(c, c)) for c in kept])

    def types(self, lookup: DataFrame) -> DataFrame:
        """The type lookup under the library's names, its labels in lower case."""
        return lowercase_labels(lookup.select(*[F.col(f"`{self.lookup_columns.get(c, c)}`").alias(c) for c in (TYPE_CODE, TYPE_LABEL)]))

    def features(self, raw: DataFrame, lookup: DataFrame) -> DataFrame:
        """The features of landed records, under the library's names."""
        window = self.window
        rows = typed_records(restrict_dates(self.records(raw), window.first_day, window.last_day))
        wanted = fx.flagship_features(
            wire=self.wire, card=self.card, credit=self.credit, debit=self.debit, exact_scale=SUM_SCALE
        )
        return fx.trailing_features(enrich(rows.select(*REQUIRED_COLUMNS), self.types(lookup)), window, wanted)

    def named(self, features: DataFrame) -> DataFrame:
        """A feature table under the output names."""
        return features.select(*[F.col(c).alias(self.output.get(c, c)) for c in FEATURE_COLUMNS])
