"""Strict parsing of landed text and time-zone independent date arithmetic.

Landed sources deliver every field as text. A value is only accepted when it
has exactly the expected layout; anything else becomes NULL instead of being
guessed at. All helpers return Spark Columns, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for landed text.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
PLAIN_NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """DATE for text that is exactly ``yyyy-MM-dd`` and names a real day, else NULL.

    ``2025-02-30``, ``2025/03/11``, ``20250306`` and empty text all give NULL.
    Because only this fixed-width layout parses, a text range filter on the raw
    column selects exactly the rows whose parsed date lies in a date range
    (see :func:`trailwin.sources.landed.restrict_dates`).
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_plain_number(c: Column | str) -> Column:
    """DOUBLE for text that is an optional minus, digits and optional decimals.

    Thousands separators (``3,946.77``), junk (``n/a``, ``1.2.3``) and empty
    text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_start(d: Column | str) -> Column:
    """The TIMESTAMP of 00:00 UTC on a DATE, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(_MICROS_PER_DAY))


def _raw_fields(line: Column | str) -> Column:
    """The fields of a CSV line, without quotes: a comma after an odd number of quotes belongs to its field."""
    between_quotes = F.split(_col(line), '"', -1)
    # No part holds a quote any more, so quotes can mark the commas that separate fields.
    marked = F.transform(between_quotes, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", '"')).otherwise(part))
    return F.split(F.array_join(marked, ""), '"', -1)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line on commas outside double quotes and drop the quotes.

    Empty fields become NULL. The result has one element per field, so a line
    ``a,"1,5",`` gives ``["a", "1,5", NULL]``. A quote that is never closed
    quotes the rest of the line.
    """
    return F.transform(_raw_fields(line), lambda x: F.nullif(x, F.lit("")))


def csv_field_count(line: Column | str) -> Column:
    """Number of fields of one CSV line: commas outside double quotes, plus one.

    Uses the same split as :func:`csv_fields`, so the two always agree.
    """
    return F.size(_raw_fields(line))
