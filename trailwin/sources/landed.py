"""Landed records: the six-column contract, typing and enrichment.

Landed rows keep every source field as text. ``typed_records`` parses the
date and the amount strictly and leaves every other field untouched, so case
and white-space variants survive for the quality checks. ``enrich`` joins the
type lookup exactly as the feature job does: an inner equi-join on the exact
code, each lookup row with that code multiplying the fact row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwin.functions.parsing import parse_iso_date, parse_plain_number, utc_date, utc_day_start
from trailwin.operators.joins import broadcast_if_small

CUSTOMER = "customer_id"
TRANSACTION_ID = "transaction_id"
DATE = "transaction_date"
DIRECTION = "credit_debit_code"
TYPE_CODE = "transaction_type_code"
AMOUNT = "transaction_value"
TYPE_LABEL = "transaction_type"
LOADED_AT = "loaded_at"

# The six columns every landed transaction source must carry.
REQUIRED_COLUMNS = (CUSTOMER, TRANSACTION_ID, DATE, DIRECTION, TYPE_CODE, AMOUNT)

# Largest lookup that is shipped to every task instead of shuffling the facts.
LOOKUP_BROADCAST_ROWS = 1_000_000


def rename_columns(df: DataFrame, mapping: dict[str, str] | None) -> DataFrame:
    """Rename source columns to the names the library uses (``{source: ours}``)."""
    if not mapping:
        return df
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def restrict_dates(
    raw: DataFrame, first: date | None, last: date | None, column: str = DATE
) -> DataFrame:
    """Keep landed rows whose date text can parse to a day in ``[first, last]``.

    Only ``yyyy-MM-dd`` text parses (:func:`parse_iso_date`), and for that
    layout text order is date order, so this filter on the raw column is exact.
    Being a plain comparison on a stored column, it reaches the Parquet scan as
    a pushed filter and skips row groups outside the range. So is the comparison of
    a timestamp with the first moment of a UTC day; all times of the last day count.
    """
    kind, c = raw.schema[column].dataType.simpleString(), F.col(column)

    def bound(day: date) -> Column:
        return F.lit(day.isoformat()) if kind == "string" else utc_day_start(F.lit(day)) if kind == "timestamp" else F.lit(day).cast(kind)

    if first is not None:
        raw = raw.where(c >= bound(first))
    if last is not None:
        raw = raw.where(c < bound(last + timedelta(days=1)) if kind.startswith("timestamp") else c <= bound(last))
    return raw


def typed_records(raw: DataFrame) -> DataFrame:
    """Landed rows with the date parsed to DATE and the amount to DOUBLE.

    Columns keep their names and order; columns beyond the contract pass
    through. Unparseable dates and amounts become NULL (see
    :func:`parse_iso_date` and :func:`parse_plain_number`). A date or amount
    column that is already typed is cast instead of parsed, a timestamp to its UTC
    date whatever the session's time zone.
    """
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if field.name == DATE:
            typ = field.dataType.simpleString()
            c = parse_iso_date(c) if typ == "string" else utc_date(c) if typ == "timestamp" else c.try_cast("date")
        elif field.name == AMOUNT:
            typ = field.dataType.simpleString()
            c = parse_plain_number(c) if typ == "string" else c.try_cast("double")
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def lowercase_labels(lookup: DataFrame, label: str = TYPE_LABEL) -> DataFrame:
    """The type lookup with labels in Unicode lower case, white space kept.

    Nothing is trimmed or deduplicated: ``' Card'`` becomes ``' card'``.
    """
    return lookup.withColumn(label, F.lower(F.col(label)))


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    key: str = TYPE_CODE,
    max_broadcast_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join facts to the lowercased lookup on the exact type code.

    A fact row with a NULL or unknown code drops; a code listed twice in the
    lookup yields the fact row twice. The lookup is broadcast when it holds at
    most ``max_broadcast_rows`` rows, so the facts are never shuffled for it.
    Output columns are the fact columns in their order, then the lookup's other
    columns.
    """
    if key not in lookup.columns or key not in facts.columns:
        raise ValueError(f"both sides need the join key {key!r}")
    extra = [c for c in lookup.columns if c != key]
    clash = [c for c in extra if c in facts.columns]
    if clash:
        raise ValueError(f"fact columns {clash} clash with lookup columns of the same name")
    small = lookup.select(key, *extra)
    side = broadcast_if_small(small, max_broadcast_rows)
    joined = facts.join(side, on=key, how="inner")
    return joined.select(*facts.columns, *extra)


def write_typed_table(
    raw: DataFrame, path: str, mode: str = "errorifexists", max_records_per_file: int = 5_000_000
) -> None:
    """Write typed records as Parquet partitioned by transaction date.

    Reading the table back, a window's date bounds become partition filters,
    so a feature run lists and reads only the days it needs; rows without a
    parsed date go to the ``__HIVE_DEFAULT_PARTITION__`` folder. Rows are not
    shuffled by date (a busy day would land in one task): each task sorts its
    own rows by date and writes one file per date it holds, split at
    ``max_records_per_file``.
    """
    typed = typed_records(raw)
    writer = typed.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(DATE).parquet(path)
