"""Validation of landed records: rules, one-pass report and the gate.

Row-level rules are boolean Columns over typed rows, so every rule is counted
in a single aggregation over the facts. The type lookup check is a left join
against the distinct non-NULL lookup codes, broadcast after a size check; a
NULL code in the lookup neither matches nor hides anything.

Report rows are ``(position, rule, column_name, severity, violations)``:

1. ``required_column`` (error): one row per required column, 1 when absent.
2. ``new_column`` (warning): one row per column beyond the contract.
3. ``not_null`` (error): customer id, transaction id and parsed date.
4. ``accepted_values`` (error): non-NULL direction other than exactly C or D.
5. ``non_negative`` (error): parsed amount below zero.
6. ``foreign_key`` (error): non-NULL type code missing from the lookup.

When a required column is absent, rules 3-6 are not evaluated.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwin.operators.joins import broadcast_if_small
from trailwin.sources.landed import (
    AMOUNT,
    CUSTOMER,
    DATE,
    DIRECTION,
    LOOKUP_BROADCAST_ROWS,
    REQUIRED_COLUMNS,
    TRANSACTION_ID,
    TYPE_CODE,
)

log = logging.getLogger(__name__)

KNOWN = "_known_code"
ACCEPTED_DIRECTIONS = ("C", "D")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("severity", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
    ]
)


class ValidationError(ValueError):
    """A failed error-level rule; carries the rule, column and count."""

    def __init__(self, rule: str, column: str, violations: int):
        self.rule, self.column, self.violations = rule, column, violations
        super().__init__(f"validation failed: {rule} on {column!r} ({violations} rows)")


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level rule: ``broken`` is true for rows that break it."""

    position: int
    rule: str
    column: str
    short_name: str
    broken: Column
    severity: str = "error"


def row_rules(accepted: Sequence[str] = ACCEPTED_DIRECTIONS) -> list[RowRule]:
    """The row-level rules, in report order, over typed rows with a lookup marker."""
    code = F.col(TYPE_CODE)
    direction = F.col(DIRECTION)
    return [
        RowRule(3, "not_null", CUSTOMER, "null_customer", F.col(CUSTOMER).isNull()),
        RowRule(3, "not_null", TRANSACTION_ID, "null_id", F.col(TRANSACTION_ID).isNull()),
        RowRule(3, "not_null", DATE, "null_date", F.col(DATE).isNull()),
        RowRule(
            4,
            "accepted_values",
            DIRECTION,
            "bad_direction",
            direction.isNotNull() & ~direction.isin(*accepted),
        ),
        RowRule(5, "non_negative", AMOUNT, "negative_value", F.coalesce(F.col(AMOUNT) < 0, F.lit(False))),
        RowRule(6, "foreign_key", TYPE_CODE, "orphan_rows", code.isNotNull() & F.col(KNOWN).isNull()),
    ]


def known_codes(lookup: DataFrame, key: str = TYPE_CODE) -> DataFrame:
    """Distinct non-NULL lookup codes with a marker column."""
    return lookup.where(F.col(key).isNotNull()).select(key).distinct().withColumn(KNOWN, F.lit(True))


def mark_known_codes(
    typed: DataFrame, lookup: DataFrame, key: str = TYPE_CODE, max_broadcast_rows: int = LOOKUP_BROADCAST_ROWS
) -> DataFrame:
    """Typed rows with ``_known_code`` true when the exact code is in the lookup."""
    codes = broadcast_if_small(known_codes(lookup, key), max_broadcast_rows)
    return typed.join(codes, on=key, how="left").select(*typed.columns, KNOWN)


def violation_counts(
    typed: DataFrame, lookup: DataFrame, by: Sequence[Column | str] = (), accepted: Sequence[str] = ACCEPTED_DIRECTIONS
) -> DataFrame:
    """Rows breaking each row-level rule, in one pass (optionally per group).

    Columns: the group keys, then ``rows`` when grouped, then null_customer,
    null_id, null_date, bad_direction, negative_value and orphan_rows.
    """
    marked = mark_known_codes(typed, lookup)
    aggs = [F.count_if(r.broken).alias(r.short_name) for r in row_rules(accepted)]
    if by:
        return marked.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return marked.agg(*aggs)


def with_violation_reasons(typed: DataFrame, lookup: DataFrame, column: str = "reasons") -> DataFrame:
    """Typed rows with an array naming every rule each row breaks (empty if none)."""
    marked = mark_known_codes(typed, lookup)
    names = [F.when(r.broken, F.lit(f"{r.rule}:{r.column}")) for r in row_rules()]
    return marked.withColumn(column, F.array_compact(F.array(*names))).drop(KNOWN)


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from ``df``, in contract order. Reads no data."""
    return [c for c in required if c not in df.columns]


def new_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Columns of ``df`` beyond the contract, in table order. Reads no data."""
    return [c for c in df.columns if c not in required]


def schema_drift(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Columns beyond the contract with their Spark type names. Reads no data."""
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    schema = "column_name string, data_type string"
    return df.sparkSession.createDataFrame([(c, types[c]) for c in new_columns(df, required)], schema)


def validation_report(
    typed: DataFrame,
    lookup: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    accepted: Sequence[str] = ACCEPTED_DIRECTIONS,
) -> DataFrame:
    """The report that gates the feature job, one row per rule and column.

    Schema rules come from the column list; the row-level rules are counted in
    one aggregation over ``typed`` (every row, repeats included).
    """
    spark = typed.sparkSession
    absent = set(missing_columns(typed, required))
    head = [(1, "required_column", c, "error", 1 if c in absent else 0) for c in required]
    head += [(2, "new_column", c, "warning", 1) for c in new_columns(typed, required)]
    schema_part = spark.createDataFrame(head, REPORT_SCHEMA)
    if absent:
        return schema_part
    counts = violation_counts(typed, lookup, accepted=accepted)
    entries = [
        F.struct(
            F.lit(r.position).alias("position"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.severity).alias("severity"),
            F.col(r.short_name).cast("long").alias("violations"),
        )
        for r in row_rules()
    ]
    rows_part = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    return schema_part.unionByName(rows_part)


def enforce(report: Sequence[Row]) -> list[Row]:
    """Log warnings and raise for the failed error rule with the lowest position.

    Returns the warning rows when every error rule passes.
    """
    def order(r: Row) -> tuple[int, int]:
        col = r["column_name"]
        return r["position"], REQUIRED_COLUMNS.index(col) if col in REQUIRED_COLUMNS else len(REQUIRED_COLUMNS)

    ordered = sorted(report, key=order)
    warnings = [r for r in ordered if r["severity"] == "warning" and r["violations"] > 0]
    for r in warnings:
        log.warning("%s: %s", r["rule"], r["column_name"])
    for r in ordered:
        if r["severity"] == "error" and r["violations"] > 0:
            raise ValidationError(r["rule"], r["column_name"], int(r["violations"]))
    return warnings


def orphan_codes(raw: DataFrame, lookup: DataFrame, key: str = TYPE_CODE) -> DataFrame:
    """Non-NULL codes used by the facts that no lookup row has, with row counts.

    The facts are reduced to one row per code first (a map-side partial
    aggregation), so the anti-join only sees distinct codes.
    """
    used = raw.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    codes = broadcast_if_small(known_codes(lookup, key).drop(KNOWN), LOOKUP_BROADCAST_ROWS)
    return used.join(codes, on=key, how="left_anti")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; NULL is one value."""
    return df.select(column).distinct()


def values_outside(df: DataFrame, column: str, accepted: Sequence[str] = ACCEPTED_DIRECTIONS) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact comparison) with row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*accepted)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def negative_amounts(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed rows whose parsed amount is below zero, repeats kept."""
    return typed.where(F.col(AMOUNT) < 0).select(*columns)
