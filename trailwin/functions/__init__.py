"""Column-level helpers: strict text parsing, UTC calendar arithmetic and
conditional aggregates."""

from trailwin.functions.parsing import (
    csv_field_count,
    csv_fields,
    parse_iso_date,
    parse_plain_number,
    utc_date,
    utc_day_start,
)
from trailwin.functions.aggregates import count_where, exact_parts, exact_sum, parts_total, sum_parts, sum_where

__all__ = [
    "csv_fields",
    "csv_field_count",
    "parse_iso_date",
    "parse_plain_number",
    "utc_date",
    "utc_day_start",
    "count_where",
    "exact_parts",
    "exact_sum",
    "parts_total",
    "sum_parts",
    "sum_where",
]
