"""Random dirty inputs: the features equal a brute-force computation.

Rows are generated with bad dates, junk amounts, case variants, NULLs and a
lookup code listed twice; the result must not depend on the strategy or on
how the input is partitioned.

Every generated row is made up for the tests.
"""

from __future__ import annotations

import math
import re
from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_io import REQUIRED, brute_force_drops
from trailwin.operators import features as fx
from trailwin.sources import drops as dx
from trailwin.operators.windows import TrailingWindow
from trailwin.sources.landed import enrich, lowercase_labels, typed_records

FACT = "customer_id string, transaction_id string, transaction_date string, credit_debit_code string, transaction_type_code string, transaction_value string"
LOOKUP = [("W", "Wire"), ("W", "WIRE"), ("K", "card"), ("X", " card"), ("N", None)]
START = date(2025, 6, 10)

day_text = st.one_of(
    st.integers(0, 25).map(lambda k: (START + timedelta(days=k)).isoformat()),
    st.sampled_from(["2025-02-30", "2025/06/12", "", "20250612", None]),
)
amount_text = st.one_of(
    st.integers(-5000, 500000).map(lambda c: f"{c / 100:.2f}"),
    st.sampled_from(["3,946.77", "n/a", "1.2.3", "", None, "0"]),
)
row = st.tuples(
    st.sampled_from(["A", "B", "a", "A ", None]),
    st.just("T"),
    day_text,
    st.sampled_from(["C", "D", "c", " D", None]),
    st.sampled_from(["W", "K", "X", "Z", "N", None]),
    amount_text,
)


def parse_day(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return date.fromisoformat(s)
    except ValueError:
        return None


def parse_amount(s):
    return Decimal(s) if s is not None and re.fullmatch(r"-?\d+(\.\d+)?", s) else None


def brute_force(rows, dates, days):
    labels = {}
    for code, label in LOOKUP:
        labels.setdefault(code, []).append(label.lower() if label is not None else None)
    out = {}
    for cust, _, d, dc, code, v in rows:
        day = parse_day(d)
        if day is None or code not in labels:
            continue
        for label in labels[code]:
            for ref in set(dates):
                if ref - timedelta(days=days - 1) <= day <= ref:
                    f = out.setdefault((ref, cust), [0, 0, None, False])
                    f[0] += int(label == "wire" and dc == "C")
                    f[1] += int(label == "wire" and dc == "D")
                    amount = parse_amount(v)
                    if label == "card":
                        if amount is not None:
                            f[2] = (f[2] or Decimal(0)) + amount
                    else:
                        f[2] = (f[2] or Decimal(0))
    return {k: (a, b, None if c is None else float(c)) for k, (a, b, c, _) in out.items()}


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(row, min_size=0, max_size=40),
    offsets=st.lists(st.integers(0, 25), min_size=1, max_size=4),
    days=st.integers(1, 10),
    parts=st.integers(1, 5),
)
def test_features_equal_brute_force(spark, rows, offsets, days, parts):
    dates = [START + timedelta(days=k) for k in offsets]
    expected = brute_force(rows, dates, days)
    fact = typed_records(spark.createDataFrame(rows, FACT).repartition(parts))
    lookup = lowercase_labels(spark.createDataFrame(LOOKUP, "transaction_type_code string, transaction_type string"))
    window = TrailingWindow.of(dates, days)
    for strategy in ("join", "rollup"):
        got = fx.trailing_features(enrich(fact, lookup), window, fx.flagship_features(), strategy=strategy).collect()
        as_dict = {(r[0], r[1]): (r[2], r[3], r[4]) for r in got}
        assert set(as_dict) == set(expected)
        for k, (a, b, c) in expected.items():
            ga, gb, gc = as_dict[k]
            assert (ga, gb) == (a, b)
            assert (gc is None and c is None) or math.isclose(gc, c, rel_tol=1e-12, abs_tol=1e-9)


field_text = st.one_of(
    st.text(alphabet="AC019-./ ", min_size=0, max_size=6),
    st.sampled_from(["2025-06-01", "2025-02-30", "12.50", "-3", "3,946.77", ""]),
)


@st.composite
def delivered_file(draw, name):
    extra = draw(st.lists(st.sampled_from(["channel", "note"]), unique=True, max_size=2))
    cols = draw(st.permutations(REQUIRED + extra))
    if draw(st.booleans()) and len(cols) > 1:
        cols = cols[:-1]
    lines = [",".join(cols)]
    for _ in range(draw(st.integers(0, 6))):
        if draw(st.integers(0, 5)) == 0:
            lines.append("")
            continue
        width = len(cols) + draw(st.sampled_from([0, 0, 0, -1, 1]))
        fields = [draw(field_text) for _ in range(max(width, 1))]
        lines.append(",".join(f'"{f}"' if "," in f else f for f in fields))
    return [(name, i + 1, line) for i, line in enumerate(lines)]


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(files=st.lists(st.integers(0, 9), min_size=1, max_size=3, unique=True).flatmap(
    lambda ids: st.tuples(*[delivered_file(f"f{i}") for i in ids])
))
def test_drop_reader_equals_csv_module(spark, files):
    rows = [(name, idx, line_no, line) for idx, f in enumerate(files) for name, line_no, line in f]
    lines = spark.createDataFrame(rows, "file_name string, drop_id long, line_no long, line string")
    expected = spark.createDataFrame(
        brute_force_drops(lines.collect()),
        "file_name string, line_no long, customer_id string, transaction_id string, transaction_date string, "
        "credit_debit_code string, transaction_type_code string, transaction_value string, channel string",
    )
    got = dx.read_drops(lines).records.collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, typed_records(expected).collect()), key=str)
