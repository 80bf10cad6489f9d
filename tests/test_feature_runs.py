"""Changes between feature runs replay to every run; odd rows made up for the test."""

from __future__ import annotations

from datetime import date

from tests.conftest import assert_same_rows, normalise
from trailwin.operators.feature_runs import distribution_shift, feature_changes, feature_history
from trailwin.plans import feature_runs as pn

DAYS = [date(2025, 6, d) for d in (1, 8, 15, 22)]
ROWS = "ref_date date, customer_id string, feature_1 long, feature_2 long, feature_3 double"


def test_changes_replay_to_every_run(spark, odd_dir):
    dates = pn.listed_dates(spark, odd_dir)
    runs = pn.features_at(spark, odd_dir, dates).where("customer_id IS NOT NULL").collect()
    changes = pn.feature_store_sync(spark, odd_dir).collect()
    store: dict[str, tuple] = {}
    for d in dates:
        for c in (c for c in changes if c.ref_date == d):
            if c.op == "delete":
                del store[c.customer_id]
            else:
                store[c.customer_id] = tuple(c)[3:]
        expected = {r.customer_id: tuple(r)[2:] for r in runs if r.ref_date == d}
        assert_same_rows([(c, *v) for c, v in store.items()], [(c, *v) for c, v in expected.items()])


def test_changes_of_odd_rows(spark):
    rows = [
        (DAYS[0], "A", 1, 0, 5.0), (DAYS[1], "A", 1, 0, 5.0 + 1e-12), (DAYS[2], "A", 1, 0, None), (DAYS[3], "A", 1, 0, None),
        (DAYS[0], "B", 0, 0, 0.0), (DAYS[2], "B", 0, 0, 0.0), (DAYS[1], None, 3, 3, 3.0),
    ]
    got = feature_changes(spark.createDataFrame(rows, ROWS), DAYS).collect()
    assert normalise(got) == normalise([
        (DAYS[0], "A", "put", 1, 0, 5.0), (DAYS[2], "A", "put", 1, 0, None),
        (DAYS[0], "B", "put", 0, 0, 0.0), (DAYS[1], "B", "delete", None, None, None),
        (DAYS[2], "B", "put", 0, 0, 0.0), (DAYS[3], "B", "delete", None, None, None),
    ])
    one = spark.createDataFrame(rows[:1], ROWS)
    assert feature_changes(one, DAYS[:1]).count() == 1 and distribution_shift(one, DAYS[:1]).count() == 0


def test_shift_and_history_of_dates_without_rows(spark):
    rows = [(DAYS[0], "A", 1, 0, None), (DAYS[0], "B", 2, 0, 1.0), (DAYS[1], "A", 1, 7, 1.001), (DAYS[1], None, 1, 0, 9.0)]
    features = spark.createDataFrame(rows, ROWS)
    got = {(r.ref_date, r.feature): tuple(r)[2:] for r in distribution_shift(features, DAYS[:3]).collect()}
    assert got == {
        (DAYS[1], "feature_1"): (DAYS[0], 2, 2, 0.5), (DAYS[1], "feature_2"): (DAYS[0], 2, 2, 0.5), (DAYS[1], "feature_3"): (DAYS[0], 1, 2, 0.5),
        (DAYS[2], "feature_1"): (DAYS[1], 2, 0, None), (DAYS[2], "feature_2"): (DAYS[1], 2, 0, None), (DAYS[2], "feature_3"): (DAYS[1], 2, 0, None),
    }
    history = {r.customer_id: r.history for r in feature_history(features, DAYS[1:]).collect()}
    assert history == {"A": [1, 7, 1.001] + [0] * 6, None: [1, 0, 9] + [0] * 6}
