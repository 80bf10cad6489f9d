"""Settings of the feature job: wrong ones are refused, right ones reach the output. All rows are made up."""

from __future__ import annotations

import json

import pytest

from tests.conftest import assert_same_rows
from trailwin.__main__ import main
from trailwin.plans.feature_job import run_feature_job
from trailwin.plans.settings import JobSettings
from trailwin.sources.csv_files import read_csv


@pytest.mark.parametrize(
    "wrong",
    [
        {"dates": []}, {"dates": ["soon"]}, {"window_days": 0}, {"window_days": -1}, {"columns": {"card": "x"}}, {"columns": {"customer_id": ""}},
        {"columns": {"customer_id": "transaction_id"}}, {"output": {"feature_1": "feature_2"}}, {"wire": "Cash"}, {"wire": "card"}, {"credit": "D"}, {"card": ""},
    ],
)
def test_wrong_settings_are_refused(wrong):
    with pytest.raises(ValueError):
        JobSettings(**wrong)


SETTINGS = {
    "dates": ["2025-06-30"],
    "window_days": 2,
    "columns": {"customer_id": "account", "transaction_date": "day", "credit_debit_code": "sign", "transaction_value": "amount"},
    "lookup_columns": {"transaction_type_code": "code", "transaction_type": "label"},
    "output": {"ref_date": "as_of", "customer_id": "account", "feature_3": "fees"},
    "wire": "cash",
    "card": "fee",
    "credit": "+",
    "debit": "-",
}
RECORDS = [("A", "1", "2025-06-30", "+", "c", "5"), ("A", "2", "2025-06-29", "-", "f", "2.5"), ("A", "3", "2025-06-28", "+", "c", "1"), ("B", "4", "2025-06-29", "-", "c", "1")]
TYPES = [("c", "CASH"), ("f", "Fee")]


def test_job_follows_its_settings(spark, scratch):
    raw = spark.createDataFrame(RECORDS, "account string, transaction_id string, day string, sign string, transaction_type_code string, amount string")
    types = spark.createDataFrame(TYPES, "code string, label string")
    out = f"{scratch}/out"
    expected = [("2025-06-30", "A", "1", "0", "2.5"), ("2025-06-30", "B", "0", "1", "0.0")]
    result = run_feature_job(raw, types, out, settings=JobSettings(**SETTINGS))
    assert result.passed and result.preview[0].asDict().keys() == {"row_no", "as_of", "account", "feature_1", "feature_2", "fees"}
    written = read_csv(spark, out)
    assert written.columns == ["as_of", "account", "feature_1", "feature_2", "fees"]
    assert_same_rows(written.collect(), expected)
    with pytest.raises(FileExistsError):
        run_feature_job(raw, types, out, settings=JobSettings(**SETTINGS))

    raw.write.csv(f"{scratch}/raw", header=True)
    types.write.csv(f"{scratch}/types", header=True)
    with open(f"{scratch}/settings.json", "w") as file:
        json.dump(SETTINGS, file)
    args = ["--records", f"{scratch}/raw", "--types", f"{scratch}/types", "--output", out, "--settings", f"{scratch}/settings.json"]
    assert main([*args, "--overwrite", "--dates", "2025-06-28"]) == 0
    assert_same_rows(read_csv(spark, out).collect(), [("2025-06-28", "A", "1", "0", "0.0")])
    # A code that the settings do not name stops the job.
    assert not run_feature_job(raw, types, f"{scratch}/no", settings=JobSettings(**SETTINGS | {"debit": "D"})).passed
