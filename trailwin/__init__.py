"""trailwin: per-customer trailing-window features and data checks on Spark.

The library turns landed transaction records into features such as "credit
wires in the last 7 days as of a reference date", and around that core it
validates, profiles, deduplicates and reports on the landed data. Every
operator is a function from DataFrames to a DataFrame built only from
built-in Spark SQL expressions, so Catalyst plans the work and it runs the
same on a laptop and on a cluster. The caller owns the SparkSession.
"""

from trailwin.operators.features import Feature, count_feature, flagship_features, sum_feature, trailing_features
from trailwin.operators.quality import ValidationError, enforce, validation_report
from trailwin.operators.windows import TrailingWindow
from trailwin.plans.feature_job import FeatureRefresh, run_feature_job
from trailwin.plans.settings import JobSettings
from trailwin.sources.csv_files import read_csv, write_csv
from trailwin.sources.landed import enrich, lowercase_labels, typed_records

__version__ = "0.1.0"

__all__ = [
    "Feature",
    "FeatureRefresh",
    "JobSettings",
    "TrailingWindow",
    "ValidationError",
    "count_feature",
    "enforce",
    "enrich",
    "flagship_features",
    "lowercase_labels",
    "read_csv",
    "run_feature_job",
    "sum_feature",
    "trailing_features",
    "typed_records",
    "validation_report",
    "write_csv",
]
