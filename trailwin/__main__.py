"""Run the feature job from the command line.

    python -m trailwin --records data/records/ --types data/types/ --output out/features/

or on a cluster, shipping the package as a zip:

    spark-submit --py-files trailwin.zip trailwin/__main__.py \\
        --records s3://bucket/landing/records/ \\
        --types s3://bucket/landing/transaction_types/ \\
        --output s3://bucket/features/2025-06-30/ \\
        --dates 2025-06-28 2025-06-29 2025-06-30 --window-days 7

Inputs are CSV with a header unless ``--format parquet`` is given. The exit
code is 0 when the features were written, 2 when validation stopped the run
(nothing is written) and 1 on any other error.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from trailwin.operators.windows import TrailingWindow
from trailwin.plans.feature_job import run_feature_job
from trailwin.plans.settings import JobSettings
from trailwin.sources.csv_files import read_csv

log = logging.getLogger("trailwin")


def parse_args(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(
        prog="trailwin", description="Validate records and write trailing-window features."
    )
    p.add_argument("--records", required=True, help="folder of landed records")
    p.add_argument("--types", required=True, help="folder of the transaction type lookup")
    p.add_argument("--output", required=True, help="output folder for the feature CSV")
    p.add_argument("--settings", help="JSON file with the fields of JobSettings: column names, labels, codes, dates, window")
    p.add_argument("--dates", nargs="+", help="reference dates (default: those of the settings)")
    p.add_argument("--daily", nargs=2, metavar=("FIRST", "LAST"), help="every day from FIRST to LAST instead of --dates")
    p.add_argument("--window-days", type=int, help="trailing window length in days (default: that of the settings)")
    p.add_argument("--format", choices=["csv", "parquet"], default="csv", help="format of both inputs")
    p.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    try:
        chosen = json.loads(Path(args.settings).read_text(encoding="utf-8")) if args.settings else {}
        if args.daily or args.dates:
            chosen["dates"] = TrailingWindow.daily(*args.daily).dates if args.daily else args.dates
        if args.window_days is not None:
            chosen["window_days"] = args.window_days
        settings = JobSettings(**chosen)
        spark = SparkSession.builder.appName("trailwin-features").getOrCreate()
        if args.format == "csv":
            facts, types = read_csv(spark, args.records), read_csv(spark, args.types)
        else:
            facts, types = spark.read.parquet(args.records), spark.read.parquet(args.types)
        result = run_feature_job(facts, types, args.output, settings=settings, overwrite=args.overwrite)
    except Exception:
        log.exception("feature job failed")
        return 1
    if not result.passed:
        return 2
    log.info("features written to %s", result.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
