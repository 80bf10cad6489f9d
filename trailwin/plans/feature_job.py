"""The transaction feature job and the ways its output is kept.

``run_feature_job`` is the whole batch job: validate the landed rows, and only
when every error-level rule passes, enrich them, compute the trailing
features and overwrite the output folder with one sorted CSV part. The other
jobs write the same features as a CSV export, a date-partitioned table, a
table computed from quarantined input, or a table refreshed incrementally as
rows land.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trailwin.functions.parsing import parse_iso_date, utc_date, utc_day_start
from trailwin.operators import features as fx
from trailwin.operators import quality as qx
from trailwin.operators.windows import REF_DATE, TrailingWindow
from trailwin.plans.common import (
    AS_OF,
    ENRICHED_CTE,
    JOB_DATES_SQL,
    JOB_FEATURES_CTE,
    JOB_WINDOW_DAYS,
    TYPED_CTE,
    WINDOW_FEATURES_SELECT,
    job_features,
    job_window,
    raw_records,
    transaction_types,
)
from trailwin.plans.quality import KNOWN_CODES_CTE, VIOLATION_COUNT_COLUMNS_SQL
from trailwin.plans.settings import FEATURE_COLUMNS, JobSettings
from trailwin.sources.csv_files import read_csv, with_line_numbers, write_csv
from trailwin.sources.tables import new_run_dir, path_exists, read_table
from trailwin.sources.landed import (
    CUSTOMER,
    LOADED_AT,
    enrich,
    restrict_dates,
    typed_records,
)

log = logging.getLogger(__name__)

FEATURE_TYPES = {REF_DATE: "date", fx.FEATURE_1: "bigint", fx.FEATURE_2: "bigint", fx.FEATURE_3: "double"}


def _window_input(raw: DataFrame, lookup: DataFrame, window: TrailingWindow) -> DataFrame:
    rows = typed_records(restrict_dates(raw, window.first_day, window.last_day))
    return enrich(rows, lookup)


@dataclass
class FeatureJobResult:
    """Outcome of one run: the gate's report, and the output when it passed."""

    report: list[Row]
    passed: bool
    failure: qx.ValidationError | None = None
    output_path: str | None = None
    preview: list[Row] = field(default_factory=list)


def run_feature_job(
    raw: DataFrame,
    lookup_raw: DataFrame,
    output_path: str,
    window: TrailingWindow | None = None,
    preview_rows: int = 20,
    overwrite: bool = False,
    settings: JobSettings | None = None,
) -> FeatureJobResult:
    """Validate, then (only on success) compute the features and write CSV.

    The validation report is one pass over the landed rows. A failed error
    rule stops the run before anything is written, so earlier output stays
    untouched; warnings are logged and the run continues. On success the
    output folder receives one CSV part, sorted by reference date and
    customer, and the first sorted rows are shown. An existing output folder
    is replaced only with ``overwrite=True``; without it a job whose rows pass
    fails before it computes features. ``settings`` name other columns, labels, codes, dates and
    output names; ``window`` takes the place of their dates and window.
    """
    spark, settings = raw.sparkSession, settings or JobSettings()
    if window:
        settings = replace(settings, dates=window.dates, window_days=window.days[0] if len(window.days) == 1 else window.days)
    accepted = (settings.credit, settings.debit)
    report = qx.validation_report(typed_records(settings.records(raw)), settings.types(lookup_raw), accepted=accepted).collect()
    try:
        qx.enforce(report)
    except qx.ValidationError as failure:
        log.error("feature job stopped: %s", failure)
        return FeatureJobResult(report, False, failure)
    if not overwrite and path_exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists; pass overwrite=True to replace it")
    write_features_csv(settings.features(raw, lookup_raw), output_path, "overwrite" if overwrite else "errorifexists", settings)
    shown = fx.preview_features(read_features_csv(spark, output_path, settings=settings), preview_rows)
    shown = shown.withColumnsRenamed(dict(settings.output))
    shown.show(preview_rows, truncate=False)
    return FeatureJobResult(report, True, None, output_path, shown.collect())


def write_features_csv(
    features: DataFrame, path: str, mode: str = "errorifexists", settings: JobSettings | None = None, single_part: bool = True
) -> None:
    """Write CSV to ``path``, sorted by ref_date then customer (NULL first), under the output names of ``settings``.

    One task writes a single part; without ``single_part`` many tasks write a part each.
    """
    named = (settings or JobSettings()).named(features)
    write_csv(named, path, order_by=[F.col(f"`{c}`").asc_nulls_first() for c in named.columns[:2]], single_part=single_part, mode=mode)


def read_features_csv(
    spark: SparkSession, path: str, line_numbers: bool = False, settings: JobSettings | None = None
) -> DataFrame:
    """Read a feature CSV back by its header under the library's names, optionally numbering its records."""
    output = settings.output if settings else {}
    df = read_csv(spark, path, {output.get(c, c): kind for c, kind in FEATURE_TYPES.items()}, multiline=True)
    if line_numbers:
        df = with_line_numbers(df)
    return df.withColumnsRenamed({theirs: ours for ours, theirs in output.items()})


def report_frame(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rows], qx.REPORT_SCHEMA)


def feature_job_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into a fresh output folder and return its gate report."""
    out = f"{new_run_dir(spark, 'feature_job')}/features"
    raw, lookup = raw_records(spark, folder), read_table(spark, folder, "txn_types")
    result = run_feature_job(raw, lookup, out, overwrite=True)
    return report_frame(spark, result.report)


def features_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flagship features as one sorted CSV and read it back numbered."""
    window = job_window()
    lookup = transaction_types(spark, folder)
    features = fx.trailing_features(_window_input(raw_records(spark, folder), lookup, window), window, job_features())
    path = f"{new_run_dir(spark, 'features_csv_export')}/features"
    write_features_csv(features, path, "overwrite")
    back = read_features_csv(spark, path, line_numbers=True)
    return back.select("line_no", *FEATURE_COLUMNS)


#: Cash and direct debits over 30 days of landing, with names of their own.
CASH_SETTINGS = JobSettings(
    window_days=30,
    columns={"transaction_date": LOADED_AT},
    wire="cash",
    card="direct debit",
    output={
        REF_DATE: "as_of",
        CUSTOMER: "account_id",
        fx.FEATURE_1: "cash_credits",
        fx.FEATURE_2: "cash_debits",
        fx.FEATURE_3: "direct_debit_value",
    },
)


def feature_job_custom_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Cash and direct debits by landing date: the job's features under other settings, written as CSV and read back."""
    features = CASH_SETTINGS.features(raw_records(spark, folder), read_table(spark, folder, "txn_types"))
    path = f"{new_run_dir(spark, 'feature_job_custom_settings')}/features"
    write_features_csv(features, path, "overwrite", CASH_SETTINGS, single_part=False)
    return CASH_SETTINGS.named(read_features_csv(spark, path, settings=CASH_SETTINGS))


def write_partitioned_features(features: DataFrame, path: str) -> None:
    """Write Parquet with one folder per ref_date, replacing only the dates written."""
    (
        features.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(REF_DATE)
        .parquet(path)
    )


def read_partitioned_features(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(F.col(REF_DATE).cast("date").alias(REF_DATE), *FEATURE_COLUMNS[1:])


def features_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill into a date-partitioned table, then refresh its last three dates.

    The refresh rewrites only the folders of the dates it carries; the other
    dates keep the files of the backfill. The table is read back.
    """
    lookup = transaction_types(spark, folder)
    raw = raw_records(spark, folder)
    window = TrailingWindow.from_table(read_table(spark, folder, AS_OF), REF_DATE, JOB_WINDOW_DAYS)
    path = f"{new_run_dir(spark, 'features_partitioned_write')}/features"
    backfill = fx.trailing_features(_window_input(raw, lookup, window), window, job_features())
    write_partitioned_features(backfill, path)
    recent = TrailingWindow.of(window.dates[-3:], JOB_WINDOW_DAYS)
    refresh = fx.trailing_features(_window_input(raw, lookup, recent), recent, job_features())
    write_partitioned_features(refresh, path)
    return read_partitioned_features(spark, path)


def quarantine_then_features(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that break a rule, then compute features from the rest.

    Bad rows are written with every rule they break; the features of the
    good rows are written as a table and read back.
    """
    window = job_window()
    raw = raw_records(spark, folder)
    lookup = transaction_types(spark, folder)
    run = new_run_dir(spark, "quarantine_then_features")
    flagged = qx.with_violation_reasons(typed_records(raw), lookup)
    flagged.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(f"{run}/quarantine")
    in_window = qx.with_violation_reasons(
        typed_records(restrict_dates(raw, window.first_day, window.last_day)), lookup
    )
    good = in_window.where(F.size("reasons") == 0).drop("reasons")
    features = fx.trailing_features(enrich(good, lookup), window, job_features())
    features.write.mode("errorifexists").parquet(f"{run}/features")
    return spark.read.parquet(f"{run}/features")


class FeatureRefresh:
    """A feature table kept current as rows land, resumable after a stop.

    Each run reads only rows landed after the high-water mark of the last
    committed run and works out which reference dates their days can reach.
    Only those dates are rewritten: their current rows and the new rows'
    feature contributions (exact partial sums) are added by key and written
    as new per-date folders; every other date keeps its folder. The run then
    commits a small record listing the folder of each date and the new
    high-water mark (epoch microseconds of the latest landing time read,
    independent of any time zone). A run stopped before its commit leaves
    only unreferenced folders behind; the next run starts again from the last
    commit, so no row is counted twice or missed.
    """

    DAY = "_ref_day"

    def __init__(self, spark: SparkSession, state_dir: str, window: TrailingWindow | None = None):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.window = window or job_window()
        self.features = job_features()

    @property
    def _commits(self) -> str:
        return f"{self.state_dir}/_commits"

    def last_commit(self) -> Row | None:
        try:
            log_df = self.spark.read.json(self._commits)
        except AnalysisException:
            return None
        if "seq" not in log_df.columns:
            return None
        rows = log_df.orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0] if rows else None

    @staticmethod
    def _parts(commit: Row | None) -> dict[str, str]:
        return {} if commit is None else {p["ref_date"]: p["path"] for p in commit["parts"]}

    def _read(self, paths: Sequence[str]) -> DataFrame | None:
        if not paths:
            return None
        df = self.spark.read.parquet(*paths)
        return df.select(F.col(self.DAY).alias(REF_DATE), CUSTOMER, *[f.name for f in self.features])

    def table(self) -> DataFrame | None:
        return self._read(list(self._parts(self.last_commit()).values()))

    def result(self) -> DataFrame:
        """The current feature table with the job's column types."""
        t = self.table()
        if t is None:
            raise RuntimeError("no committed run yet")
        return t.select(REF_DATE, CUSTOMER, *[f.result() for f in self.features])

    def _touched(self, days: Sequence) -> list:
        """Reference dates whose window holds any of ``days``."""
        width = max(self.window.days) - 1
        return [d for d in self.window.dates if any(d - timedelta(days=width) <= x <= d for x in days)]

    def run_once(
        self, raw: DataFrame, lookup: DataFrame, landed_before: Column | None = None, commit: bool = True
    ) -> bool:
        """Process rows landed after the mark (and before ``landed_before``).

        Returns False when there was nothing new. With ``commit=False`` the
        folders are written but not committed, as a run stopped mid-way.
        """
        last = self.last_commit()
        seq = 0 if last is None else int(last["seq"]) + 1
        mark = None if last is None else last["high_water_mark"]
        new = raw
        if mark is not None:
            # A literal bound on the stored column reaches the Parquet scan.
            new = new.where(F.col(LOADED_AT) > F.timestamp_micros(F.lit(int(mark))))
        if landed_before is not None:
            new = new.where(F.col(LOADED_AT) < landed_before)
        day = parse_iso_date(F.col("transaction_date"))
        in_window = day.between(F.lit(self.window.first_day), F.lit(self.window.last_day))
        # One pass: the new mark and the distinct window days (bounded by the calendar).
        summary = new.agg(
            F.max(F.unix_micros(F.col(LOADED_AT))).alias("high"),
            F.collect_set(F.when(in_window, day)).alias("days"),
        ).first()
        if summary["high"] is None:
            return False
        parts = self._parts(last)
        touched = self._touched(summary["days"])
        if touched:
            delta = fx.trailing_features(
                _window_input(new, lookup, self.window), self.window, self.features, partial=True
            )
            old = self._read([parts[d.isoformat()] for d in touched if d.isoformat() in parts])
            merged = delta if old is None else self._add(old, delta)
            version = f"{self.state_dir}/versions/v{seq:06d}-{uuid.uuid4().hex[:8]}"
            out = merged.withColumn(self.DAY, F.col(REF_DATE))
            out.write.mode("errorifexists").partitionBy(REF_DATE).parquet(version)
            written = {r[0].isoformat() for r in self.spark.read.parquet(version).select(self.DAY).distinct().collect()}
            for d in written:
                parts[d] = f"{version}/{REF_DATE}={d}"
        if commit:
            record = self.spark.createDataFrame(
                [(seq, summary["high"], [(d, p) for d, p in sorted(parts.items())])],
                "seq long, high_water_mark long, parts array<struct<ref_date: string, path: string>>",
            )
            # A folder of its own, so that a commit stopped half-way does not block the next run.
            record.coalesce(1).write.mode("errorifexists").json(f"{self._commits}/run={seq:06d}-{uuid.uuid4().hex}")
        return True

    def _add(self, current: DataFrame, delta: DataFrame) -> DataFrame:
        both = current.unionByName(delta)
        return both.groupBy(REF_DATE, CUSTOMER).agg(*[f.partial() for f in self.features])


def incremental_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the flagship table once per landing month, then once more.

    Each run picks up only rows landed since the previous commit; the final
    table equals the flagship features over all landed rows.
    """
    raw = raw_records(spark, folder)
    lookup = transaction_types(spark, folder)
    month = F.trunc(utc_date(LOADED_AT), "month")
    months = [r[0] for r in raw.select(month.alias("m")).distinct().orderBy("m").collect()]
    refresh = FeatureRefresh(spark, new_run_dir(spark, "incremental_feature_refresh"))
    for m in months[1:]:
        refresh.run_once(raw, lookup, landed_before=utc_day_start(F.lit(m)))
    refresh.run_once(raw, lookup)
    return refresh.result()


# Reference SQL (DuckDB) for the queries above.
REQUIRED_NAMES = ("customer_id", "transaction_id", "transaction_date", "credit_debit_code", "transaction_type_code", "transaction_value")
_NAMES_SQL = ", ".join(f"'{c}'" for c in REQUIRED_NAMES)

_REPORT_PARTS = [
    f"SELECT CAST(1 AS INTEGER) AS position, 'required_column' AS rule, '{c}' AS column_name, 'error' AS severity, "
    f"CAST((SELECT count(*) = 0 FROM information_schema.columns WHERE table_name = 'txn_raw' AND column_name = '{c}') "
    f"AS BIGINT) AS violations"
    for c in REQUIRED_NAMES
]
_REPORT_PARTS.append(
    "SELECT CAST(2 AS INTEGER), 'new_column', column_name, 'warning', CAST(1 AS BIGINT) FROM information_schema.columns "
    f"WHERE table_name = 'txn_raw' AND column_name NOT IN ({_NAMES_SQL})"
)
_REPORT_PARTS += [
    f"SELECT CAST({p} AS INTEGER), '{rule}', '{col}', 'error', {short} FROM c"
    for p, rule, col, short in [
        (3, "not_null", "customer_id", "null_customer"),
        (3, "not_null", "transaction_id", "null_id"),
        (3, "not_null", "transaction_date", "null_date"),
        (4, "accepted_values", "credit_debit_code", "bad_direction"),
        (5, "non_negative", "transaction_value", "negative_value"),
        (6, "foreign_key", "transaction_type_code", "orphan_rows"),
    ]
]
FEATURE_JOB_REPORT_SQL = (
    f"WITH {TYPED_CTE}, {KNOWN_CODES_CTE},\n"
    f"c AS (SELECT {VIOLATION_COUNT_COLUMNS_SQL}\n"
    "      FROM typed t LEFT JOIN known k ON t.transaction_type_code = k.transaction_type_code)\n"
    + "\nUNION ALL\n".join(_REPORT_PARTS)
)

VALIDATION_REPORT_SQL = FEATURE_JOB_REPORT_SQL

FEATURE_JOB_CUSTOM_SETTINGS_SQL = f"""WITH {ENRICHED_CTE}, ref AS ({JOB_DATES_SQL})
SELECT r.ref_date AS as_of, e.customer_id AS account_id,
       CAST(SUM(CASE WHEN e.transaction_type = 'cash' AND e.credit_debit_code = 'C' THEN 1 ELSE 0 END) AS BIGINT) AS cash_credits,
       CAST(SUM(CASE WHEN e.transaction_type = 'cash' AND e.credit_debit_code = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS cash_debits,
       CAST(SUM(CASE WHEN e.transaction_type = 'direct debit' THEN CAST(e.transaction_value AS DECIMAL(38,12)) ELSE 0 END) AS DOUBLE)
         AS direct_debit_value
FROM enriched e JOIN ref r ON CAST(timezone('UTC', e.loaded_at) AS DATE) BETWEEN r.ref_date - 29 AND r.ref_date
GROUP BY r.ref_date, e.customer_id"""

FEATURES_CSV_EXPORT_SQL = f"""WITH {JOB_FEATURES_CTE}
SELECT CAST(row_number() OVER (ORDER BY ref_date, customer_id NULLS FIRST) AS BIGINT) AS line_no, * FROM tf"""

FEATURES_PARTITIONED_WRITE_SQL = f"""WITH {ENRICHED_CTE},
ref AS (SELECT DISTINCT ref_date FROM as_of_dates WHERE ref_date IS NOT NULL)
{WINDOW_FEATURES_SELECT}"""

INCREMENTAL_FEATURE_REFRESH_SQL = f"WITH {JOB_FEATURES_CTE} SELECT * FROM tf"

QUARANTINE_THEN_FEATURES_SQL = f"""WITH {TYPED_CTE}, {KNOWN_CODES_CTE},
good AS (SELECT t.* FROM typed t LEFT JOIN known k ON t.transaction_type_code = k.transaction_type_code
         WHERE t.customer_id IS NOT NULL AND t.transaction_id IS NOT NULL AND t.transaction_date IS NOT NULL
           AND (t.credit_debit_code IS NULL OR t.credit_debit_code IN ('C', 'D'))
           AND (t.transaction_value IS NULL OR t.transaction_value >= 0)
           AND (t.transaction_type_code IS NULL OR k.transaction_type_code IS NOT NULL)),
enriched AS (SELECT g.*, lower(y.transaction_type) AS transaction_type
             FROM good g JOIN txn_types y ON g.transaction_type_code = y.transaction_type_code),
ref AS ({JOB_DATES_SQL})
{WINDOW_FEATURES_SELECT}"""
