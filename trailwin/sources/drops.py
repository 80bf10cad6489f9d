"""Delivered CSV files, held as one row per line, read by their own header.

A delivered file is its lines in ``line_no`` order; line 1 is its header.
Files may order their columns differently, add columns or lack some, so every
record is bound to columns by the header's names, never by position. The
header of each file is joined to its record lines (broadcast when the number
of files is small enough, a shuffle join otherwise), and everything else is
per-line expressions, so a file of any size is parsed in parallel.

Reading rules:

* a file whose header lacks a required column is rejected whole;
* empty lines after the header are skipped;
* a record whose field count differs from the header's is malformed and set
  aside with its file name, line number and text;
* fields split on commas outside double quotes, quotes removed, empty fields
  NULL; the date and amount parse strictly, other fields stay text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwin.functions.parsing import csv_field_count, csv_fields, parse_iso_date, parse_plain_number
from trailwin.operators.joins import broadcast_derived
from trailwin.sources.landed import AMOUNT, DATE, REQUIRED_COLUMNS

FILE = "file_name"
DROP_ID = "drop_id"
LINE_NO = "line_no"
LINE = "line"
HEADER = "header"
OPTIONAL_COLUMNS = ("channel",)

# Largest number of file headers shipped to every task.
HEADER_BROADCAST_ROWS = 500_000


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header names split on commas."""
    return lines.where(F.col(LINE_NO) == 1).select(FILE, DROP_ID, F.split(F.col(LINE), ",", -1).alias(HEADER))


def header_check(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: required names the header lacks, names beyond them, and ``ok``.

    Both lists are sorted; names compare exactly; order in the header does not
    matter. A file without a line 1 lacks every required name.
    """
    req = F.array(*[F.lit(c) for c in required])
    files = lines.select(FILE).distinct()
    h = headers(lines).select(FILE, HEADER)
    joined = files.join(h, FILE, "left")
    header = F.coalesce(F.col(HEADER), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(req, header))
    extra = F.array_sort(F.array_except(header, req))
    return joined.select(
        FILE,
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("ok"),
    )


def line_quality(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: lines, blank lines, records, malformed records and header completeness.

    Every line meets its file's header through one broadcast (or, for very
    many files, shuffle) join, and all counts come from one aggregation.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.array_contains(F.col(HEADER), F.lit(c))
    h = headers(lines).select(FILE, F.size(HEADER).alias("_width"), ok.alias("_ok"))
    joined = lines.join(broadcast_derived(h, HEADER_BROADCAST_ROWS), FILE, "left")
    body = F.col(LINE_NO) > 1
    blank = body & (F.col(LINE) == F.lit(""))
    record = body & (F.col(LINE) != F.lit(""))
    malformed = record & (csv_field_count(F.col(LINE)) != F.col("_width"))
    return joined.groupBy(FILE, DROP_ID).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(blank).cast("long").alias("blank"),
        F.count_if(record).cast("long").alias("records"),
        F.count_if(malformed).cast("long").alias("malformed"),
        F.coalesce(F.max("_ok"), F.lit(False)).alias("header_ok"),
    )


STATUS = "status"
RECORD = "record"
MALFORMED = "malformed"


@dataclass(frozen=True)
class DropRead:
    """Result of reading delivered files.

    ``parsed``: every non-blank record line of an accepted file with its
    ``status`` (``record`` or ``malformed``), the typed fields of records and
    the text of malformed lines; written partitioned by status, one pass
    stores both. ``records``: typed rows of accepted files. ``rejected``:
    files lacking required columns, with the missing names. ``quarantine``:
    malformed record lines of accepted files, with file name, line number and
    text. ``accepted``: the accepted files.
    """

    parsed: DataFrame
    rejected: DataFrame
    accepted: DataFrame
    columns: tuple[str, ...]

    @property
    def records(self) -> DataFrame:
        return records_of(self.parsed, self.columns)

    @property
    def quarantine(self) -> DataFrame:
        return quarantine_of(self.parsed)


def records_of(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed record rows from parsed lines."""
    return parsed.where(F.col(STATUS) == RECORD).select(FILE, LINE_NO, *columns)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Malformed lines from parsed lines: file name, line number and text."""
    return parsed.where(F.col(STATUS) == MALFORMED).select(FILE, LINE_NO, LINE)


def read_drops(
    lines: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> DropRead:
    """Read delivered files by their own headers (see the module rules)."""
    req = F.array(*[F.lit(c) for c in required])
    checked = headers(lines).withColumn("_missing", F.array_sort(F.array_except(req, F.col(HEADER))))
    is_ok = F.size("_missing") == 0
    accepted = checked.where(is_ok).select(FILE, DROP_ID, HEADER)
    rejected = checked.where(~is_ok).select(FILE, DROP_ID, F.col("_missing").alias("missing_columns"))

    h = broadcast_derived(accepted.select(FILE, HEADER), HEADER_BROADCAST_ROWS)
    body = lines.where((F.col(LINE_NO) > 1) & (F.col(LINE) != F.lit(""))).join(h, FILE, "inner")
    split = body.select(FILE, LINE_NO, LINE, HEADER, csv_fields(F.col(LINE)).alias("_fields"))
    well_formed = F.size("_fields") == F.size(HEADER)

    def field(name: str):
        pos = F.array_position(F.col(HEADER), F.lit(name))
        return F.when(well_formed & (pos > 0), F.element_at(F.col("_fields"), pos.cast("int")))

    cols = []
    for name in (*required, *optional):
        value = field(name)
        if name == DATE:
            value = parse_iso_date(value)
        elif name == AMOUNT:
            value = parse_plain_number(value)
        cols.append(value.alias(name))
    parsed = split.select(
        FILE,
        LINE_NO,
        F.when(well_formed, F.lit(RECORD)).otherwise(F.lit(MALFORMED)).alias(STATUS),
        F.when(~well_formed, F.col(LINE)).alias(LINE),
        *cols,
    )
    return DropRead(parsed, rejected, accepted.select(FILE, DROP_ID), (*required, *optional))


def write_drop_read(result: DropRead, out_dir: str) -> dict[str, str]:
    """Write parsed lines (partitioned by status) and rejected files, once each.

    Returns the folders of ``records``, ``quarantine`` and ``rejected``.
    """
    lines_dir = f"{out_dir}/lines"
    result.parsed.write.mode("errorifexists").partitionBy(STATUS).parquet(lines_dir)
    result.rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return {
        "records": f"{lines_dir}/{STATUS}={RECORD}",
        "quarantine": f"{lines_dir}/{STATUS}={MALFORMED}",
        "rejected": f"{out_dir}/rejected",
    }


def records_schema(columns: Sequence[str]) -> T.StructType:
    """Schema of typed record rows: dates and amounts typed, other fields text."""
    types = {DATE: T.DateType(), AMOUNT: T.DoubleType()}
    fields = [T.StructField(FILE, T.StringType()), T.StructField(LINE_NO, T.LongType())]
    fields += [T.StructField(c, types.get(c, T.StringType())) for c in columns]
    return T.StructType(fields)


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(FILE, T.StringType()), T.StructField(LINE_NO, T.LongType()), T.StructField(LINE, T.StringType())]
)


def read_written(spark: SparkSession, paths: dict[str, str], part: str, columns: Sequence[str]) -> DataFrame:
    """Read written records or quarantined lines back; a status with no lines reads as empty."""
    schema = records_schema(columns) if part == "records" else QUARANTINE_SCHEMA
    try:
        df = spark.read.parquet(paths[part])
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def content_twins(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat a file with a smaller name, with that file.

    Two files match when they have the same number of lines and equal text at
    every line number. Files are first grouped by an order-independent
    fingerprint (line count and two sums of 64-bit line hashes); each file is
    then checked line by line against the smallest file of its group only,
    so no group is ever expanded into all its pairs.
    """
    h1 = F.xxhash64(F.col(LINE_NO), F.col(LINE)).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col(LINE), F.col(LINE_NO), F.lit("twin")).cast("decimal(38,0)")
    prints = lines.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    first = prints.groupBy("lines", "_h1", "_h2").agg(F.min(FILE).alias("same_as"))
    candidates = prints.join(first, ["lines", "_h1", "_h2"], "inner").where(F.col(FILE) != F.col("same_as"))
    cand_lines = lines.select(FILE, LINE_NO, LINE).join(candidates.select(FILE, "same_as", "lines"), FILE, "inner")
    rep_lines = lines.select(F.col(FILE).alias("same_as"), LINE_NO, F.col(LINE).alias("_rep_line"))
    matched = cand_lines.join(rep_lines, ["same_as", LINE_NO], "inner").where(F.col(LINE) == F.col("_rep_line"))
    verified = matched.groupBy(FILE, "same_as", "lines").agg(F.count(F.lit(1)).alias("_equal"))
    out = verified.where(F.col("_equal") == F.col("lines"))
    return out.select(FILE, "same_as", F.col("lines").cast("long"))


def without_redeliveries(lines: DataFrame, twins: DataFrame | None = None) -> DataFrame:
    """Lines of every file except those repeating an earlier-named file's content.

    Use before :func:`read_drops` so a file delivered again under another name
    is loaded once. The repeats are found by :func:`content_twins`; their
    names (one per repeated file) are removed with a left anti join. ``twins`` is
    the result of :func:`content_twins` if it is known already.
    """
    twins = content_twins(lines) if twins is None else twins
    return lines.join(broadcast_derived(twins.select(FILE), HEADER_BROADCAST_ROWS), FILE, "left_anti")
