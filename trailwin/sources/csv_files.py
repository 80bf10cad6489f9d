"""Delimited text in and out, bound by header names.

CSV is read with every field as text and cast by column name afterwards, so a
file with reordered, missing or extra columns is never bound by position and
an id such as ``007`` keeps its leading zeros. Text survives writing and reading
exactly: no white space is trimmed, NULL is an empty field, empty text is a quoted
one, quotes are doubled, and line breaks stand inside quotes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailwin.operators.joins import broadcast_if_small
from trailwin.sources.tables import ensure_checkpoint_dir

# Timestamps keep microseconds and their offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Stands for an empty field while reading, so that quoted empty text is not taken for NULL.
_NO_VALUE = "\0no value\0"

#: Records in a file at most, unless a single part is asked for: a file with line breaks in its values is read by one task.
RECORDS_PER_FILE = 250_000

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = False,
    infer: bool = False,
) -> DataFrame:
    """Read CSV with a header, every field as text, then cast named columns.

    ``types`` maps column names to Spark SQL types; columns that are absent are
    skipped, so missing columns can be reported by the checks instead of
    failing the read. Casts are ``try_cast``: bad text becomes NULL. Files
    stay splittable unless ``multiline`` is set, which values with line breaks need.
    ``infer=True`` lets Spark infer column types instead (an extra pass over
    the files, and ids such as ``007`` lose their leading zeros).
    """
    reader = spark.read.options(header=True, inferSchema=infer, escape='"', nullValue=_NO_VALUE)
    df = reader.option("multiLine", str(multiline).lower()).csv(path)
    for name, typ in (types or {}).items():
        if name in df.columns:
            df = df.withColumn(name, F.col(name).try_cast(typ))
    return df


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_part: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write CSV with a header; optionally sorted and as a single part file.

    Sorting is a range-partitioned sort, and every task writes its part, in files of
    at most ``RECORDS_PER_FILE`` records whose names keep the order. With
    ``single_part`` one task sorts and writes all rows, which suits results
    small enough for one file.
    An existing folder is an error unless the caller passes
    ``mode="overwrite"``.
    """
    out = df.repartition(1) if single_part else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_part else out.orderBy(*order_by)
    per_file = 0 if single_part else RECORDS_PER_FILE
    out.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=per_file).csv(path)


def with_line_numbers(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Number the records of a file scan by their position in each file, from 1.

    Must be applied directly to a file read. Each row is tagged with its file,
    the start of the file block it came from and a partition-local row id;
    one small aggregation per block gives the records of earlier blocks, so
    the numbering needs no sort of the data and no single task.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )
    blocks = tagged.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per file block: computed once, so the size check costs no extra scan.
    ensure_checkpoint_dir(df.sparkSession)
    blocks = blocks.select("_file", "_block", "_first", "_before").checkpoint(eager=True)
    small = broadcast_if_small(blocks, 1_000_000)
    joined = tagged.join(small, ["_file", "_block"], "inner")
    number = (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).cast("long")
    return joined.select(number.alias(column), *df.columns)
