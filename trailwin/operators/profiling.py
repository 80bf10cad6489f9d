"""Table profiles: the exploratory look at a landed table, as Spark jobs.

Each profile is one aggregation over the table (or a top-n for the head), so
profiling a large table costs one scan, not one per measure; exact quartiles
add one distributed rank search (:mod:`trailwin.operators.ranks`). A value counts as
missing when it is NULL or, for text, empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwin.operators.ranks import exact_quantiles_by

QUARTILES = (0.25, 0.5, 0.75)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    typ = df.schema[name].dataType
    if isinstance(typ, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(typ, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present(column: str) -> Column:
    """A numeric value that is neither NULL nor NaN."""
    v = F.col(column).cast("double")
    return v.isNotNull() & ~F.isnan(v)


def head(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending, NULLs last), numbered from 1.

    Planned as a per-partition top-``n`` and a merge of those rows.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    top = df.orderBy(*keys).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return numbered.select("row_no", *df.columns)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name and non-missing values."""
    names = df.columns
    counts = df.agg(*[F.count_if(~_missing(df, c)).alias(f"c{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias("non_missing"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: missing values (NULL or empty text), zero included."""
    names = df.columns
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("missing"))
        for i, c in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of one column.

    NULL and NaN are missing. Quartiles interpolate linearly at position
    ``q * (n - 1)`` of the sorted values, so 1, 2, 3, 10 give 1.75, 2.5 and
    4.75.
    """
    v = F.col(column).cast("double")
    q = quartiles(df, column)
    one = df.where(_present(column)).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    return one.select(
        "count",
        "mean",
        "std",
        "min",
        q.getField("p25").alias("p25"),
        q.getField("p50").alias("p50"),
        q.getField("p75").alias("p75"),
        "max",
    )


def quartiles(df: DataFrame, column: str) -> Column:
    """A scalar subquery holding the exact quartiles (``p25``, ``p50``, ``p75``)."""
    q = exact_quantiles_by(df, [], column, QUARTILES, ["p25", "p50", "p75"])
    return q.select(F.struct("p25", "p50", "p75")).scalar()


def shape(df: DataFrame) -> DataFrame:
    """Rows (repeats counted) and columns."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).cast("int").alias("columns"))


def table_profile(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """The whole profile in long form from one scan.

    Rows are ``(section, column_name, measure, text_value, num_value)``:
    ``info`` gives each column's ``type`` and ``non_missing``, ``missing``
    its missing count, ``describe`` the summary of each ``numeric`` column
    (count, mean, std, min, 25%, 50%, 75%, max) and ``shape`` the row and
    column counts under column name ``*``.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(names)]
    for j, c in enumerate(numeric):
        v = F.when(_present(c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{j}_count"),
            F.avg(v).alias(f"n{j}_mean"),
            F.stddev_samp(v).alias(f"n{j}_std"),
            F.min(v).alias(f"n{j}_min"),
            F.max(v).alias(f"n{j}_max"),
        ]
    one = df.agg(*aggs)

    def entry(section: str, column: str, measure: str, text: Column | None, num: Column | None) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            F.lit(column).alias("column_name"),
            F.lit(measure).alias("measure"),
            (text if text is not None else F.lit(None)).cast("string").alias("text_value"),
            (num if num is not None else F.lit(None)).cast("double").alias("num_value"),
        )

    rows = F.col("_rows")
    entries = []
    for i, c in enumerate(names):
        entries.append(entry("info", c, "type", F.lit(df.schema[c].dataType.simpleString()), None))
        entries.append(entry("info", c, "non_missing", None, rows - F.col(f"m{i}")))
        entries.append(entry("missing", c, "missing", None, F.col(f"m{i}")))
    for j, c in enumerate(numeric):
        q = quartiles(df, c)
        for measure, value in [
            ("count", F.col(f"n{j}_count")),
            ("mean", F.col(f"n{j}_mean")),
            ("std", F.col(f"n{j}_std")),
            ("min", F.col(f"n{j}_min")),
            ("25%", q.getField("p25")),
            ("50%", q.getField("p50")),
            ("75%", q.getField("p75")),
            ("max", F.col(f"n{j}_max")),
        ]:
            entries.append(entry("describe", c, measure, None, value))
    entries.append(entry("shape", "*", "rows", None, rows))
    entries.append(entry("shape", "*", "columns", None, F.lit(len(names))))
    return one.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
