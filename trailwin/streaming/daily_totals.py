"""Daily totals from the landing stream, with a lateness limit.

Event time is the parsed transaction date. A row is accepted when it landed
before its date plus ``(allowed_days + 1)`` days at 00:00 UTC, that is within
``allowed_days`` after its day ended; later rows are dropped and counted.
Acceptance depends only on the row itself, so the result does not depend on
how input is split into micro-batches.

Per date the stream keeps accepted rows, the exact amount total, late rows and
distinct customers. Distinct customers come from a streaming deduplication of
(date, customer) pairs unioned into the same aggregation, all state living in
the checkpoint. The state per date is a few numbers; the pair state grows with
distinct (date, customer) pairs and belongs in a disk-backed state store on
large inputs. Each micro-batch writes the full, small table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailwin.functions.aggregates import exact_sum
from trailwin.functions.parsing import utc_day_start
from trailwin.sources.landed import AMOUNT, CUSTOMER, DATE, LOADED_AT, typed_records
from trailwin.streaming.sinks import latest_batch, write_batch_once


def daily_totals(stream: DataFrame, allowed_days: int = 3) -> DataFrame:
    """Streaming aggregation (complete mode) of per-date totals."""
    rows = typed_records(stream).where(F.col(DATE).isNotNull())
    deadline = utc_day_start(F.date_add(F.col(DATE), allowed_days + 1))
    on_time = F.col(LOADED_AT) < deadline
    accepted = rows.where(on_time)
    no_amount = F.lit(None).cast("double")
    counted = accepted.select(
        DATE,
        F.lit(1).alias("_rows"),
        F.col(AMOUNT).alias("_amount"),
        F.lit(0).alias("_customers"),
        F.lit(0).alias("_late"),
    )
    pairs = (
        accepted.where(F.col(CUSTOMER).isNotNull())
        .dropDuplicates([DATE, CUSTOMER])
        .select(DATE, F.lit(0).alias("_rows"), no_amount.alias("_amount"), F.lit(1).alias("_customers"), F.lit(0).alias("_late"))
    )
    late = rows.where(~on_time).select(
        DATE, F.lit(0).alias("_rows"), no_amount.alias("_amount"), F.lit(0).alias("_customers"), F.lit(1).alias("_late")
    )
    return (
        counted.unionByName(pairs)
        .unionByName(late)
        .groupBy(DATE)
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            exact_sum("_amount").alias("amount_sum"),
            F.sum("_customers").cast("long").alias("customers"),
            F.sum("_late").cast("long").alias("late_rows"),
        )
    )


def start_daily_totals(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, allowed_days: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Start the aggregation; each micro-batch writes its snapshot once."""

    def write(snapshot: DataFrame, batch_id: int) -> None:
        write_batch_once(snapshot.repartition(1), output_dir, batch_id)

    writer = (
        daily_totals(stream, allowed_days)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest snapshot: one row per date with at least one accepted row."""
    snap = latest_batch(spark, output_dir)
    return snap.where(F.col("rows") > 0).select(DATE, "rows", "amount_sum", "customers")


def late_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows dropped as too late, per date, from the latest snapshot."""
    return latest_batch(spark, output_dir).where(F.col("late_rows") > 0).select(DATE, "late_rows")
