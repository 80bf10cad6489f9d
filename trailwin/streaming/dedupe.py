"""Pass on only the first-landed row of each transaction id.

Two streaming stages keep the per-id state down to the id itself:

1. ``start_batch_firsts`` reduces every micro-batch of landed rows to the row
   with the least landing time per id (``min_by``, a batch aggregation inside
   ``foreachBatch``) and writes it once, in parallel.
2. ``start_first_landed`` reads those files batch by batch and drops every id
   it has seen before with Spark's built-in streaming deduplication, whose
   state holds only the ids. A batch has one row per id, so the order of its
   files does not matter and the row that passes is the first landed one.
   Files of a stopped attempt hold the same rows as the attempt after it.

Both stages keep their progress in checkpoints; stage 1 writes each batch
once and stage 2 commits through the exactly-once file sink, so a
restart neither passes an id twice nor skips one. ``run_first_landed`` runs
stage 2 after every stage-1 batch, so files are taken in batch order
without relying on file timestamps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailwin.operators.joins import split_repeated
from trailwin.sources.landed import LOADED_AT, TRANSACTION_ID
from trailwin.streaming.sinks import ATTEMPT, BATCH, complete_batches, write_batch_once


def batch_firsts(rows: DataFrame, key: str = TRANSACTION_ID, loaded: str = LOADED_AT) -> DataFrame:
    """Per non-NULL id, the row with the least landing time in ``rows``.

    Rows of ids that occur once pass as they are, without an exchange.
    """
    others = [c for c in rows.columns if c != key]
    once, often = split_repeated(rows.where(F.col(key).isNotNull()), key)
    picked = (
        often.groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in others]), F.col(loaded)).alias("_row"))
    )
    return once.unionByName(picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in rows.columns]))


def start_batch_firsts(
    stream: DataFrame,
    firsts_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Stage 1: write each micro-batch's first row per id, once.

    ``after_batch`` runs after each batch is written.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        write_batch_once(batch_firsts(rows), firsts_dir, batch_id, compression="zstd")
        if after_batch is not None:
            after_batch(batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_first_landed(
    spark: SparkSession,
    firsts_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    schema,
    key: str = TRANSACTION_ID,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage 2: pass ids not seen before, in batch order, into Parquet files."""
    firsts = (
        spark.readStream.schema(schema)
        .parquet(f"{firsts_dir.rstrip('/')}/{BATCH}=*/{ATTEMPT}=*")
    )
    writer = (
        firsts.dropDuplicates([key])
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_first_landed(stream: DataFrame, work_dir: str, available_now: bool = True) -> StreamingQuery:
    """Run both stages under ``work_dir`` (``firsts``, ``out`` and checkpoints).

    Stage 2 runs to completion after every stage-1 micro-batch, so it only
    ever finds that batch's files and takes them strictly in batch order,
    whatever timestamps the store gives them. It also runs once before
    stage 1 starts, to pass on a batch written just before a stop.
    """
    spark = stream.sparkSession
    root = work_dir.rstrip("/")

    def pass_new_ids(_batch_id: int | None = None) -> None:
        start_first_landed(
            spark, f"{root}/firsts", f"{root}/out", f"{root}/checkpoints/out", stream.schema
        ).awaitTermination()

    if complete_batches(spark, f"{root}/firsts"):
        pass_new_ids()
    query = start_batch_firsts(
        stream, f"{root}/firsts", f"{root}/checkpoints/firsts", available_now, after_batch=pass_new_ids
    )
    if available_now:
        query.awaitTermination()
    return query


def read_first_landed(spark: SparkSession, work_dir: str) -> DataFrame:
    """All rows passed on so far: one per transaction id."""
    return spark.read.parquet(f"{work_dir.rstrip('/')}/out")
