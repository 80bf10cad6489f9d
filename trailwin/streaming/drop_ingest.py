"""Continuous ingestion of delivered files, each read exactly once.

The stream source is a landing folder of files holding delivered-file lines
(``file_name, drop_id, line_no, line``), each landed file carrying complete
delivered files. Every micro-batch is read with the batch reader
(:func:`trailwin.sources.drops.read_drops`), so the stream gives the same rows
as a batch read. Parsed lines (records and malformed lines, partitioned by
status) and rejected files go to one folder per micro-batch, written once; the checkpoint records which landed
files each batch took, so a restart neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailwin.sources import drops as dx
from trailwin.streaming.sinks import BATCH, read_batches, write_batch_once

LINES_SCHEMA = "file_name string, drop_id bigint, line_no bigint, line string"


def start_drop_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start reading landed line files, ``files_per_batch`` at a time."""
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def ingest(lines: DataFrame, batch_id: int) -> None:
        result = dx.read_drops(lines)
        write_batch_once(result.parsed, f"{output_dir}/lines", batch_id, partition_by=dx.STATUS)
        write_batch_once(result.rejected, f"{output_dir}/rejected", batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str, part: str = "records") -> DataFrame:
    """Rows written so far by all micro-batches (``records``, ``rejected`` or ``quarantine``).

    Each batch parses its lines once and stores records and malformed lines
    in one table partitioned by status.
    """
    if part == "rejected":
        return read_batches(spark, f"{output_dir}/rejected").drop(BATCH)
    parsed = read_batches(spark, f"{output_dir}/lines").drop(BATCH)
    if part == "records":
        return dx.records_of(parsed, (*dx.REQUIRED_COLUMNS, *dx.OPTIONAL_COLUMNS))
    return dx.quarantine_of(parsed)
