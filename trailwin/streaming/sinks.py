"""Write-once micro-batch outputs for ``foreachBatch`` jobs.

A micro-batch that is replayed after a restart has the same id and input, so
its output is the same. Each attempt writes to its own folder; when one
already holds a complete output (Spark's ``_SUCCESS`` marker), the replay
skips the write. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch"
ATTEMPT = "attempt"


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each micro-batch that was written to its end, by batch number."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [mark.getPath().getParent() for mark in found]
    return {int(f.getParent().getName().split("=")[1]): f.toString() for f in folders}


def write_batch_once(
    df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None, compression: str | None = None
) -> str:
    """Write one micro-batch's rows to their own folder unless already written.

    Every attempt has a folder of its own, so what a stopped attempt left
    behind neither blocks the next one nor is read.
    """
    done = complete_batches(df.sparkSession, root)
    if batch_id in done:
        return done[batch_id]
    path = f"{root.rstrip('/')}/{BATCH}={batch_id:09d}/{ATTEMPT}={uuid.uuid4()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All complete micro-batch outputs under ``root``, with the ``batch`` number."""
    return spark.read.option("basePath", root).parquet(*complete_batches(spark, root).values()).drop(ATTEMPT)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The output of the highest complete micro-batch under ``root`` (a full snapshot)."""
    done = complete_batches(spark, root)
    return spark.read.parquet(done[max(done)])
