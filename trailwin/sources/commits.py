"""A log of small records that says which written folders make up a table.

A job writes its output to a fresh folder first and then adds one record. Readers
follow the log, so they see all of an output or none of it, and a job that stops
half-way leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from trailwin.sources.tables import path_exists


class CommitLog:
    """Records of one schema under ``path``. One job at a time may add to it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def read(self) -> DataFrame:
        """All records; none when nothing was committed."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, records: Sequence[tuple | Row]) -> None:
        """Add records together: they are one file, which appears whole or not at all."""
        self.spark.createDataFrame(records, self.schema).coalesce(1).write.mode("append").parquet(self.path)
