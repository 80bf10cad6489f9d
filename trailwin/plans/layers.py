"""Bronze, silver and gold tables from landed records and delivered files.

Bronze holds every row of both sources with the rules it breaks. Silver holds the
last good row of each transaction. Gold holds the trailing features of silver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwin.operators import features as fx
from trailwin.operators import quality as qx
from trailwin.operators.joins import split_repeated
from trailwin.operators.windows import REF_DATE, TrailingWindow
from trailwin.plans.common import AS_OF, DROPS, JOB_WINDOW_DAYS, job_features, raw_records, transaction_types
from trailwin.sources import drops as dx
from trailwin.sources.commits import CommitLog
from trailwin.sources.landed import (
    AMOUNT,
    CUSTOMER,
    DATE,
    DIRECTION,
    LOADED_AT,
    REQUIRED_COLUMNS,
    TRANSACTION_ID,
    TYPE_CODE,
    enrich,
    typed_records,
)
from trailwin.sources.tables import new_run_dir, read_table

#: Packs the stored tables closer than the default does.
PACKED = "zstd"
REASONS = "reasons"
QUARANTINED = "quarantined"
DATE_TEXT, AMOUNT_TEXT = "landed_date", "landed_value"

# What decides which row of a transaction landed last. A row of a file has no landing
# time and a landed record no file, and NULL is lowest, so files come before records.
LANDING_ORDER = (LOADED_AT, dx.FILE, dx.LINE_NO, CUSTOMER, DATE_TEXT, DIRECTION, TYPE_CODE, AMOUNT_TEXT)


def collect_rows(records: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Typed rows of both sources, with their origin and the date and amount as landed."""
    landed = typed_records(records.withColumns({DATE_TEXT: F.col(DATE), AMOUNT_TEXT: F.col(AMOUNT)}))
    return landed.unionByName(file_rows, allowMissingColumns=True)


def last_good_rows(bronze: DataFrame) -> DataFrame:
    """Of the rows that break no rule, the one landed last per transaction.

    Rows that tie in :data:`LANDING_ORDER` differ in no column the features use; of
    those the greatest is taken, so that the result never depends on row order. Copies
    of a row are reduced to one in each task before the shuffle, and rows of transactions
    that landed once are not shuffled.
    """
    rest = [c for c in bronze.columns if c not in (*LANDING_ORDER, TRANSACTION_ID, REASONS, QUARANTINED)]
    row = F.struct(*LANDING_ORDER, *rest)
    once, often = split_repeated(bronze.where(~F.col(QUARANTINED)), TRANSACTION_ID)
    last = often.groupBy(TRANSACTION_ID).agg(F.max(row).alias("_row")).select(TRANSACTION_ID, "_row.*")
    return once.select(*last.columns).unionByName(last)


@dataclass(frozen=True)
class Layers:
    """The tables of one build."""

    spark: SparkSession
    path: str

    @property
    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/bronze")

    @property
    def quarantine(self) -> DataFrame:
        """Bronze rows that break a rule, with every rule each breaks."""
        return self.bronze.where(F.col(QUARANTINED))

    @property
    def silver(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/silver")

    @property
    def gold(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/gold")


class LayeredTables:
    """The three tables under ``root``, replaced together by each build.

    A build writes new folders and then commits their name. Until then readers see the
    tables of the build before, also when a build stops half-way. Folders of earlier
    builds stay for readers that still use them; removing them is left to the owner.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/builds", "number long, path string")

    def current(self) -> Layers | None:
        """The tables of the last finished build."""
        last = self.log.read().orderBy(F.col("number").desc()).first()
        return Layers(self.spark, last["path"]) if last else None

    def build(self, records: DataFrame, lines: DataFrame, lookup: DataFrame, window: TrailingWindow) -> Layers:
        """Collect, clean and compute anew from landed records and the lines of delivered files.

        Files that repeat an earlier file's content, files without required columns and
        malformed lines add no rows. ``lookup`` has lowercased labels.
        """
        last = self.log.read().agg(F.max("number")).first()[0]
        number = 0 if last is None else last + 1
        new = Layers(self.spark, f"{self.root}/build-{number:06d}-{uuid.uuid4().hex[:8]}")
        rows = collect_rows(records, dx.read_drops(dx.without_redeliveries(lines)).records)
        checked = qx.with_violation_reasons(rows, lookup, REASONS).withColumn(QUARANTINED, F.size(REASONS) > 0)
        checked.write.parquet(f"{new.path}/bronze", compression=PACKED)
        last_good_rows(new.bronze).write.parquet(f"{new.path}/silver", compression=PACKED)
        rows = enrich(new.silver.select(*REQUIRED_COLUMNS), lookup)
        fx.trailing_features(rows, window, job_features()).write.parquet(f"{new.path}/gold", compression=PACKED)
        self.log.add([(number, new.path)])
        return new


def medallion_feature_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bronze, silver and gold tables and return gold: the features of all reference dates."""
    tables = LayeredTables(spark, new_run_dir(spark, "medallion_feature_build"))
    window = TrailingWindow.from_table(read_table(spark, folder, AS_OF), REF_DATE, JOB_WINDOW_DAYS)
    lines = read_table(spark, folder, DROPS)
    return tables.build(raw_records(spark, folder), lines, transaction_types(spark, folder), window).gold
