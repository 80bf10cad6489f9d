"""Landing history: repeated rows, corrections, latest versions and lateness.

Landed rows can repeat (exact copies, re-sends, corrections of an id). These
operators find and resolve repeats with grouped aggregations that combine
partially on the map side, so a row copied a million times shrinks to one
partial row per task before any shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.functions.parsing import utc_date
from trailwin.operators.joins import broadcast_derived
from trailwin.sources.landed import CUSTOMER, DATE, LOADED_AT, TRANSACTION_ID

# Number of landed rows of an id, kept beside its latest version.
ROWS = "rows"

# White space at either end of a text value.
EDGE_SPACE = r"^\s+|\s+$"


# Largest candidate-hash table shipped to every task in the narrow strategy.
CANDIDATE_BROADCAST_ROWS = 5_000_000


def duplicate_rows(raw: DataFrame, count_column: str = "copies", narrow: bool = False) -> DataFrame:
    """Distinct rows that occur at least twice (NULL equals NULL), with their count.

    The direct plan groups by every column, combining copies on the map side
    first. ``narrow=True`` suits wide tables where repeats are rare: it first
    counts two independent 64-bit hashes of each row (a narrow shuffle), keeps
    the hash pairs seen at least twice, and groups full rows only for the
    rows carrying such a pair. Every true repeat shares its hashes, and rows
    that merely collide are separated by the full-row grouping, so the
    result is exact. It reads the table twice.
    """
    if narrow:
        cols = [F.col(c) for c in raw.columns]
        hashed = raw.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.xxhash64(F.lit("second"), *cols))
        pairs = hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        candidates = broadcast_derived(pairs.select("_h1", "_h2"), CANDIDATE_BROADCAST_ROWS)
        raw = hashed.join(candidates, ["_h1", "_h2"], "left_semi").drop("_h1", "_h2")
    out = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(count_column))
    return out.where(F.col(count_column) >= 2).withColumn(count_column, F.col(count_column).cast("long"))


def conflicting_ids(raw: DataFrame, key: str = TRANSACTION_ID, loaded: str = LOADED_AT) -> DataFrame:
    """Ids that landed with at least two distinct contents.

    Content is every column but the landing time; exact copies and re-sends
    are one version. Gives versions, rows and the first and last landing time.
    Contents are compared by their SHA-256, so long texts are not shuffled.
    """
    content = F.to_json(F.struct(*[F.col(c) for c in raw.columns if c not in (key, loaded)]))
    versions = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key, F.sha2(content, 256).alias("_content"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(loaded).alias("_first"), F.max(loaded).alias("_last"))
    )
    per_id = versions.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.sum("_rows").cast("long").alias("rows"),
        F.min("_first").alias("first_loaded"),
        F.max("_last").alias("last_loaded"),
    )
    return per_id.where(F.col("versions") >= 2)


def latest_versions(
    rows: DataFrame, key: str = TRANSACTION_ID, loaded: str = LOADED_AT, count_column: str = ROWS
) -> DataFrame:
    """Per non-NULL id the row landed last, with the number of rows of the id.

    Among rows sharing the latest landing time any one is kept. ``max_by``
    merges partially, so the reduction is associative: merging batches in
    any order gives the same table (see :func:`merge_latest`).
    """
    others = [c for c in rows.columns if c not in (key, count_column)]
    has_count = count_column in rows.columns
    weight = F.col(count_column) if has_count else F.lit(1)
    picked = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*[F.col(c) for c in others]), F.col(loaded)).alias("_row"),
            F.sum(weight).cast("long").alias(count_column),
        )
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others], count_column)


def merge_latest(
    current: DataFrame | None, updates: DataFrame, key: str = TRANSACTION_ID, loaded: str = LOADED_AT
) -> DataFrame:
    """Upsert ``updates`` into a current table keyed by ``key``.

    A current row is replaced only by an update landed later; the row count of
    the id adds up across merges. Both sides are shuffled once, together.
    """
    if current is None:
        return latest_versions(updates, key, loaded)
    if ROWS not in updates.columns:
        updates = updates.withColumn(ROWS, F.lit(1).cast("long"))
    return latest_versions(current.unionByName(updates), key, loaded)


def merge_starts(rows: Sequence[int], growth: int = 4) -> list[int]:
    """Where to begin a new merge among batches of ``rows`` rows each, in order.

    Every merge rewrites the whole table. So each takes in as many batches as make the
    table at least ``growth`` times as large: what is written in all then grows with
    the rows, not with the number of batches.
    """
    before = [0, *accumulate(rows)]
    starts = [len(rows)]
    while starts[0] > 0:
        starts.insert(0, bisect_right(before, before[starts[0]] / growth, hi=starts[0]) - 1)
    return starts[:-1]


def late_arrivals(typed: DataFrame, late_after_days: int = 2, loaded: str = LOADED_AT, day: str = DATE) -> DataFrame:
    """Per UTC landing day: rows, dated rows, late rows, early rows, largest delay.

    A dated row is late when it landed more than ``late_after_days`` days after
    its date and early when it landed before its date.
    """
    delay = F.datediff(F.col("load_date"), F.col(day))
    rows = typed.withColumn("load_date", utc_date(loaded))
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(day).cast("long").alias("dated_rows"),
        F.count_if(delay > late_after_days).cast("long").alias("late_rows"),
        F.count_if(delay < 0).cast("long").alias("early_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def near_duplicate_ids(raw: DataFrame, column: str = CUSTOMER) -> DataFrame:
    """Ids that differ only by letter case or surrounding white space.

    Groups non-NULL values by their trimmed, upper-cased form; groups with at
    least two distinct raw values are returned with the values sorted by code
    point and the group's rows. Values are first reduced to distinct raw ids,
    so a busy id is one row before grouping.
    """
    c = F.col(column)
    distinct = raw.where(c.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    norm = F.upper(F.regexp_replace(c, EDGE_SPACE, ""))
    groups = distinct.groupBy(norm.alias("normalized_id")).agg(
        F.array_sort(F.collect_list(column)).alias("variants"),
        F.sum("_n").cast("long").alias("rows"),
    )
    return groups.where(F.size("variants") >= 2)


def heavy_share(raw: DataFrame, min_share: float = 0.01, column: str = CUSTOMER) -> DataFrame:
    """Non-NULL values holding at least ``min_share`` of all rows, exactly.

    The total is a scalar subquery over the same table; NULL values count in
    the total but are not reported.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    out = counts.where(F.col(column).isNotNull() & (F.col("rows") >= F.lit(min_share) * total))
    return out.select(column, F.col("rows").cast("long"), (F.col("rows") / total).cast("double").alias("share"))
