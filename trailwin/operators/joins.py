"""Join helpers that ship a side to every task only when its size is proven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Above the bound the hint is left off and Spark plans a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def broadcast_derived(df: DataFrame, max_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small` for a table computed from large inputs.

    The table is checkpointed to the shared folder first, so computing it for
    the size check is not repeated by the join that uses it.
    """
    from trailwin.sources.tables import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)


def split_repeated(rows: DataFrame, key: str, max_rows: int = 3_000_000) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` occurs only once, and the rest.

    Only hashes of the keys are exchanged, so where few keys repeat, few whole rows
    need to meet. Keys that share a hash count as repeated. ``max_rows`` bounds the hashes
    that are broadcast.
    """
    name = "_key_hash"
    hashes = rows.select(F.xxhash64(key).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    repeated = broadcast_derived(hashes.where("_n > 1").select(name), max_rows)
    same = F.xxhash64(rows[key]) == repeated[name]
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")
