"""Mixing sources to target weights by systematic sampling.

A source's target is its share of the mix, in words; target over size is the
number of copies that each of its documents should get on average. The expected
copies are summed up over the source's documents, one random offset is added,
and a document is taken once for every integer that its part of the sum crosses.
Documents are lined up by size, so long and short ones are taken evenly and the
words taken stay within about one document of the target.

A source may hold most of the rows. Its documents are therefore not lined up in
one task: counts per size, and per size and hash bucket, say how many documents
stand before each bucket, and only a bucket's documents are numbered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwin.sources.tables import ensure_checkpoint_dir

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most copies of a source, and so of a document, in the mix.
MOST_COPIES = 2
#: Documents of one source and size are numbered in so many buckets.
BUCKETS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each ``source`` with its ``source_size``.

    ``share`` times all words is split by weight; no target exceeds ``most``
    times its source, and what that leaves goes to the others by weight. With
    sources in order of the level at which they are full, the split is even at
    the highest level that any of them would set.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("_full_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_others", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", F.max(F.col("_left") / F.col("_others")).over(everything))
        .select("source", "source_size", F.least("_cap", F.greatest(F.lit(0.0), F.col("_level") * F.col("_weight"))).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_COPIES,
    seed: int = 7,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    result: str = "mix",
) -> DataFrame:
    """Add a struct column ``result`` with ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    All columns are kept (one named like ``result`` is replaced). NULL sources
    form one source, which comes last; a NULL or empty text has size 0 and is
    copied like the others. Rows that are equal in id and size may swap their
    copies; otherwise reruns agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = ["_source", "_size", "_bucket"]
    rows = (
        documents.withColumn("_source", F.col(source_column))
        .withColumn("_size", word_count(F.col(text_column)))
        .withColumn("_place", F.xxhash64(id_column))
        .withColumn("_bucket", F.pmod("_place", F.lit(BUCKETS)).cast("int"))
    )
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    by_size = counts.groupBy("_source", "_size").agg(F.sum("_n").alias("_n"))
    sizes = by_size.groupBy(F.col("_source").alias("source")).agg(F.sum(F.col("_n") * F.col("_size")).alias("source_size"))
    larger = Window.partitionBy("_source").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_source", "_size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_size.select("_source", "_size", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("_ahead")).alias("a")
    starts = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("c")
    targets = source_targets(sizes, weights, share, most).alias("t")
    starts = (
        starts.join(ahead, F.expr("c._source <=> a._source AND c._size = a._size"))
        .join(targets, F.expr("c._source <=> t.source"))
        .select(*[F.col(f"c.{k}").alias(f"_of{k}") for k in key], (F.col("_ahead") + F.col("_earlier")).alias("_before"), "t.source_size", "t.target")
        .withColumnsRenamed({"source_size": "_source_size", "target": "_target"})
    )
    # Words in the source over its target: the same for all its documents.
    rate = F.least(F.lit(float(most)), F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy(*key).orderBy("_place", id_column)))
    position = F.col("_before") + F.col("_number")
    crossed = F.floor(rate * position + offset) - F.floor(rate * (position - 1) + offset)
    return (
        numbered.join(starts, F.expr("_source <=> _of_source AND _size = _of_size AND _bucket = _of_bucket"))
        .withColumn(
            result,
            F.struct(
                F.col("_size").alias("size"),
                F.col("_source_size").alias("source_size"),
                F.col("_target").alias("target"),
                F.least(crossed, F.ceil(F.lit(float(most)))).cast("int").alias("copies"),
            ),
        )
        .select(*[c for c in documents.columns if c != result], result)
    )
