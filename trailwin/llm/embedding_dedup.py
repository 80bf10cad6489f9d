"""Embedding near-dedup: iterative quantisation, multi-index Hamming tables, exact reranking.

Vectors are rotated so that the signs of their coordinates make balanced binary
codes that lose as little as possible (ITQ). Slices of the codes are the keys of
several hash tables; close vectors differ in few bits and so agree on a slice of
some table. Vectors that meet are compared by the cosine of the originals, and a
pair counts in the first table where it meets. Equal vectors are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.llm.graphs import connected_components
from trailwin.sources.tables import ensure_checkpoint_dir

COSINE = 0.95
#: Vectors that the rotations are fitted on, at most.
MAX_TRAINING_VECTORS = 10_000
#: Share of the pairs right at the threshold that may meet in no table.
MISSED = 0.01
#: Vectors of one table entry that are compared in one block; larger entries are split into pairs of blocks.
BLOCK = 2_000


def fit_rotations(sample: np.ndarray, count: int, turns: int = 30) -> np.ndarray:
    """``count`` projections (dimensions by bits) whose signs are the codes, each from another random start."""
    rng = np.random.default_rng(4)
    size = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(size))
    found = []
    for _ in range(count):
        rotation, _ = np.linalg.qr(rng.normal(size=(size, size)))
        for _ in range(turns if len(sample) else 0):
            codes = np.sign(sample @ axes @ rotation)
            left, _, right = np.linalg.svd((sample @ axes).T @ codes)
            rotation = left @ right
        found.append(axes @ rotation)
    return np.stack(found)


def table_shape(vectors: int, size: int, cosine: float) -> tuple[int, int]:
    """Bits of a table's keys, growing with the number of vectors, and tables needed to miss few pairs."""
    bits = min(size, max(6, round(math.log2(max(1, vectors) / 200))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _compare(ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, vectors: np.ndarray, block: np.ndarray, table: int, cosine: float) -> Iterator[tuple]:
    """(id, other id or NULL, links): the links of each vector in this entry, and those that join groups."""
    links = vectors @ vectors.T >= cosine
    np.fill_diagonal(links, False)
    if block.any() and not block.all():
        links &= block[:, None] != block[None]  # pairs inside a block are compared elsewhere
    one, other = np.nonzero(links)
    new = (keys[one, :table] != keys[other, :table]).all(axis=1)
    one, other = one[new], other[new]
    counts = np.bincount(one, copies[other], len(ids)).astype(np.int64)
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in np.flatnonzero(counts).tolist():
        yield int(ids[i]), None, int(counts[i])
    for i, j in zip(one.tolist(), other.tolist(), strict=True):
        if i < j and (a := root(i)) != (b := root(j)):
            parent[b] = a
            yield int(ids[i]), int(ids[j]), 0


def near_vectors(embeddings: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The id, ``n_links``, ``component_id`` and ``kept`` of each vector, one row per input row.

    ``n_links`` counts the other vectors found with a cosine of ``cosine`` or
    more, the component is the smallest id that links lead to, and one vector of
    each component is kept. A vector that is NULL, zero or empty or has a NULL or
    non-finite component links with nothing, as does a row without an id. Shorter
    vectors are filled up with zeros.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_column).alias("id"), F.when(finite & F.col(id_column).isNotNull(), vector).alias("vector"))
    rows = rows.withColumn("key", F.sha2(F.array_join("vector", ","), 256))
    different = rows.where("vector is not null").groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    count, size = different.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = size or 1
    sample = different.select("vector").orderBy(F.xxhash64("id")).limit(MAX_TRAINING_VECTORS).toArrow().column(0).to_pylist()

    def unit(values: list[list[float]]) -> np.ndarray:
        out = np.zeros((len(values), size))
        for row, value in zip(out, values, strict=True):
            row[: len(value)] = value
        out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    bits, tables = table_shape(count, size, cosine)
    per_code = size // bits
    rotations = spark.sparkContext.broadcast(fit_rotations(unit(sample), math.ceil(tables / per_code)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector with its key in every table."""
        for batch in batches:
            vectors = unit(batch.column("vector").to_pylist())
            signs = np.concatenate([(vectors @ r > 0)[:, : per_code * bits] for r in rotations.value], axis=1)
            keys = signs.reshape(len(vectors), -1, bits)[:, :tables] @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array(keys.tolist(), pa.list_(pa.int64())), pa.array([v.tobytes() for v in vectors], pa.binary())],
                ["id", "copies", "keys", "unit"],
            )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the vectors of each table entry; the rows come sorted by entry."""
        waiting: list[dict] = []

        def links(rows: list[dict]) -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                columns = (np.array([r[c] for r in rows]) for c in ("id", "copies", "keys"))
                vectors = np.frombuffer(b"".join(r["unit"] for r in rows)).reshape(len(rows), size)
                second = np.array([r["own"] != r["low"] for r in rows])
                found = list(_compare(*columns, vectors, second, rows[0]["table"], cosine))
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["a", "b", "links"])

        for batch in batches:
            for row in batch.to_pylist():
                if waiting and any(row[c] != waiting[0][c] for c in ("table", "entry", "low", "high")):
                    yield links(waiting)
                    waiting = []
                waiting.append(row)
        yield links(waiting)

    codes = different.mapInArrow(coded, "id long, copies long, keys array<long>, unit binary").checkpoint()
    entries = codes.select("id", F.posexplode("keys").alias("table", "entry"))
    blocks = entries.groupBy("table", "entry").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("id"), "blocks")
    pairs = (
        codes.select("id", "copies", "keys", "unit", F.posexplode("keys").alias("table", "entry")).join(blocks, ["table", "entry"])
        .withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("id", "copies", "keys", "unit", "table", "entry", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    )
    found = pairs.repartition(parts, "table", "entry", "low", "high").sortWithinPartitions("table", "entry", "low", "high").mapInArrow(compared, "a long, b long, links long").checkpoint()
    groups = connected_components(found.where("b is not null").select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    known = (
        different.select("key", "id", "copies").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.select("id", "key").join(known, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
