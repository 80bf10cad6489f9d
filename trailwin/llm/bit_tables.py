"""Tables of bits of a fixed size, which tell tasks what they can leave out before a shuffle."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that ids are folded into (8 MB); with more ids more rows pass than need to.
ID_BITS = 1 << 26
_FOLDS = (26, 52)


def bit_table(bits: DataFrame, size: int) -> np.ndarray:
    """``size`` bits in bytes, set at every number in the column ``bit``; ``size`` is a multiple of 32,768."""
    bit = F.col("bit") + 1

    @F.arrow_udf("binary")
    def packed(parts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(p, 1) for p in parts.to_pylist()], pa.binary())

    # Most parts are nearly empty, so the driver receives them compressed and unpacks one at a time.
    parts = bits.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    rows = parts.select("part", packed("bits").alias("bits")).toArrow()
    table = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for part, data in zip(rows["part"].to_pylist(), rows["bits"], strict=True):
        table[part - 1] = np.frombuffer(zlib.decompress(data.as_buffer()), dtype=np.uint8)
    return table.ravel()


def is_set(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of the (unsigned) ``bits`` is set."""
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def id_filter(ids: DataFrame) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function for tasks: the rows of a batch whose ``id`` (long, no NULLs) is in ``ids``, and a few others.

    What is sent to the tasks has a fixed size, however many ids there are.
    """
    folded = F.col("id")
    for k in _FOLDS:
        folded = folded.bitwiseXOR(F.shiftrightunsigned("id", k))
    table = ids.sparkSession.sparkContext.broadcast(bit_table(ids.select(folded.bitwiseAND(ID_BITS - 1).alias("bit")), ID_BITS))

    def among(batch: pa.RecordBatch) -> pa.RecordBatch:
        i = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        bits = (i ^ i >> np.uint64(_FOLDS[0]) ^ i >> np.uint64(_FOLDS[1])) & np.uint64(ID_BITS - 1)
        return batch.filter(pa.array(is_set(table.value, bits)))

    return among


def probably_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``rows`` whose ``id`` (long, no NULLs) is in ``ids``, and a few others."""
    among = id_filter(ids)
    return rows.mapInArrow(lambda batches: map(among, batches), rows.schema)
