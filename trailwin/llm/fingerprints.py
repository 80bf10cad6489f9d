"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where a chunk ends, so an edit
moves only the boundaries near it. Each chunk adds one character to a signature,
made once for a block size and once for twice that size. Two fingerprints are
compared by edit distance at the block sizes that they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.llm.text_bytes import SpanHasher

#: Most chunks in a signature; the block size grows with the text to keep to it.
CHUNKS = 64
#: Signatures without a common run of so many characters are not alike at all.
COMMON_RUN = 5

_WINDOW, _SMALLEST_BLOCK = 7, 3
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprint(text: str) -> str:
    """``block size:signature:signature at twice the size``; the case of A-Z makes no difference."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    size = _SMALLEST_BLOCK
    while size * CHUNKS < len(data):
        size *= 2
    hasher = SpanHasher(data)
    ends = np.arange(_WINDOW, len(data) + 1)
    rolling = hasher.of(ends - _WINDOW, ends)
    while True:
        cuts = ends[rolling % np.uint64(size) == 0]
        if len(cuts) >= CHUNKS // 4 or size == _SMALLEST_BLOCK:
            break
        size //= 2
    return f"{size}:{_signature(hasher, cuts, len(data))}:{_signature(hasher, ends[rolling % np.uint64(2 * size) == 0], len(data))}"


def _signature(hasher: SpanHasher, cuts: np.ndarray, length: int) -> str:
    """A character per chunk; what follows the last possible cut is one chunk."""
    cuts = cuts[: 2 * CHUNKS - 1]
    starts, ends = np.append(0, cuts), np.append(cuts, length)
    filled = ends > starts
    return _DIGITS[(hasher.of(starts[filled], ends[filled]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def likeness(one: str, other: str) -> float:
    """From 0 for unrelated to 1 for equal fingerprints."""
    if one == other:
        return 1.0
    a, b = ({int(size) * k: s for k, s in ((1, first), (2, second))} for size, first, second in (one.split(":"), other.split(":")))
    return max([_alike(a[size], b[size]) for size in a.keys() & b.keys()], default=0.0)


def _alike(a: str, b: str) -> float:
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - _edit_distance(a, b) / max(len(a), len(b))


def _edit_distance(a: str, b: str) -> int:
    """Levenshtein distance, a column of the table at a time in the bits of a number."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    whole, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = whole, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & whole, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1 | 1) & whole, left << 1 & whole
        up, down = left | ~(diagonal | right) & whole, right & diagonal
    return distance


def in_order_with_next(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deal ``id`` and ``text`` out by ranges of the id, so that each row is followed by the next document.

    Rows are sorted by ``range``, ``ahead``, id and text. A row marked ``ahead``
    closes a range: it is a copy of the document after the range's last one, or
    of the first document of all after the last range. Rows without an id come
    last. Only the limits of the ranges go to the driver.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("place"), F.col(text_column).alias("text"))
    limits = rows.agg(F.percentile_approx("place", [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    limits = sorted(set(limits))
    ranges = F.size(F.filter(F.lit(limits).cast("array<long>"), lambda x: x <= F.col("place"))) if limits else F.lit(0)
    rows = rows.withColumn("range", ranges)
    firsts = [tuple(r) for r in rows.groupBy("range").agg(F.min("place")).orderBy("range").collect()]
    # The first document of each range also closes the range before it.
    closes = {place: firsts[k - 1][0] for k, (_, place) in enumerate(firsts)}
    before = F.element_at(F.create_map(*[F.lit(x) for pair in closes.items() for x in pair]), F.col("place")) if closes else F.lit(None)
    ahead = rows.where(F.col("place").isin(list(closes))).withColumn("range", before.cast("int"))
    return (
        rows.withColumn("ahead", F.lit(False)).unionByName(ahead.withColumn("ahead", F.lit(True)))
        .repartition(parts, "range").sortWithinPartitions("range", "ahead", "place", "text").select("range", "ahead", "id", "text")
    )


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint whole texts and measure how an edit and a change of document show.

    The edited text has its last quarter replaced by the beginning of the next
    document, in order of the id (the last one takes the first). Returns the id,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, one row per input row. A NULL text counts
    as empty; rows that share an id are in order of their texts.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document of the open range, whose next one is still to come
        for batch in batches:
            out = []
            for part, ahead, i, text in zip(*(batch.column(c) for c in ("range", "ahead", "id", "text")), strict=True):
                part, ahead, text = part.as_py(), ahead.as_py(), text.as_py() or ""
                if ahead and (waiting is None or waiting[0] != part):
                    continue  # a repeated row of the document that has closed the range
                own = fingerprint(text)
                if waiting is not None:
                    _, last, before, print_before = waiting
                    replaced = len(before) // 4
                    edited = before[: len(before) - replaced] + text[:replaced]
                    print_edited = fingerprint(edited)
                    out.append((last, len(before), edited, print_before, print_edited, likeness(print_before, print_edited), likeness(print_before, own)))
                waiting = None if ahead else (part, i, text, own)
            columns = list(zip(*out, strict=True)) or [()] * 7
            id_values = pa.array([x.as_py() for x in columns[0]], batch.schema.field("id").type)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [id_values, *[pa.array(c, k) for c, k in zip(columns[1:], kinds, strict=True)]],
                ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    return in_order_with_next(documents, id_column, text_column).mapInArrow(compared, schema).select(
        F.col("id").alias(id_column), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
