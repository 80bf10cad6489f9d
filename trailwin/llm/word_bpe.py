"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

The tokenizer never joins characters across white space, so a text's ids are
those of its words in a row. Documents are dealt into blocks. Each block lists
its distinct words, equal words of all blocks meet in one task, which encodes
each of them once, and the ids return to the block, where every position takes
those of its word. Words that are common everywhere would be listed by every
block; a table of at most ``COMMON_WORDS`` of them is encoded first and sent to
all tasks instead.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailwin.llm.memory import release_memory

#: Most words in the table that every task receives.
COMMON_WORDS = 400_000
#: Occurrences in a run of ``COUNTED_TEXTS`` documents from which a word may be common.
COMMON_IN_RUN = 4
COUNTED_TEXTS = 4_000
#: Words that the tokenizer is given at a time.
ENCODED_AT_ONCE = 5_000


def read_vocabulary(path: str) -> str:
    """The JSON text of a ``tokenizers`` file, to be passed to the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(vocabulary: str, words: list[bytes]) -> list[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    tokenizer, out = _tokenizer(vocabulary), []
    for at in range(0, len(words), ENCODED_AT_ONCE):
        found = tokenizer.encode_batch([w.decode() for w in words[at : at + ENCODED_AT_ONCE]], add_special_tokens=False)
        out += [np.array(e.ids, dtype="<u4").tobytes() for e in found]
    return out


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}") if count else np.zeros(0, dtype="<u1")


def _words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than the six ASCII white-space characters."""
    return text.split() if text else []


def _compressed(texts: pa.Array) -> pa.Array:
    """Each text packed by Zstandard, which takes a third less of a shuffle than Spark's own packing."""
    packer = zstandard.ZstdCompressor()
    return pa.array([packer.compress(t.as_py()) if t.is_valid else None for t in texts], pa.binary())


def _unpacked_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes | None]:
    unpacker = zstandard.ZstdDecompressor()
    for text in texts:
        yield unpacker.decompress(text.as_py()) if text.is_valid else None


def _common_words(texts: DataFrame, most: int) -> list[bytes]:
    """The commonest words of all texts, of those that are frequent in some batch."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, COUNTED_TEXTS):
                counts: Counter[bytes] = Counter()
                for text in batch.column(0).slice(row, COUNTED_TEXTS):
                    counts.update(_words(text.as_py()))
                kept = [(w, n) for w, n in counts.items() if n >= COMMON_IN_RUN]
                counts.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"]
                )
        release_memory()

    rows = (
        texts.mapInArrow(frequent, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()
    )
    return rows.column(0).to_pylist()


def encode_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
    decode: bool = False,
) -> DataFrame:
    """Encode whole texts: the id, ``n_tokens`` and ``ids``, one row per input row.

    ``decode`` adds ``decoded``, the text that the ids give back.

    ``ids`` holds little-endian unsigned 32-bit integers. An empty or NULL text
    has no ids; repeated rows are encoded alike and other columns are ignored.
    Strings of special tokens in a text become those tokens, as the tokenizer does.
    """
    spark = documents.sparkSession
    context = spark.sparkContext
    shared = context.broadcast(vocabulary)
    words = _common_words(documents.select(F.col(text_column).cast("binary")), common_words)
    common = context.broadcast(dict(zip(words, _encoded(vocabulary, words), strict=True)) if words else {})
    pieces = context.broadcast(_pieces(vocabulary)) if decode else None
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 4 * buckets

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return _compressed(texts)

    rows = documents.select(
        F.col(id_column).alias("_id"),
        compressed(F.col(text_column).cast("binary")).alias("_text"),
        F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).cast("int").alias("_block"),
    )

    def word_lists(texts: pa.Table) -> dict[int, list[bytes]]:
        """The block's distinct words that are not common, in order, by bucket."""
        found: set[bytes] = set()
        for text in _unpacked_texts(texts.column("_text")):
            found.update(set(_words(text)).difference(common.value))
        lists: dict[int, list[bytes]] = {}
        for word in sorted(found):
            lists.setdefault(_bucket(word, buckets), []).append(word)
        return lists

    def listed(texts: pa.Table) -> pa.Table:
        lists = word_lists(texts)
        block = pa.repeat(texts.column("_block")[0].cast(pa.int32()), len(lists))
        words = _compressed(pa.array([b" ".join(w) for w in lists.values()], pa.binary()))
        buckets_listed = pa.array(list(lists), pa.int32())
        lists.clear()
        release_memory()
        return pa.table({"_block": block, "_bucket": buckets_listed, "_words": words})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of the listed words, in their order; each distinct word of a bucket is encoded once."""
        table: dict[bytes, bytes] = {}
        for batch in batches:
            lengths, ids = [], []
            for text in _unpacked_texts(batch.column("_words")):
                words = _words(text)
                new = [w for w in words if w not in table]
                table.update(zip(new, _encoded(shared.value, new), strict=True))
                codes = [table[w] for w in words]
                lengths.append(_packed(np.array([len(c) // 4 for c in codes])))
                ids.append(_packed(np.frombuffer(b"".join(codes), "<u4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_block"), batch.column("_bucket"), pa.array(lengths, pa.binary()), pa.array(ids, pa.binary())],
                ["_block", "_bucket", "_lengths", "_ids"],
            )
        table.clear()
        release_memory()

    def placed(texts: pa.Table, codes: pa.Table) -> pa.Table:
        """The ids of each text's words, by position."""
        lists, table = word_lists(texts), {}
        for bucket, lengths, ids in zip(*(codes.column(c).to_pylist() for c in ("_bucket", "_lengths", "_ids")), strict=True):
            ends = 4 * np.cumsum(_unpacked(lengths, len(lists[bucket])), dtype=np.int64)
            ids = _unpacked(ids, int(ends[-1]) // 4).astype("<u4").tobytes()
            table.update(zip(lists[bucket], map(ids.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))
        known = common.value
        out = [b"".join([known[w] if w in known else table[w] for w in _words(text)]) for text in _unpacked_texts(texts.column("_text"))]
        ids = pa.array(out, pa.large_binary())
        table.clear()
        lists.clear()
        release_memory()
        columns = {"_id": texts.column("_id"), "n_tokens": pc.divide(pc.binary_length(ids), 4), "ids": ids.cast(pa.binary())}
        return pa.table(columns | ({"decoded": _decoded(ids, pieces.value)} if decode else {}))

    by_block = rows.groupBy("_block")
    codes = (
        by_block.applyInArrow(listed, "_block int, _bucket int, _words binary")
        .repartition(buckets, "_bucket")
        .mapInArrow(encoded, "_block int, _bucket int, _lengths binary, _ids binary")
    )
    kind = rows.schema["_id"].dataType.simpleString()
    result = f"_id {kind}, n_tokens long, ids binary" + ", decoded string" * decode
    return by_block.cogroup(codes.groupBy("_block")).applyInArrow(placed, result).withColumnRenamed("_id", id_column)


def _bucket(word: bytes, buckets: int) -> int:
    """The same for equal words in every process."""
    return int.from_bytes(word[-6:], "little") * 0x9E3779B97F4A7C15 % (1 << 61) % buckets


def _pieces(vocabulary: str) -> np.ndarray:
    """The piece of each id, special tokens included; as many as the vocabulary has, whatever the corpus."""
    if json.loads(vocabulary).get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported: their pieces are joined with spaces")
    found = _tokenizer(vocabulary).get_vocab()
    pieces = np.full(1 + max(found.values()), "", dtype=object)
    pieces[list(found.values())] = list(found)
    return pieces


def _decoded(ids: pa.Array, pieces: np.ndarray) -> pa.Array:
    return pa.array([" ".join(pieces[np.frombuffer(i.as_py() or b"", dtype="<u4")]) for i in ids], pa.string())


def decoded_text(ids: Column, vocabulary: str, documents: DataFrame) -> Column:
    """The text of a column of ids of ``documents``: each id is joined to its piece.

    Pieces are joined with spaces, as for every vocabulary without a decoder.
    NULL ids give an empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_pieces(vocabulary))

    @F.arrow_udf("string")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _decoded(batch, shared.value)

    return joined(ids)
