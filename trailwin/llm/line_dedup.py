"""Line dedup: later copies of repeated passages, or of repeated runs of whole lines, are deleted.

For whole lines, each text is a sequence of line ids. As in building a suffix array by prefix
doubling, the suffix at every line is named by its first 1, 2, 4, ... lines, each
name made from two names of the step before. Names are hashes, so equal runs get
equal names in all tasks without an exchange; suffixes that share a name form an
interval of the suffix array whose longest common prefix covers that run.

A run counts from ``MIN_WORDS`` words on. It is enough to look at the shortest
such run from every line onwards and the shortest one up to every line: together
they cover exactly the maximal repeated runs of that many words. Runs with equal
names meet in one aggregation that finds the first copy, and all lines of the
others go.

Passages may start and end at any word. They are found in two steps:

1. Texts are cut into lines, and lines into sentences. Each has an id by its words. The suffix
   at every id is named by prefix doubling, as far as its first ``MIN_WORDS`` words go, and
   all suffixes are sorted into one array. Neighbours whose longest common prefix has so many
   words form an interval, which begins with the first copy. The others are copies of it;
   those that follow each other in both texts join up to the whole repeated run of lines.
2. What is left are the ends of passages inside lines, and passages without a whole line.
   There a run of ``MIN_WORDS`` words starts at every word. Each run is known by the
   smallest name among the short runs in it, its anchor, which equal runs share. Only where
   an anchor occurs twice can a run be repeated, which also tells step 1 what to sort.
   Neighbouring runs with one anchor form a stretch. Stretches inside the copies of step 1
   are done; of the others, equal ones are found as a whole, and single runs are compared
   only where stretches with the same anchor differ.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.llm.bit_tables import bit_table, is_set
from trailwin.llm.memory import release_memory
from trailwin.llm.text_bytes import SpanHasher, mixed, text_slices, word_spans
from trailwin.operators.joins import broadcast_if_small
from trailwin.sources.tables import ensure_checkpoint_dir

#: Repeated runs of lines with fewer words stay.
MIN_WORDS = 50
#: Documents with deleted lines whose line numbers are broadcast (about 100 bytes each).
BROADCAST_DOCUMENTS = 500_000
#: Bits of the table that tells repeated anchors; when it fills up, more runs are compared, with the same result.
ANCHOR_BITS = 1 << 27

_LINE_ENDS = np.zeros(256, dtype=bool)
_LINE_ENDS[[0x0A, 0x0D]] = True
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?"]] = True
_LEFT, _RIGHT = np.random.default_rng(22).integers(1, 2**63, size=2, dtype=np.uint64) | np.uint64(1)


def _names(lines: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Name the runs ``lines[starts[i]:ends[i]]`` by their contents, by prefix doubling."""
    lengths = ends - starts
    out = np.zeros(len(starts), dtype=np.uint64)
    names, step = lines, 1
    while True:
        # A run of step to 2 * step - 1 lines is covered by its first and its last ``step`` lines.
        now = np.flatnonzero((lengths >= step) & (lengths < 2 * step))
        out[now] = mixed(names[starts[now]] * _LEFT + names[ends[now] - step] * _RIGHT + lengths[now].astype(np.uint64))
        if not (lengths >= 2 * step).any():
            return out
        names = mixed(names[:-step] * _LEFT + names[step:] * _RIGHT)
        step *= 2


def _runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first and last line (exclusive) and name of each shortest run with ``min_words`` words."""
    starts, ends, firsts = word_spans(data, offsets, _LINE_ENDS)
    words, _, _ = word_spans(data, offsets)
    before = np.append(np.searchsorted(words, starts), len(words))
    line = np.arange(len(starts))
    onwards = np.searchsorted(before, before[line] + min_words)
    up_to = np.searchsorted(before, before[line + 1] - min_words, side="right") - 1
    text = np.searchsorted(firsts, line, side="right") - 1
    forward, backward = onwards <= firsts[text + 1], up_to >= firsts[text]
    pairs = np.concatenate([np.stack([line, onwards], 1)[forward], np.stack([up_to, line + 1], 1)[backward]])
    pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
    names = _names(SpanHasher(data).of(starts, ends), pairs[:, 0], pairs[:, 1])
    text = text[pairs[:, 0]] if len(pairs) else pairs[:, 0]
    return text, pairs[:, 0] - firsts[text], pairs[:, 1] - firsts[text], names


def repeated_lines(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """Runs of lines that occur earlier: ``id``, ``key`` (a hash of the text) and ``runs`` of line numbers."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                text, first, last, names = _runs(data, offsets, min_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row + text)),
                        batch.column("key").take(pa.array(row + text)),
                        pa.array(first.astype(np.int32)),
                        pa.array(last.astype(np.int32)),
                        pa.array(names.view(np.int64)),
                    ],
                    ["id", "key", "first", "last", "name"],
                )

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))
    found = texts.where("id is not null").mapInArrow(runs, "id long, key long, first int, last int, name long")
    # The first copy has the smallest id, then the smallest line number.
    earliest = found.groupBy("name").agg(F.min("id").alias("id0"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = found.join(earliest, "name").select("name", "id", "key", "first", "last", "id0").checkpoint()
    inside = copies.where("id = id0").groupBy("name").agg(F.min("first").alias("first0"))
    return (
        copies.where("id > id0").select("id", "key", "first", "last")
        .unionByName(copies.where("id = id0").join(inside, "name").where("first > first0").select("id", "key", "first", "last"))
        .groupBy("id", "key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )


def _without(text: str, runs: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the lines of the runs and their line ends, and how many lines went."""
    parts = re.split(r"([\r\n]+)", text)
    lines = [i for i in range(0, len(parts), 2) if parts[i]]
    gone = {lines[k] for run in runs for k in range(run["first"], run["last"])}
    kept = "".join(p for i, p in enumerate(parts) if i not in gone and i - 1 not in gone)
    return kept, len(gone)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of all words, where those of each text begin, and a name for each word."""
    starts, ends, firsts = word_spans(data, offsets)
    return starts, ends, firsts, SpanHasher(data).of(starts, ends)


def _suffixes(data: np.ndarray, words: tuple[np.ndarray, ...], min_words: int) -> tuple[np.ndarray, ...]:
    """The suffix at every line or sentence, up to the end of the one that completes ``min_words`` words.

    Returns its first word, the one after its last, and a name for the sequence of its line ids.
    """
    starts, ends, firsts, names = words
    breaks = np.cumsum(_LINE_ENDS[data])
    opens = np.zeros(len(starts) + 1, dtype=bool)
    opens[firsts] = True
    opens[1:-1] |= _SENTENCE_ENDS[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1] - 1])
    opens = np.flatnonzero(opens)
    ids = _names(names, opens[:-1], opens[1:])
    until = np.searchsorted(opens, opens[:-1] + min_words)
    text_end = firsts[np.searchsorted(firsts, opens[:-1], side="right")]
    line = np.flatnonzero((until <= len(ids)) & (opens[np.minimum(until, len(ids))] <= text_end))
    return opens[line], opens[until[line]], _names(ids, line, until[line])


def _stretches(words: tuple[np.ndarray, ...], min_words: int) -> tuple[np.ndarray, ...]:
    """Names of the runs of ``min_words`` words from every word, and text, first word, anchor and number of runs of each stretch.

    The last array says where the runs of each stretch begin in the first one.
    """
    _, _, firsts, names = words
    n = len(names) - min_words + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none.view(np.uint64), none, none, none.view(np.uint64), none, none
    step, short, short_words = 1, names, 1
    while 2 * step <= min_words:
        names = mixed(names[:-step] * _LEFT + names[step:] * _RIGHT)
        step *= 2
        if 3 * step <= min_words:
            short, short_words = names, step
    runs = mixed(names[:n] * _LEFT + names[min_words - step : min_words - step + n] * _RIGHT + np.uint64(min_words))

    # The place of the first smallest short run in every run.
    width, step, at = min_words - short_words + 1, 1, np.arange(len(short))
    while 2 * step <= width:
        at = np.where(short[at[step:]] < short[at[:-step]], at[step:], at[:-step])
        step *= 2
    one, other = at[:n], at[width - step : width - step + n]
    at = np.where(short[other] < short[one], other, one)

    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))[:n]
    whole = np.flatnonzero(np.arange(n) + min_words <= firsts[text + 1])
    new = np.flatnonzero(np.append(True, (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]]))[: len(whole)])
    begins = whole[new]
    return runs, text[begins], begins - firsts[text[begins]], short[at[begins]], np.diff(np.append(new, len(whole))), begins


def _repeated_anchors(texts: DataFrame, min_words: int) -> np.ndarray:
    """A table of bits, set for every anchor that occurs more than once."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                found, counts = np.unique(_stretches(_words(data, offsets), min_words)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["anchor", "n"])
        release_memory()

    repeated = texts.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    return bit_table(repeated.select(F.col("anchor").bitwiseAND(ANCHOR_BITS - 1).alias("bit")), ANCHOR_BITS)


def _with_first_copy(found: DataFrame) -> DataFrame:
    """Add ``later``: whether the same name occurs in a smaller id, or before in the same one."""
    place = F.struct("id", "first")
    return found.join(found.groupBy("name").agg(F.min(place).alias("_first")), "name").withColumn("later", place > F.col("_first")).drop("_first")


def _sorted_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later copies in one part of the suffix array, each with the first copy in its interval.

    An interval may begin in the part before or go on in the next one. So the first copies
    in the first and the last interval come too, with their ``name`` instead of another copy.
    """

    def rows_of(rows: pa.RecordBatch, source: pa.RecordBatch | None = None) -> pa.RecordBatch:
        columns = ("id", "key", "first")
        others = [source[c] for c in columns] if source is not None else [pa.nulls(len(rows), rows[c].type) for c in columns]
        name = pa.nulls(len(rows), pa.int64()) if source is not None else rows["name"]
        return pa.RecordBatch.from_arrays([*(rows[c] for c in (*columns, "last")), *others, name], ["id", "key", "first", "last", "id0", "key0", "first0", "name"])

    opened, leading = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([opened, batch] if opened else [batch]).combine_chunks().to_batches()[0]
        name, text, word = (rows[c].to_numpy() for c in ("name", "id", "first"))
        new = np.append(True, name[1:] != name[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = (text != text[first]) | (word != word[first])
        yield rows_of(rows.filter(pa.array(later)), rows.take(pa.array(first[later])))
        if leading:
            yield rows_of(rows.filter(pa.array(~later & (first == 0))))
            leading = not new[1:].any()
        opened = rows.slice(first[-1], 1)
    if opened:
        yield rows_of(opened)


def copied_lines(suffixes: DataFrame) -> DataFrame:
    """Runs of lines that occur earlier: ``id``, ``key`` and ``copied``, a list of word numbers.

    ``suffixes`` holds the suffix at each line: ``id``, ``key`` (a hash of the text), its ``first`` and
    ``last`` word (exclusive) and the ``name`` of its lines. Each run is a copy of one run in one text.
    """
    order = ["name", "id", "first"]
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    source = F.xxhash64("id0", "key0", F.col("first") - F.col("first0")).alias("source")
    copies = array.mapInArrow(_sorted_copies, "id long, key long, first int, last int, id0 long, key0 long, first0 int, name long")
    found = copies.select("id", "key", "first", "last", source, "name").checkpoint()
    edges = found.where("name is not null").select("name", "id", "key", "first", "last")
    begins = edges.groupBy("name").agg(F.min(F.struct("id", "first", "key")).alias("f")).select("name", *(F.col(f"f.{c}").alias(f"{c}0") for c in ("id", "key", "first")))
    across = edges.join(begins, "name").where("id > id0 or (id = id0 and first > first0)").select("id", "key", "first", "last", source)
    return (
        found.where("name is null").drop("name").unionByName(across)
        .groupBy("id", "key").agg(F.collect_set(F.struct("first", "last", "source")).alias("copied"))
        .withColumn("copied", F.arrow_udf(_joined, "array<struct<first: int, last: int>>")("copied"))
    )


def repeated_passages(documents: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """Passages that occur earlier: ``id``, ``key`` (a hash of the text) and ``runs`` of word numbers."""
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")).where("id is not null")
    table = documents.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, min_words))

    def often(words: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """The stretches whose anchors are repeated."""
        runs, text, first, anchors, n, begins = _stretches(words, min_words)
        kept = np.flatnonzero(is_set(table.value, anchors & np.uint64(ANCHOR_BITS - 1)))
        return runs, *(x[kept] for x in (text, first, anchors, n, begins))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words = _words(data, offsets)
                _, text, first, _, n, begins = often(words)
                if not len(begins):
                    continue
                start, end, names = _suffixes(data, words, min_words)
                stretch = np.searchsorted(begins, start, side="right") - 1
                kept = (stretch >= 0) & (start < begins[stretch] + n[stretch])
                start, end, names, stretch = (x[kept] for x in (start, end, names, stretch))
                zero = begins[stretch] - first[stretch]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row + text[stretch])),
                        batch.column("key").take(pa.array(row + text[stretch])),
                        pa.array((start - zero).astype(np.int32)),
                        pa.array((end - zero).astype(np.int32)),
                        pa.array(names.view(np.int64)),
                    ],
                    ["id", "key", "first", "last", "name"],
                )
        release_memory()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                runs, text, first, anchors, n, begins = often(_words(data, offsets))
                # The first copy of a run of words is never inside a copy of earlier lines, so nothing in there needs to be compared again.
                left = np.flatnonzero(~_inside(text, first, first + n - 1 + min_words, batch.column("copied").slice(row, len(offsets) - 1)))
                text, first, anchors, n, begins = (x[left] for x in (text, first, anchors, n, begins))
                ends = np.cumsum(n)
                names = mixed(runs[begins] * _LEFT + runs[begins + n - 1] * _RIGHT + n.astype(np.uint64))
                inside = runs[np.repeat(begins - (ends - n), n) + np.arange(n.sum())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row + text)),
                        batch.column("key").take(pa.array(row + text)),
                        pa.array(first.astype(np.int32)),
                        pa.array((first + n - 1 + min_words).astype(np.int32)),
                        pa.array(anchors.view(np.int64)),
                        pa.array(names.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(inside.view(np.int64))),
                    ],
                    ["id", "key", "first", "last", "anchor", "name", "inside"],
                )
        release_memory()

    copied = copied_lines(texts.mapInArrow(suffixes, "id long, key long, first int, last int, name long").checkpoint()).checkpoint()
    found = (
        texts.join(broadcast_if_small(copied, BROADCAST_DOCUMENTS), ["id", "key"], "left").select("id", "key", "text", "copied")
        .mapInArrow(stretches, "id long, key long, first int, last int, anchor long, name long, inside array<long>").checkpoint()
    )
    later = _with_first_copy(found.select("name", "id", "key", "first", "last")).where("later")
    # Every later stretch goes as a whole; of the others, those that share their anchor with a different one are compared run by run.
    differing = found.groupBy("anchor").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a != b").select("anchor")
    firsts = found.groupBy("name").agg(F.min(F.struct("id", "first", "key", "anchor", "inside")).alias("f")).select("f.*")
    single = (
        firsts.join(differing, "anchor").select("id", "key", F.col("first").alias("start"), F.posexplode("inside").alias("k", "name"))
        .select("name", "id", "key", (F.col("start") + F.col("k")).alias("first")).checkpoint()
    )
    inside_lines = (
        later.select("id", "key", "first", "last")
        .unionByName(_with_first_copy(single).where("later").select("id", "key", "first", (F.col("first") + min_words).alias("last")))
        .groupBy("id", "key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    )
    # Texts in large groups of near copies have runs from many sources, so the lists stay whole until they are joined.
    runs = F.concat(*(F.coalesce(c, F.array().cast("array<struct<first: int, last: int>>")) for c in ("runs", "copied")))
    return inside_lines.join(copied, ["id", "key"], "full").select("id", "key", F.arrow_udf(_joined, "array<struct<first: int, last: int>>")(runs).alias("runs"))


def _inside(text: np.ndarray, first: np.ndarray, last: np.ndarray, runs: pa.Array) -> np.ndarray:
    """Whether the words from ``first`` to ``last`` of each text are inside one of its ``runs``."""
    row = np.repeat(np.arange(len(runs)), pc.fill_null(pc.list_value_length(runs), 0))
    if not len(row):
        return np.zeros(len(text), dtype=bool)
    begin, end = (pc.struct_field(runs.flatten(), k).to_numpy().astype(np.int64) + (row << 32) for k in (0, 1))
    order = np.argsort(begin, kind="stable")
    before = np.searchsorted(begin[order], first + (text << 32), side="right") - 1
    return (before >= 0) & (np.maximum.accumulate(end[order])[before] >= last + (text << 32))


def _joined(runs: pa.Array) -> pa.Array:
    """Each list of runs with those joined that overlap or touch, in order; with a third field, only those that agree in it."""
    row, flat = np.repeat(np.arange(len(runs)), pc.list_value_length(runs)), runs.flatten()
    first, last = (pc.struct_field(flat, k).to_numpy().astype(np.int64) for k in (0, 1))
    source = pc.struct_field(flat, 2).to_numpy() if flat.type.num_fields > 2 else np.zeros(len(row), dtype=np.int64)
    order = np.lexsort((first, source, row))
    row, source, first, last = (x[order] for x in (row, source, first, last))
    group = np.cumsum(np.append(False, (row[1:] != row[:-1]) | (source[1:] != source[:-1]))[: len(row)]) << 32
    first, reach = first + group, np.maximum.accumulate(last + group)
    opens = np.flatnonzero(np.append(True, first[1:] > reach[:-1])) if len(first) else np.zeros(0, dtype=np.int64)
    ends = reach[np.append(opens[1:], len(first)) - 1] if len(first) else reach
    sizes = np.bincount(row[opens], minlength=len(runs))
    fields = [pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (first[opens], ends)]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.StructArray.from_arrays(fields, ["first", "last"]))


def _without_words(text: str, runs: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the words of the runs, and how many lines lost words."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, [r["first"] for r in runs], 1)
    np.add.at(change, [r["last"] for r in runs], -1)
    gone = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.append(False, gone).astype(np.int8)))
    line = np.cumsum(_LINE_ENDS[data])
    kept, at = [], 0
    for first, last in edges.reshape(-1, 2).tolist():
        if first == 0 or line[starts[first]] > line[ends[first - 1] - 1]:
            # From the start of a line on, the space after the passage goes with it; otherwise the space before it.
            begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        else:
            begin, end = ends[first - 1], ends[last - 1]
        kept.append(data[at:begin])
        at = end
    return b"".join(k.tobytes() for k in [*kept, data[at:]]).decode(), len(np.unique(line[starts[gone[:-1]]]))


def remove_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text", removed: str | None = None
) -> DataFrame:
    """Delete from every text the lines of repeated runs, but for the first copy of each run.

    Copies are in order of the id, then of the line. Lines are separated by line
    feeds and carriage returns and are equal if they differ in the case of A-Z
    only; empty lines do not count. All rows and columns stay: a text may become
    empty, a NULL text stays NULL, and a row without an id keeps its text and is
    no source of copies. Repeated rows (same id and text) count as one document,
    so they keep the same lines. ``removed`` names a column to add with the
    number of deleted lines.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    return _cut(documents, repeated_lines(documents, id_column, text_column, min_words), _without, id_column, text_column, removed)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text", removed: str | None = None
) -> DataFrame:
    """Delete every passage of ``min_words`` or more words that also starts earlier, wherever in a line it starts or ends.

    Words are separated by ASCII white space and are equal if they differ in the
    case of A-Z only; line ends do not matter. Order, rows and columns are those
    of ``remove_repeated_lines``, whose deletions are all among these. A passage
    that goes on repeating itself keeps its first round. ``removed`` names a
    column to add with the number of lines that lost words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    return _cut(documents, repeated_passages(documents, id_column, text_column, min_words), _without_words, id_column, text_column, removed)


def _cut(
    documents: DataFrame, found: DataFrame, without: Callable[[str, list[dict[str, int]]], tuple[str, int]], id_column: str, text_column: str, removed: str | None
) -> DataFrame:
    """Apply ``without`` to every text with runs in ``found``."""
    runs = found.withColumnsRenamed({"id": "_run_id", "key": "_run_key", "runs": "_runs"}).checkpoint()

    @F.arrow_udf("struct<text: string, removed: int>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        # Only texts that lose lines become Python strings; the others pass as they are.
        hit = pc.and_(runs.is_valid(), texts.is_valid())
        rows = [without(t.as_py(), r.as_py()) for t, r in zip(texts.filter(hit), runs.filter(hit), strict=True)]
        kept = pc.replace_with_mask(texts.cast(pa.string()), hit, pa.array([t for t, _ in rows], pa.string()))
        gone = pc.replace_with_mask(pa.array(np.zeros(len(texts), dtype=np.int32)), hit, pa.array([n for _, n in rows], pa.int32()))
        return pa.StructArray.from_arrays([kept, gone], ["text", "removed"])

    joined = documents.join(
        broadcast_if_small(runs, BROADCAST_DOCUMENTS),
        (F.col(id_column).cast("long") == F.col("_run_id")) & (F.xxhash64(text_column) == F.col("_run_key")),
        "left",
    ).withColumn("_cut", cut(F.col(text_column), F.col("_runs")))
    columns = [F.col("_cut.text").alias(c) if c == text_column else F.col(c) for c in documents.columns if c != removed]
    return joined.select(*columns, *([F.col("_cut.removed").alias(removed)] if removed else []))
