"""Periodic runs: stretches of words that keep repeating, found through Lyndon roots.

A run is a stretch of a text's words with a smallest period ``q`` that no
neighbouring word extends. Under one of the two orders of the words (ascending or
descending), every run holds a copy of its period that is the longest Lyndon word
starting there. So the lengths of those words, one for each position and order, name
every possible period:

1. the grouping phase of Baier's suffix sorter gives these lengths directly, without
   a suffix array (:func:`lyndon_lengths`);
2. each is a root that is extended to both sides as far as words one period apart are
   equal, by comparing blocks of 2, 4, 8, ... words that have exact names.

Every step compares words exactly; nothing rests on hashes. Only stretches that could
hold a run are sorted: all words of a run lie in sequences of ``GRAM`` words that the
text holds twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwin.llm.text_bytes import mixed

#: A run has at least so many words,
MIN_WORDS = 24
#: and at least so many times its period.
MIN_REPEATS = 3

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    ``ranks`` holds 0 to the number of distinct words less one. Suffixes are kept in
    groups by what they are known to begin with, at first one word. Groups are taken
    from the greatest down. A group's beginning is then final and is the Lyndon word
    sought; the nearest suffix on the left in a lower group is known to continue with
    it, once or several times in a row, and moves to a new group just above its own.
    """
    n = len(ranks)
    group: list[int] = ranks.tolist()
    members: list[list[int]] = [[] for _ in range(max(group, default=-1) + 1)]
    for position, g in enumerate(group):
        members[g].append(position)
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    found = [0] * n
    # open_at[i + 1] leads from position i to the nearest one at or before it whose group is still to come.
    open_at = list(range(n + 1))
    top = len(members) - 1
    while top >= 0:
        context = length[top]
        here = [i for i in members[top] if group[i] == top]
        members[top] = []
        for i in here:
            found[i] = context
            open_at[i + 1] = i
        times: dict[int, int] = defaultdict(int)
        for i in here:
            j = i
            while open_at[j] != j:
                open_at[j] = j = open_at[open_at[j]]
            if j:
                times[j - 1] += 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, count in times.items():
            moved[-count, group[j]].append(j)
        for count, g in sorted(moved):
            new, upper = len(members), above[g]
            members.append(moved[count, g])
            length.append(length[g] - count * context)
            below.append(g)
            above.append(upper)
            above[g] = below[upper] = new
            for j in moved[count, g]:
                group[j] = new
        top = below[top]
    return np.array(found, dtype=np.int64)


def _block_names(ranks: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... words, numbers that are equal exactly where blocks are."""
    names, size = [ranks.astype(np.int64)], 1
    while 2 * size <= len(ranks):
        last = names[-1]
        pairs = last[:-size] * (int(last.max()) + 1) + last[size:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return names


def _equal_after(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``b`` on equal those from ``a`` on (``a < b``)."""
    n, equal = len(names[0]), np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(names))):
        fits = np.flatnonzero(b + equal + (1 << k) <= n)
        same = names[k][(a + equal)[fits]] == names[k][(b + equal)[fits]]
        equal[fits[same]] += 1 << k
    return equal


def _equal_before(names: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``b`` equal those before ``a`` (``a < b``)."""
    equal = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(names))):
        fits = np.flatnonzero(a - equal >= 1 << k)
        same = names[k][(a - equal)[fits] - (1 << k)] == names[k][(b - equal)[fits] - (1 << k)]
        equal[fits[same]] += 1 << k
    return equal


def find_runs(ranks: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """The runs in a sequence of word numbers: rows of start, length and period, by start, then period."""
    names, here, runs = _block_names(ranks), np.arange(len(ranks)), []
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = lyndon_lengths(order)
        start = here - _equal_before(names, here, here + period)
        end = here + period + _equal_after(names, here, here + period)
        runs.append(np.stack([start, end - start, period], axis=1))
    found = np.concatenate(runs)
    long = found[:, 1] >= np.maximum(min_words, min_repeats * found[:, 2])
    return np.unique(found[long][:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(words: list[bytes], gram: int) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch of words that sequences occurring twice in the text cover.

    ``gram`` is the least length of these sequences. Hashes may join a few too many, never too few.
    """
    hashes, size = mixed(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)), 1
    while 2 * size <= gram:
        hashes, size = mixed(hashes[:-size] * np.uint64(3) + hashes[size:]), 2 * size
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return
    at = np.flatnonzero(np.isin(hashes, twice))
    breaks = np.flatnonzero(np.diff(at) > size)
    yield from zip(at[np.append(0, breaks + 1)].tolist(), (at[np.append(breaks, len(at) - 1)] + size).tolist())


def text_runs(text: bytes, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, bytes]:
    """The runs of a UTF-8 text (see :func:`find_runs`), and the text without their repeats.

    Words are separated by ASCII white space; in the second result, by one space.
    """
    words, runs = text.split(), [np.zeros((0, 3), dtype=np.int64)]
    if len(words) >= min_words:
        for begin, end in _stretches(words, min_words - min_words // min_repeats):
            if end - begin >= min_words:
                numbers: dict[bytes, int] = {}
                ranks = np.array([numbers.setdefault(w, len(numbers)) for w in words[begin:end]])
                runs.append(find_runs(ranks, min_words, min_repeats) + [begin, 0, 0])
    found = np.concatenate(runs)
    if len(found):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, found[:, 0] + found[:, 2], 1)
        np.add.at(edges, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return found, b" ".join(words)


def periodic_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """A struct column with the ``runs`` of a text column and its ``collapsed`` text.

    ``runs`` lists start (word number from 0), length and period in words. In
    ``collapsed``, each run keeps its first period only. A NULL or empty text has no
    runs and an empty collapsed text.
    """

    @F.arrow_udf(RESULT)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, sizes, collapsed = [np.zeros((0, 3), dtype=np.int64)], [0], []
            for text in texts:
                of_text, short = text_runs(text.as_buffer().to_pybytes() if text.is_valid else b"", min_words, min_repeats)
                runs.append(of_text)
                sizes.append(len(of_text))
                collapsed.append(short)
            columns = [pa.array(column) for column in np.concatenate(runs).T]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN)))
            yield pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text)


def report_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its number of runs, its most repeated run, and digests of all of them.

    The most repeated run has the greatest length in periods; of several, the first,
    then that with the smallest period. Without runs its columns are NULL. Repeated
    rows are reported alike; other columns are ignored.
    """
    found = documents.select(F.col(id_column), periodic_runs(F.col(text_column)).alias("found"))
    runs = F.col("found.runs")
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return found.select(
        id_column,
        F.size(runs).cast("long").alias("n_runs"),
        F.array_max(ranked).alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    ).select(
        id_column,
        "n_runs",
        (-top["start"]).alias("start"),
        top["length"].alias("length"),
        (-top["period"]).alias("period"),
        F.floor(1000 * top["length"] / -top["period"]).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
