"""URL filters: many wildcard rules matched at once by a bit-parallel automaton.

A glob is written over the canonical URL ``.host/path``: the dot in front lets
``*.example.net/**`` cover a host and all its subdomains. ``*`` stands for any
run of characters without ``/`` and ``**`` for any run at all; every other
character stands for itself.

All globs are packed side by side into the bits of a few 64-bit words
(Shift-And). Each character read advances every glob at once with a shift and
two masks, for all URLs of a batch together, so the cost of a URL depends on
its length and not on the number of rules in a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains, below a path: ``example.net/en/``."""

    verdict: str
    address: str

    @property
    def glob(self) -> str:
        return f"*.{self.address}**"


@dataclass(frozen=True)
class UrlGlob:
    """``verdict`` for the canonical URLs that ``glob`` matches, where no rule fits."""

    verdict: str
    glob: str


class GlobAutomaton:
    """Shift-And masks of several globs; bit ``i`` of a glob means "its first ``i`` characters are read"."""

    def __init__(self, globs: Sequence[str]) -> None:
        parsed = [_parse(g) for g in globs]
        width = sum(len(chars) + 1 for chars, _ in parsed)
        self.words = max(1, -(-width // 64))
        alphabet = sorted({ord(c) for chars, _ in parsed for c in chars} | {ord("/")})
        self.alphabet = np.array(alphabet, dtype=np.uint32)
        # One class per listed character; the last one is for all others.
        self.step = np.zeros((len(alphabet) + 1, self.words), dtype=np.uint64)
        self.stay = np.zeros_like(self.step)
        self.start = np.zeros(self.words, dtype=np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        slash = alphabet.index(ord("/"))
        first = 0
        for chars, gaps in parsed:
            self.start[first // 64] |= _bit(first)
            for i, c in enumerate(chars, 1):
                self.step[alphabet.index(ord(c)), (first + i) // 64] |= _bit(first + i)
            for i, gap in gaps.items():
                for k in range(len(alphabet) + 1):
                    if gap == "**" or k != slash:
                        self.stay[k, (first + i) // 64] |= _bit(first + i)
            end = first + len(chars)
            self.ends.append((end // 64, _bit(end)))
            first = end + 1

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text and a column per glob: whether the glob matches the whole text."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found = np.searchsorted(self.alphabet, codes)
        found[found == len(self.alphabet)] = 0
        classes = np.where(self.alphabet[found] == codes, found, len(self.alphabet))
        begins = (np.cumsum(lengths) - lengths)[order]
        reach = -lengths[order]
        state = np.tile(self.start, (len(lengths), 1))
        for at in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(reach, -at, side="left"))  # texts longer than ``at``
            now, read = state[:active], classes[begins[:active] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.step[read]) | (now & self.stay[read])
        out = np.zeros((len(lengths), len(self.ends)), dtype=bool)
        for k, (word, bit) in enumerate(self.ends):
            out[order, k] = (state[:, word] & bit) != 0
        return out


def _bit(position: int) -> np.uint64:
    return np.uint64(1 << (position % 64))


def _parse(glob: str) -> tuple[str, dict[int, str]]:
    """The plain characters of a glob, and the gap that may follow the first ``i`` of them."""
    chars, gaps, i = "", {}, 0
    while i < len(glob):
        if glob[i] == "*":
            run = len(glob[i:]) - len(glob[i:].lstrip("*"))
            gaps[len(chars)] = "**" if run > 1 else "*"
            i += run
        else:
            chars += glob[i]
            i += 1
    return chars, gaps


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    globs: Sequence[UrlGlob] = (),
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Judge every URL: the longest rule that fits, else the first glob that matches, else ``default``.

    Returns the id, ``host``, ``path``, ``rule`` (the address of the rule, else
    NULL), ``verdict`` and ``glob`` (of a deciding glob, else NULL), one row per
    input row; repeated rows are judged alike and other columns are ignored.
    A NULL URL, or one without ``://``, has an empty host and path.
    """
    ranked = [*sorted(rules, key=lambda r: -len(r.address)), *globs]
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def first_match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            hits = automaton.matches(texts.tolist())
            yield pd.Series(np.where(hits.any(axis=1), hits.argmax(axis=1), -1).astype("int32"))

    def of_match(values: list[str | None], otherwise: str | None) -> Column:
        return F.get(F.array(*[F.lit(v).cast("string") for v in [otherwise, *values]]), F.col("_match") + 1)

    url = F.col(url_column)
    return (
        pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
        .withColumn("_match", first_match(F.concat(F.lit("."), "host", "path")))
        .select(
            id_column,
            "host",
            "path",
            of_match([r.address if isinstance(r, UrlRule) else None for r in ranked], None).alias("rule"),
            of_match([r.verdict for r in ranked], default).alias("verdict"),
            of_match([r.glob if isinstance(r, UrlGlob) else None for r in ranked], None).alias("glob"),
        )
    )
