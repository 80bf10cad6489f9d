"""Runs of made-up word sequences against a brute force over all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from trailwin.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs, report_runs, text_runs


def slow_lyndon(word: list[int]) -> list[int]:
    def lyndon(w: list[int]) -> bool:
        return all(w < w[i:] for i in range(1, len(w)))

    return [max(k for k in range(1, len(word) - i + 1) if lyndon(word[i : i + k])) for i in range(len(word))]


def slow_runs(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(min_words, min_repeats * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n: int) -> str:
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def sequences() -> list[list[int]]:
    rng = random.Random(4)
    made = [[rng.randrange(k) for _ in range(rng.randrange(1, 60))] for k in (1, 2, 2, 2, 3, 4) for _ in range(40)]
    made += [[ord(c) - 97 for c in fibonacci(n)] for n in (1, 30, 200)]
    made += [[bin(i).count("1") % 2 for i in range(300)]]
    made += [[rng.randrange(3) for _ in range(5)] * 9 + [1, 2] + [0, 1] * 20]
    return made


def ranks(word: list[int]) -> np.ndarray:
    return np.unique(word, return_inverse=True)[1]


def test_grouping_gives_the_longest_lyndon_words():
    for word in sequences():
        if len(word) <= 60:
            assert lyndon_lengths(ranks(word)).tolist() == slow_lyndon(word), word


@pytest.mark.parametrize("min_words, min_repeats", [(2, 2), (6, 3), (24, 3)])
def test_runs_equal_brute_force(min_words, min_repeats):
    for word in sequences():
        expected = slow_runs(word, min_words, min_repeats)
        assert [tuple(r) for r in find_runs(ranks(word), min_words, min_repeats).tolist()] == expected
        text = " ".join(f"w{x}" for x in word).encode()
        found, collapsed = text_runs(text, min_words, min_repeats)
        assert [tuple(r) for r in found.tolist()] == expected
        kept = [w for i, w in enumerate(text.split()) if not any(s + q <= i < s + n for s, n, q in expected)]
        assert collapsed == b" ".join(kept)


def test_several_runs_far_apart_in_a_long_text():
    rng = random.Random(9)
    plain = lambda n: [f"x{rng.randrange(10**6)}" for _ in range(n)]
    words = plain(500) + ["la", "li", "lo"] * 40 + plain(3000) + plain(700) * 4 + plain(90) + ["so"] * 30
    runs, _ = text_runs(" ".join(words).encode())
    assert [tuple(r) for r in runs.tolist()] == slow_runs(words, 24, 3)
    assert len(runs) == 3


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_odd_texts(spark):
    # White space other than ASCII belongs to words; letter case counts.
    texts = [None, "", " \n ", "one two", "ha " * 30 + "end", "é ü " * 24, "Ab ab " * 12 + "\n" + "x y z " * 9, "ha " * 30 + "end"]
    docs = spark.createDataFrame([(i, t, "runs") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: r for r in report_runs(docs).collect()}
    assert [got[i].n_runs for i in range(8)] == [0, 0, 0, 0, 1, 1, 2, 1]
    assert tuple(got[0])[2:] == (None,) * 4 + (sha(""), sha(""))
    assert tuple(got[3])[2:] == (None,) * 4 + (sha(""), sha("one two"))
    assert tuple(got[4])[1:] == tuple(got[7])[1:] == (1, 0, 30, 1, 30000, sha("0,30,1\n"), sha("ha end"))
    assert tuple(got[5])[2:6] == (0, 24, 1, 24000)
    # Two runs of 24 / 2 and 27 / 3 times: the first repeats more often.
    assert tuple(got[6])[2:] == (0, 24, 2, 12000, sha("0,24,2\n24,27,3\n"), sha("Ab ab x y z"))
    assert report_runs(docs.limit(0)).count() == 0


def test_very_long_text(spark):
    docs = spark.createDataFrame([("a b c d e " * 60_000,)], "text string")
    found = docs.select(periodic_runs(docs.text).alias("r")).select("r.*").first()
    assert [tuple(r) for r in found.runs] == [(0, 300_000, 5)] and found.collapsed == "a b c d e"
