"""Near-duplicate groups against all pairs compared, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark import SparkContext

from trailwin.llm import jaccard_join
from trailwin.llm.bit_tables import ID_BITS, probably_among
from trailwin.llm.graphs import connected_components
from trailwin.llm.jaccard_join import near_duplicates, one_of_each_group


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows) -> dict:
    sets = {i: shingles(t) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("members", "costly"), [(2000, 24), (5, 4)])
def test_groups_equal_brute_force(spark, monkeypatch, members, costly):
    monkeypatch.setattr(jaccard_join, "CLUSTER_MEMBERS", members)
    monkeypatch.setattr(jaccard_join, "COSTLY_DOCUMENTS", costly)
    rng = random.Random(4)
    word = lambda: rng.choice("ab") + str(rng.randint(0, 400))  # a made-up word
    passage = [word() for _ in range(25)]
    texts = [None, "", " \n", "One", "one", "two words", "TWO  words", "é a b c", "É a b c"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 25)):
            copy = base.copy()
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: rng.randint(len(copy) * 3 // 4, len(copy))] if rng.random() < 0.3 else copy))
    texts += [" ".join([word() for _ in range(rng.randint(3, 60))] + passage) for _ in range(60)]
    texts += [" ".join(passage)] * 30 + ["long " * 60_000]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([(*r, 1) for r in rows] + [(None, texts[0], 1)], "doc_id long, text string, n long").repartition(4)
    got = near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == brute_force(rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_repeated_rows_and_no_rows(spark):
    text = "a b c d e f g"
    documents = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "x")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates(documents).collect()) == [(1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 1, 3)]
    assert near_duplicates(documents.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_one_of_each_group_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", 3)
    texts = [f"one text that stands here {i % 20} times with other words {i % 20}" for i in range(60)]
    documents = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    kept = [r.doc_id for r in one_of_each_group(documents).collect()]
    assert sorted(i for i in kept if i is not None) == list(range(20)) and kept.count(None) == 1


def test_what_tasks_receive_does_not_grow_with_the_ids(spark, monkeypatch):
    sent = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(value.nbytes) or broadcast(self, value))
    rows = spark.range(-100_000, 100_000).selectExpr("id * 1234567891 AS id", "'x' AS text")
    for step in (50_000, 2):
        ids = rows.where(f"id % {step} = 0").select("id")
        found = probably_among(rows, ids)
        assert found.join(ids, "id").count() == ids.count() <= found.count() <= ids.count() + 2_000
    assert sent == [ID_BITS // 8] * 2


def test_candidates_of_a_common_token_come_in_small_blocks():
    n = 2_500
    blocks = [len(home) for home, _, _ in jaccard_join._candidates(np.ones(n, np.uint64), np.full(n, 40, np.int32), np.arange(n, dtype=np.uint32))]
    assert sum(blocks) == n * (n - 1) // 2
    assert max(blocks) < 200_000
