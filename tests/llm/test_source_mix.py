"""Source targets and systematic sampling against a plain Python version, on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from trailwin.llm.source_mix import MOST_COPIES, SHARE, WEIGHTS, mix_sources


def expected_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left, open_sources = {}, SHARE * sum(sizes.values()), set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if MOST_COPIES * sizes[s] < level * weight[s]}
        for s in full or open_sources:
            target[s] = MOST_COPIES * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        source = rng.choice(["hot"] * 8 + ["a", "é", "Z", "", None, "b", "c"])
        text = " \t".join(["wörd"] * rng.choice([0, 1, 5, 30, 200])) if rng.random() > 0.02 else None
        rows.append((i if rng.random() > 0.01 else None, source, text, i, "kept"))
    rows += [(1, "a", "same row", 0, "kept")] * 40
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size long, mix string")
    got = mix_sources(documents, result="_mix")
    assert got.columns == [*documents.columns, "_mix"]
    found = got.collect()
    assert len(found) == len(rows) and {r.mix for r in found} == {"kept"}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r._mix.size == len((r.text or "").split()) and 0 <= r._mix.copies <= MOST_COPIES
        sizes[r.source] += r._mix.size
        taken[r.source] += r._mix.size * r._mix.copies
        target[r.source] = r._mix.target
    assert target == pytest.approx(expected_targets(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 2 * 200, source
    again = mix_sources(documents.repartition(5), result="_mix")
    assert sorted((r._mix.size, r._mix.copies, str((r.doc_id, r.source))) for r in again.collect()) == sorted(
        (r._mix.size, r._mix.copies, str((r.doc_id, r.source))) for r in found
    )


def test_no_words_and_no_rows(spark):
    documents = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [r.mix.target for r in mix_sources(documents).collect()] == [0, 0]
    assert mix_sources(documents.limit(0)).collect() == []
