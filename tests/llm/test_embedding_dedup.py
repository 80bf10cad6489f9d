"""Linked vectors against all cosines, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from trailwin.llm import embedding_dedup
from trailwin.llm.embedding_dedup import near_vectors


@pytest.mark.parametrize("block", [2000, 7])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    near = np.repeat(rng.normal(size=(20, 16)), 12, axis=0)
    vectors = np.concatenate([vectors, near + 0.12 * rng.normal(size=near.shape), vectors[:5], np.repeat(vectors[7:8], 40, axis=0)])
    rows = [(i * 2, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    rows += [(5001 + 2 * i, v, 0) for i, v in enumerate(bad)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()}
    assert len(got) == len(rows)
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in got.items() if i % 2)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    expected = linked.sum(axis=1) - 1
    found = np.array([got[2 * i].n_links for i in range(len(vectors))])
    assert (found <= expected).all() and found.sum() >= 0.97 * expected.sum()
    assert got[2 * 7].n_links >= 40 and got[2 * (len(vectors) - 1)].component_id == 14
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
