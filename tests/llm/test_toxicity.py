"""The toxicity model against brute force and held-out texts, all made up for these tests."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa

from trailwin.llm.toxicity import Chains, ToxicityModel, _forward_backward, fit_texts, fit_toxicity, score_toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    model = ToxicityModel(rng.normal(size=50), rng.normal(size=(2, 2)))
    features = rng.integers(0, 50, size=(11, 3))
    firsts = np.array([0, 1, 1, 6, 11])
    p, pairs = _forward_backward(model, Chains(features, firsts))
    expected, both = np.zeros(11), np.zeros((2, 2))
    for first, last in itertools.pairwise(firsts):
        paths = list(itertools.product((0, 1), repeat=last - first))
        weights = []
        for path in paths:
            total = sum(model.weights[features[first + i]].sum() * y for i, y in enumerate(path))
            total += sum(model.steps[a, b] for a, b in itertools.pairwise((0, *path)))
            weights.append(np.exp(total))
        for path, weight in zip(paths, np.array(weights) / sum(weights), strict=True):
            expected[first:last] += weight * np.array(path)
            for a, b in itertools.pairwise(path):
                both[a, b] += weight
    np.testing.assert_allclose(p, expected, rtol=1e-9)
    np.testing.assert_allclose(pairs, both, rtol=1e-9)


def made_up(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Random words; a third of the texts also holds a stem that stands for an insult."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdeé"), size=k)) for k in rng.integers(1, 8, size=300)]
    texts, toxic = [], rng.random(n) < 0.3
    for bad in toxic:
        text = list(rng.choice(words, size=rng.integers(5, 60)))
        for _ in range(2 * bad):
            text.insert(rng.integers(len(text)), rng.choice(["Grumpf", "snorkz"]) + "".join(rng.choice(list("abé"), size=2)))
        texts.append(" ".join(text) + ".")
    return texts, toxic


def test_held_out_texts_and_spans():
    texts, toxic = made_up(600, 1)
    model = fit_texts(pd.Series(texts), toxic)
    more, truth = made_up(300, 2)
    found = model.score(pa.array(more)).to_pylist()
    assert np.mean((np.array([f["score"] for f in found]) >= 0.7) == truth) > 0.97
    marked = [text[s["start"] : s["end"]].lower() for text, f in zip(more, found, strict=True) for s in f["spans"]]
    assert marked and np.mean([m.startswith(("grumpf", "snorkz")) for m in marked]) > 0.97


def test_odd_rows(spark):
    texts, toxic = made_up(300, 3)
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)]
    rows += [(900, None, None, None), (901, "", None, None), (None, "grumpfab", None, None), (902, "word " * 200_000 + "grumpfab", "y", 0.1)]
    rows += [(0, texts[0], "x", 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(None, 1), (5, None), (900, 0)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    found = score_toxicity(documents, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[900] == scores[901] == 0 and scores[None] > 0.7 and scores[902] > 0.7
    assert score_toxicity(documents.limit(0), model).collect() == []
    untrained = fit_toxicity(documents, labels.limit(0))
    assert all(r.score < 0.1 for r in score_toxicity(documents, untrained).collect())
