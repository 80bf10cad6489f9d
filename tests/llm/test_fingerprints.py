"""Fingerprints of edited texts, and each document's next one, on made-up texts."""

from __future__ import annotations

import hashlib
import random

from trailwin.llm.fingerprints import _edit_distance, fingerprint, fingerprint_documents, likeness


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 70))) for _ in range(2))
        assert _edit_distance(a, b) == plain_distance(a, b)


def test_next_documents_and_likeness(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(900)]
    rows = [(i * 7, " ".join(rng.choice(words) for _ in range(rng.randint(60, 900)))) for i in range(120)]
    rows += [(1, None), (2, ""), (3, "ab"), (3, "abcdefgh"), (3, "abcdefgh"), (None, "at the end"), (900, " ".join(words) * 40)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, range string").repartition(5)
    got = fingerprint_documents(documents).collect()
    texts = [(i, t or "") for i, t in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))]
    expected = []
    for k, (i, text) in enumerate(texts):
        following = texts[(k + 1) % len(texts)][1]
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text), fingerprint(edited), likeness(fingerprint(text), fingerprint(following))))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint, r.near_next) for r in got), key=str) == sorted(expected, key=str)
    long = [r for r in got if r.n_chars > 300]
    assert min(r.near_edited for r in long) > 0.4 and max(r.near_next for r in long) < 0.3
    assert fingerprint_documents(documents.limit(0)).collect() == []
    assert fingerprint_documents(documents.where("doc_id = 2")).count() == 1
