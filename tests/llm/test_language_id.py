"""Language identification: held-out accuracy, and odd texts made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailwin.llm import language_id as li
from trailwin.llm.jobs import document_languages


def test_held_out_documents_are_recognised(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, mid_dir).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 0.25 * len(rows)
    assert sum(r.lang_pred == r.lang for r in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r.score <= 1 for r in rows)


SAMPLES = {
    "en": "the house and the garden with all of their old trees",
    "de": "das haus und der garten mit allen seinen alten baeumen",
    "nl": "het huis en de tuin met al zijn oude bomen",
    "fr": "la maison et le jardin avec tous ses vieux arbres",
    "es": "la casa y el jardin con todos sus viejos arboles",
    "xx": "zuq zuqa paxo paxoq wuzu wuzuq qopax",
}


def made_up() -> tuple[list[str], list[str]]:
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for label, words in SAMPLES.items():
        for _ in range(30):
            texts.append(" ".join(rng.choice(words.split(), 25)))
            labels.append(label)
    return texts, labels


def test_families_of_several_and_of_one_language():
    model = li.fit_texts(*made_up())
    assert [list(v.classes) for v in model.languages] == [["de", "en", "nl"], ["es", "fr"], ["xx"]]
    found = model.predict(pa.array(list(SAMPLES.values())))
    assert [x["language"] for x in found.to_pylist()] == list(SAMPLES)


def test_votes_equal_margins_of_single_texts():
    model = li.fit_texts(*made_up())
    texts = ["", "a", "the", *SAMPLES.values(), "Z" * 300_000]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    best, least = model.families.vote(data, offsets)
    for i, text in enumerate(texts):
        own = {}
        for pair, (weights, constant) in model.families.machines.items():
            own[pair] = constant
            if len(text) >= 2:
                places, values = li._frequencies(text.encode())
                own[pair] += weights.ravel()[places] @ values
        wins = [min(m if a == best[i] else -m for (a, b), m in own.items() if best[i] in (a, b))]
        assert np.isclose(wins[0], least[i], atol=1e-4)


def test_odd_texts_and_tables(spark):
    texts, labels = made_up()
    rows = [(i, t, x) for i, (t, x) in enumerate(zip(texts, labels))] + [(900, None, "en"), (901, "the garden", None), (902, "", "de"), (902, "", "de")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS found", "2 AS language", "3 AS place")
    model = li.fit_languages(documents, per_language=10)
    asked = [(1, None), (2, ""), (3, "12 + 34 = !"), (4, "The Garden and the trees"), (4, "The Garden and the trees"), (5, "x"), (6, "vieux arbres " * 80_000)]
    got = li.identify_languages(spark.createDataFrame(asked, "doc_id int, text string"), model).collect()
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "en", "en"] and got[6].lang_pred == "fr"
    assert [r.score for r in got[:3]] == [0, 0, 0] and got[3] == got[4]
    nothing = li.fit_languages(documents.limit(0))
    assert li.identify_languages(documents, nothing).select("lang_pred").distinct().collect()[0][0] == "und"
    assert li.identify_languages(documents.limit(0), model).count() == 0
