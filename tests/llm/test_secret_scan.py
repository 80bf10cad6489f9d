"""Secret scans on credentials that are made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from trailwin.llm.secret_scan import SecretNetwork, fit_secret_network, fit_texts, scan_secrets

RNG = random.Random(2)
HEX, ALPHANUMERIC = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def made_up(letters: str, n: int) -> str:
    return "".join(RNG.choice(letters) for _ in range(n))


def sentence() -> str:
    words = ["internationalisation", "the", "wörld", "https://example.org/2024/05/some-long-page", "a", "characteristically", "build-2024-release-notes"]
    return " ".join(RNG.choice(words) for _ in range(30))


def test_rules_and_network(spark):
    kinds = [lambda: f'Password = "{made_up(HEX, 18)}"', lambda: "AKIA" + made_up("ABCDEFGHIJ234567", 16), lambda: made_up(HEX, 40)]
    rows = [(i, f"{sentence()} é {kinds[i % 3]()} {sentence()}", "x") for i in range(300)]
    secret = made_up(HEX, 23)
    rows += [
        (900, None, "x"), (901, "", "x"), (902, "token=abc token: abcdef TOKEN:'x.y=z/1'", "x"), (903, f"é {secret} end", "x"),
        (None, "f" * 24, "x"), (904, "ſecret=abcdefgh AKIA123 " + "0" * 23, "x"), (905, "word " * 100_000 + "a" * 24, "x"), (905, "", "x"),
        (906, sentence(), "x"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, findings string")
    found = scan_secrets(documents, fit_secret_network(documents)).collect()
    assert len(found) == len(rows)
    of = {r.doc_id: [tuple(f) for f in r.findings] for r in found if r.doc_id != 905}
    assert of[900] == of[901] == of[904] == of[906] == []
    assert of[902] == [("assign", 10, 23), ("assign", 24, 38)]
    assert of[903] == [("network", 2, 25)]
    assert of[None] == [("hex", 0, 24)]
    assert all(len([f for f in of[i] if f[0] != "network"]) == 1 for i in range(300))
    assert scan_secrets(documents.limit(0), fit_secret_network(documents.limit(0))).collect() == []


def test_secret_late_in_a_long_string(spark):
    # This made-up network knows a secret by five digits in a row.
    filters = np.zeros((5, 40, 16))
    filters[:, 2, 0] = 1
    network = SecretNetwork(filters, np.full(16, -4.0), np.array([20.0] + [0.0] * 15 + [-10.0]), threshold=0.5)
    path = "services/T1/some-long-page/release-notes/characteristically/"
    texts = [f"see {path}12345 end", f"see {path}some-long-page end", f"see {path * 3_000}12345/{path} end"]
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), network).collect()
    assert {r.doc_id: [tuple(f) for f in r.findings] for r in found} == {0: [("network", 4, len(texts[0]) - 4)], 1: [], 2: [("network", 4, len(texts[2]) - 4)]}


def test_one_finding_in_each_text_trains_the_network():
    texts = [f"{sentence()} {made_up(HEX, 40)} {sentence()}" for _ in range(100)]
    high, low = fit_texts(texts).string_scores(f"{made_up(HEX, 40)} characteristically", [(0, 40), (41, 59)])
    assert high > 0.5 > low


def test_keys_of_unseen_kinds_are_found_and_words_are_not():
    texts = [f"{sentence()} token = {made_up(HEX, 30)} {sentence()}" for _ in range(100)]
    network = fit_texts(texts)
    # Kinds that neither the rules nor the made-up training keys have: capital hex digits, and letters without digits 0, 1, 8 and 9.
    for letters, length in (("0123456789ABCDEF", 32), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32), (ALPHANUMERIC, 40), (HEX, 20)):
        found = 0
        for _ in range(100):
            before = f"{sentence()} "
            found += network.string_scores(f"{before}{made_up(letters, length)} {sentence()}", [(len(before), len(before) + length)])[0] >= network.threshold
        assert found >= 90, letters
    words = ["internationalisation", "characteristically", "build-2024-release-notes"]
    for word in words:
        assert network.string_scores(f"the {word} of", [(4, 4 + len(word))])[0] < network.threshold


def test_every_text_with_findings_trains_the_network(spark, monkeypatch):
    from trailwin.llm import secret_scan

    # Made-up keys in 1,500 different texts, some of which occur twice.
    texts = [f"{sentence()} {made_up(HEX, 40)} {i}" for i in range(1_500)]
    documents = spark.createDataFrame([(t,) for t in texts + texts[:100]], "text string")
    used = secret_scan._examples_of(documents, "text")
    assert used.select("key").distinct().count() == len(texts)
    assert used.count() == sum(1 for t in texts for _ in secret_scan.examples(t))
    monkeypatch.setattr(secret_scan, "WINDOWS_PER_TASK", 20_000)
    network = fit_secret_network(documents)
    high, low = network.string_scores(f"{made_up(HEX, 40)} characteristically", [(0, 40), (41, 59)])
    assert high >= network.threshold > low
