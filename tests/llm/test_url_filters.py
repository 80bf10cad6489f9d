"""URL rules against regular expressions, on made-up addresses."""

from __future__ import annotations

import random
import re

from trailwin.llm.url_filters import ALLOW, BLOCK, GlobAutomaton, UrlGlob, UrlRule, judge_urls


def as_regex(glob: str) -> str:
    parts = re.split(r"(\*+)", glob)
    return "".join(".*" if p.startswith("**") else "[^/]*" if p == "*" else re.escape(p) for p in parts)


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    globs = ["".join(rng.choice(["a", "b", "/", ".", "é", "*", "**"]) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/.éx") for _ in range(rng.randint(0, 12))) for _ in range(300)] + ["", "a" * 3000]
    found = GlobAutomaton(globs).matches(texts)
    for i, text in enumerate(texts):
        for k, glob in enumerate(globs):
            assert found[i, k] == bool(re.fullmatch(as_regex(glob), text, re.S)), (glob, text)


def test_rules_globs_and_odd_urls(spark):
    rules = [UrlRule(BLOCK, "net/"), UrlRule(ALLOW, "example.net/en/")]
    rows = [
        (1, "http://A.Example.NET/en/x?q=1"), (2, "http://example.net/de"), (3, "http://notexample.net/en/"),
        (4, "http://example.org/a.net/"), (5, None), (6, "no scheme"), (7, "http://net#x"), (8, "ftp://spam-x.org/é/"),
        (None, "http://net/"), (1, "http://A.Example.NET/en/x?q=1"), (9, "http://x.org/" + "a" * 50_000),
    ]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, host string")
    got = {(r.page_id, r.host, r.path[:20], r.rule, r.verdict, r.glob) for r in judge_urls(pages, rules, [UrlGlob(BLOCK, "*.spam-**")]).collect()}
    assert got == {
        (1, "a.example.net", "/en/x", "example.net/en/", ALLOW, None),
        (2, "example.net", "/de", "net/", BLOCK, None),
        (3, "notexample.net", "/en/", "net/", BLOCK, None),
        (4, "example.org", "/a.net/", None, ALLOW, None),
        (5, "", "", None, ALLOW, None),
        (6, "", "", None, ALLOW, None),
        (7, "net", "", None, ALLOW, None),
        (8, "spam-x.org", "/é/", None, BLOCK, "*.spam-**"),
        (None, "net", "/", "net/", BLOCK, None),
        (9, "x.org", "/" + "a" * 19, None, ALLOW, None),
    }
    assert judge_urls(pages.limit(0), rules).collect() == []
