"""Deleted lines against a comparison of all runs, on made-up lines."""

from __future__ import annotations

import random

import pyarrow as pa

from trailwin.llm.line_dedup import copied_lines, remove_repeated_lines, remove_repeated_passages, repeated_passages


def brute_force(rows, min_words: int) -> dict:
    """Delete every line inside a run of enough words that also starts earlier."""
    places = [(i, k) for i, text in sorted(rows) for k in range(len(text))]
    lines = dict(rows)
    gone = set()
    for b in range(len(places)):
        for a in range(b):
            (i, x), (j, y) = places[a], places[b]
            n = 0
            while x + n < len(lines[i]) and y + n < len(lines[j]) and lines[i][x + n].lower() == lines[j][y + n].lower():
                n += 1
            if sum(len(line.split()) for line in lines[j][y : y + n]) >= min_words:
                gone |= {(j, y + k) for k in range(n)}
    return {i: [line for k, line in enumerate(text) if (i, k) not in gone] for i, text in rows}


def test_deleted_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choice(["a", "B", "é"]) + str(rng.randint(0, 9)) for _ in range(rng.choice([1, 2, 7]))) for _ in range(9)]
    rows = []
    for i in range(40):
        text = [rng.choice(pool) for _ in range(rng.randint(0, 14))]
        rows.append((i, text if rng.random() < 0.7 or not rows else rng.choice(rows)[1] + text[:2]))
    documents = spark.createDataFrame(
        [(i, rng.choice(["\n", "\r\n", "\n\n"]).join(t), "x", 1) for i, t in rows], "doc_id long, text string, runs string, id int"
    ).repartition(3)
    got = remove_repeated_lines(documents, min_words=12)
    assert got.columns == documents.columns
    assert {r.doc_id: [x for x in r.text.replace("\r", "\n").split("\n") if x] for r in got.collect()} == brute_force(rows, 12)


def test_odd_rows(spark):
    long = "\n".join(f"line {i} of a long text" for i in range(20_000))
    passage = "word " * 60
    rows = [(1, None), (2, ""), (3, long), (4, long + "\nnew"), (None, passage), (5, passage), (5, passage), (6, "own\n" + passage + "\nend"), (7, "word " * 49), (8, "word " * 49)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.text, r.n) for r in remove_repeated_lines(documents, removed="n").collect()), key=lambda r: r[0])
    assert got == [
        (0, passage, 0), (1, None, 0), (2, "", 0), (3, long, 0), (4, "new", 20_000), (5, passage, 0), (5, passage, 0),
        (6, "own\nend", 1), (7, "word " * 49, 0), (8, "word " * 49, 0),
    ]
    assert remove_repeated_lines(documents.limit(0)).collect() == []


def words_left(rows, min_words: int) -> dict:
    """Delete every word inside a run of ``min_words`` words that also starts earlier."""
    seen, left = set(), {}
    for i, text in sorted(rows):
        words, gone = text.split(), set()
        for k in range(len(words) - min_words + 1):
            run = tuple(w.lower() for w in words[k : k + min_words])
            if run in seen:
                gone |= set(range(k, k + min_words))
            seen.add(run)
        left[i] = [w for k, w in enumerate(words) if k not in gone]
    return left


def test_passages_inside_lines_equal_brute_force(spark):
    rng = random.Random(5)

    def words(n: int) -> list[str]:
        return [rng.choice(["a", "B", "é"]) + str(rng.randint(0, 99)) for _ in range(n)]

    pool = [words(rng.choice([11, 12, 13, 30, 90])) for _ in range(12)] + [["x"] * 30, ["x", "y", "z"] * 9]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts += [words(rng.randint(0, 9)), rng.choice(pool)[rng.randint(0, 3) :][: rng.choice([12, 14, 40, 90])]]
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", "\n", "\r\n"]) for part in parts for w in part)))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(documents, min_words=12).collect()}
    assert got == words_left(rows, 12)
    assert sum(map(len, got.values())) < sum(len(t.split()) for _, t in rows)


def test_passage_in_the_middle_of_lines(spark):
    passage = " ".join(f"word{k}" for k in range(55))
    rows = [(1, f"One {passage} end."), (2, f"Other text, {passage} more.\nLast"), (3, f"first\n{passage}\nlast"), (4, None), (None, passage), (5, ""), (6, f"up to {passage}\nnext")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), removed="n").collect()
    assert {r.doc_id: (r.text, r.n) for r in got} == {
        1: (rows[0][1], 0), 2: ("Other text, more.\nLast", 1), 3: ("first\nlast", 1), 4: (None, 0), None: (passage, 0), 5: ("", 0), 6: ("up to\nnext", 1),
    }


def test_runs_that_overlap_or_touch_are_joined():
    from trailwin.llm.line_dedup import _joined

    rows = [[(60, 110), (0, 50), (10, 55), (12, 20)], [], [(0, 50), (50, 70), (71, 90)], [(5, 9)]]
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    runs = pa.array([[{"first": a, "last": b} for a, b in row] for row in rows], kind)
    assert [[tuple(x.values()) for x in row] for row in _joined(runs).to_pylist()] == [[(0, 55), (60, 110)], [], [(0, 70), (71, 90)], [(5, 9)]]


def test_intervals_of_the_suffix_array_may_span_partitions(spark):
    # Suffix 7 stands in 3,000 texts, so its interval covers many partitions; text 1 holds it twice.
    # Text 5000 copies two suffixes in a row from text 1 and one from text 4000.
    rows = [(i, 0, 10, 60, 7) for i in range(1, 3001)] + [(1, 0, 10, 60, 7), (1, 0, 90, 140, 7), (1, 0, 20, 75, 8), (4000, 0, 0, 50, 9)]
    rows += [(5000, 0, 110, 160, 7), (5000, 0, 120, 175, 8), (5000, 0, 160, 210, 9), (5001, 0, 0, 50, 10)]
    suffixes = spark.createDataFrame(rows, "id long, key long, first int, last int, name long").repartition(5)
    got = {r.id: sorted((c["first"], c["last"]) for c in r.copied) for r in copied_lines(suffixes).collect()}
    assert got.pop(1) == [(90, 140)]
    last = got.pop(5000)
    assert (last[0][0], max(b for a, b in last if a < 160), last[-1]) == (110, 175, (160, 210))
    assert got == {i: [(10, 60)] for i in range(2, 3001)}


def test_sentences_copied_from_several_texts_equal_brute_force(spark):
    rng = random.Random(11)
    pool = [" ".join(f"{rng.choice('abC')}{rng.randint(0, 99)}" for _ in range(rng.choice([1, 3, 5, 8, 20]))) + rng.choice([".", "!", "?", "\n", ""]) for _ in range(60)]
    rows = []
    for i in range(60):
        text = [rng.choice(pool) for _ in range(rng.randint(0, 6))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, 50)
            text += pool[at : at + rng.randint(1, 9)]
        rows.append((i, " ".join(text)))
    got = {r.doc_id: r.text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), min_words=12).collect()}
    assert got == words_left(rows, 12)


def test_runs_from_many_sources_stay_in_one_row_per_text(spark):
    # Made-up near copies: each text takes its sentences from other texts, so its copied runs have many sources.
    rng = random.Random(12)
    variants = [[" ".join(f"s{k}v{v}w{n}" for n in range(6)) + "." for v in range(4)] for k in range(20)]
    rows = [(i, " ".join(rng.choice(v) for v in variants)) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_passages(documents, "doc_id", "text", 12)
    assert "inline(copied" not in found._jdf.queryExecution().toString()
    assert found.count() == found.select("id").distinct().count()
    assert {r.doc_id: r.text.split() for r in remove_repeated_passages(documents, min_words=12).collect()} == words_left(rows, 12)
