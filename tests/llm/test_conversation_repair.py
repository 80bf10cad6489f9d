"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from trailwin.llm import conversation_repair as cr
from trailwin.llm.conversation_repair import Repair, audit_conversations, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def slow_repair(turns: list[tuple[str, str, str | None]], inserts: int = 2) -> tuple[int, str]:
    """The least cost and ASCII-least audit over all edits with at most ``inserts`` inserted turns in a place."""
    choices = []
    for role, _, fault in turns:
        extra = 5 if fault == "truncated" else 0
        own = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", extra, role[:1] or "-"), ("R", 1 + extra, "u"), ("R", 1 + extra, "a")]
        choices.append(own)
    added = [("I" * n, 5 * n, "".join(r)) for n in range(inserts + 1) for r in product("ua", repeat=n)]
    best = None
    slots = [added, *[x for own in choices for x in (own, added)]]
    partial = {("", 0, "")}
    for slot in slots:
        partial = {(a + x, c + d, r + s) for a, c, r in partial for x, d, s in slot if c + d <= 2 * len(turns)}
    for audit, cost, roles in partial:
        if LEGAL.fullmatch(roles) and (best is None or (cost, audit) < best):
            best = (cost, audit)
    return best


def made_up(rng: random.Random, n: int) -> list[tuple[str, str, str | None]]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(rng.choice(roles), f"t{i}", rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(n)]


def repaired(turns, waiting: int = cr.WAITING_TURNS):
    repair, edits = Repair(waiting), []
    for turn in turns:
        edits += repair.add(*turn)
    cost, rest = repair.finish()
    return cost, edits + rest


def test_repairs_equal_a_search_through_all_edits():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 4, 5):
        for _ in range(40):
            turns = made_up(rng, n)
            cost, edits = repaired(turns)
            assert (cost, "".join(e.letter for e in edits)) == slow_repair(turns), turns
            assert LEGAL.fullmatch("".join(e.role[:1] for e in edits if e.letter != "D"))


def test_final_edits_leave_memory_without_changing_the_repair(monkeypatch):
    rng = random.Random(6)
    for _ in range(20):
        turns = made_up(rng, 300)
        assert repaired(turns, 7) == repaired(turns, 10_000)
    expected = [repaired(turns)]
    # With one hash for all audits, every comparison has to notice the collision.
    monkeypatch.setattr(cr, "_PRIME", 1)
    assert [repaired(turns)] == expected
    repair = Repair()
    for i in range(50_000):
        repair.add(("user", "assistant")[i % 2], "Yes.", None)
    assert len(repair._turns) < 2 * cr.WAITING_TURNS


def test_audit_and_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, None, None, None), (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "user", "Two."),
        (3, 4, "assistant", " \n"),
        (4, 1, "user", "No end"), (4, 2, "assistant", "Good."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS cost", "1 AS place")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hello?\nassistant:Hi.")),
        2: (3, 1, 1, 0, 3, 5, "DKDR", sha("user:One.\nassistant:Two.")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    edits = repair_conversations(turns).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(e)[1:] for e in edits] == [(0, "D", "", ""), (1, "K", "user", "One."), (2, "D", "user", "One."), (3, "R", "assistant", "Two.")]
    assert audit_conversations(turns.limit(0)).count() == 0
