"""Conversation repair: the cheapest edits that make the turns of a chat alternate.

A repaired conversation has no turns, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Each turn is kept (K), gets another role
(R) or is deleted (D), and empty turns may be inserted (I). Blank and repeated turns
have to go; a turn that breaks off costs extra if it stays.

Dynamic programming over the turns keeps, for each role that may come next, the least
cost and its audit: the letters of the edits in order. Audits are linked nodes, so
those with a common beginning share it. Of equally cheap audits the first in ASCII
order wins. It is found through the longest common prefix: each node has a rolling hash
of its audit and links to its ancestors 1, 2, 4, ... edits back, and the last ancestors
with equal hashes are checked to be the same node.

Conversations are dealt out by their id and read turn by turn in order. Edits on which
all open audits agree are final and leave memory with their texts, so a conversation
may be far longer than memory; only a 16-byte digest of each turn stays, to find
repeats.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs; keeping a turn costs nothing.
REROLE_COST, DELETE_COST, INSERT_COST = 1, 2, 5
#: What a turn that breaks off costs if it isn't deleted.
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_WHITE_SPACE = "\t\n\v\f\r "

# What the turns so far end with.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = ("su", "ua", "au")

#: Final edits leave memory each time so many turns are waiting.
WAITING_TURNS = 1024
_BASE, _PRIME = 1_000_003, (1 << 61) - 1

AUDIT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


class Edit(NamedTuple):
    """An edit with the role and text of the turn after it (of a deleted turn, as it was)."""

    letter: str
    role: str
    text: str


class _Node:
    """The last edit of an audit. ``ups[k]`` is the node ``2**k`` edits back."""

    __slots__ = ("letter", "depth", "digest", "ups")

    def __init__(self, parent: _Node | None = None, letter: str = "") -> None:
        self.letter, self.depth, self.digest, self.ups = letter, 0, 0, []
        if parent:
            self.depth, self.digest = parent.depth + 1, (parent.digest * _BASE + ord(letter)) % _PRIME
            self.ups.append(parent)
            while len(self.ups[-1].ups) >= len(self.ups):
                self.ups.append(self.ups[-1].ups[len(self.ups) - 1])

    def at(self, depth: int) -> _Node:
        node = self
        while node.depth > depth:
            node = node.ups[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self, root: _Node) -> str:
        found, node = [], self
        while node is not root:
            found.append(node.letter)
            node = node.ups[0]
        return "".join(reversed(found))


def _meeting(a: _Node, b: _Node) -> _Node:
    """The last node that two audits share."""
    a, b = a.at(b.depth), b.at(a.depth)
    while a is not b:
        k = max((k for k in range(len(a.ups)) if a.ups[k] is not b.ups[k]), default=0)
        a, b = a.ups[k], b.ups[k]
    return a


def _is_before(a: _Node, b: _Node, root: _Node) -> bool:
    """Whether the audit that ends in ``a`` is ASCII-less than that of ``b``."""
    x, y = a.at(b.depth), b.at(a.depth)
    if x is y:
        return a.depth < b.depth
    if x.digest != y.digest:
        for k in reversed(range(len(x.ups))):
            if k < len(x.ups) and x.ups[k].digest != y.ups[k].digest:
                x, y = x.ups[k], y.ups[k]
        if x.ups[0] is y.ups[0]:
            return x.letter < y.letter
    # Two hashes are equal by chance only: equal edits are one node.
    return a.letters(root) < b.letters(root)


class Repair:
    """The cheapest repair of one conversation whose turns are added in order."""

    def __init__(self, waiting_turns: int = WAITING_TURNS) -> None:
        self._waiting_turns = waiting_turns
        self._root = _Node()
        self._last = _START
        self._turns: deque[tuple[str, str]] = deque()
        self._open: dict[int, tuple[int, _Node]] = {_START: (0, self._root)}
        self._insert()

    def _offer(self, state: int, cost: int, parent: _Node, letter: str) -> None:
        """Keep the audit that adds an edit to ``parent`` if none that leads to ``state`` is better."""
        known = self._open.get(state)
        if known is None or cost <= known[0]:
            node = _Node(parent, letter)
            if known is None or cost < known[0] or _is_before(node, known[1], self._root):
                self._open[state] = (cost, node)

    def _insert(self) -> None:
        """Insert turns where that is cheapest, and give up hopeless audits."""
        for state in (_START, _SYSTEM, _ASSISTANT):
            if state in self._open:
                cost, node = self._open[state]
                self._offer(_USER, cost + INSERT_COST, node, INSERT)
        cost, node = self._open[_USER]
        self._offer(_ASSISTANT, cost + INSERT_COST, node, INSERT)
        # What can follow the start or a system turn can follow an assistant turn, once a system turn in it is deleted.
        most = self._open[_ASSISTANT][0] + DELETE_COST
        self._open = {s: x for s, x in self._open.items() if x[0] <= most or s in _ROLES}

    def add(self, role: str, text: str, fault: str | None) -> list[Edit]:
        """Add a turn; returns the edits that have become final."""
        self._turns.append((role, text))
        before, self._open = self._open, {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, node) in before.items():
            self._offer(state, cost + DELETE_COST, node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            following = _ASSISTANT if state == _USER else _USER
            if state == _START and role[:1] == "s":
                self._offer(_SYSTEM, cost + extra, node, KEEP)
            if role[:1] == _ROLES[following][0]:
                self._offer(following, cost + extra, node, KEEP)
            else:
                self._offer(following, cost + extra + REROLE_COST, node, REROLE)
        self._insert()
        return self._settle() if len(self._turns) % self._waiting_turns == 0 else []

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of the repair, and the edits not returned so far."""
        ends = [self._open[state] for state in (_START, _ASSISTANT) if state in self._open]
        cost, node = ends[0]
        for other, end in ends[1:]:
            if other < cost or other == cost and _is_before(end, node, self._root):
                cost, node = other, end
        return cost, self._apply(node.letters(self._root))

    def _settle(self) -> list[Edit]:
        """Take out the edits that all open audits share."""
        shared = reduce(_meeting, [node for _, node in self._open.values()])
        edits = self._apply(shared.letters(self._root))
        self._root = _Node()
        copies = {shared: self._root}
        for state, (cost, node) in self._open.items():
            path = []
            while node not in copies:
                path.append(node)
                node = node.ups[0]
            for old in reversed(path):
                copies[old] = node = _Node(copies[node], old.letter)
                node = old
            self._open[state] = (cost, copies[node])
        return edits

    def _apply(self, letters: str) -> list[Edit]:
        edits = []
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self._turns.popleft()
            if letter != DELETE:
                following = _ASSISTANT if self._last == _USER else _USER
                if letter != KEEP:
                    role = _ROLES[following]
                self._last = _SYSTEM if role[:1] == "s" else following
            edits.append(Edit(letter, role, text))
        return edits


class _Conversation:
    """Counts the faults of one conversation while its turns are repaired."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(AUDIT_COLUMNS, 0)
        self._seen: set[bytes] = set()
        self._first = self._turn = None
        self._distinct, self._role = 0, None

    def fault(self, turn: int | None, role: str, text: str) -> str | None:
        """The first fault of a turn, after counting it."""
        if turn is not None and turn != self._turn:
            self._first = turn if self._first is None else self._first
            self._turn, self._distinct = turn, self._distinct + 1
            self.counts["gaps"] = turn - self._first + 1 - self._distinct
        if self._role is not None and self._role + role[:1] not in _LEGAL_PAIRS:
            self.counts["illegal"] += 1
        self._role = role[:1]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        content = text.strip(_WHITE_SPACE)
        found = BLANK if not content else DUPLICATE if digest in self._seen else TRUNCATED if content[-1] not in ".!?" else None
        self._seen.add(digest)
        if found:
            self.counts[found] += 1
        return found

    def edits(self, turns: Iterable[tuple[Any, int | None, str | None, str | None]]) -> Iterator[Edit]:
        repair = Repair()
        for _, turn, role, text in turns:
            role, text = role or "", text or ""
            yield from repair.add(role, text, self.fault(turn, role, text))
        self.counts["cost"], rest = repair.finish()
        yield from rest


def _in_order(turns: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """Each conversation whole in one partition, its turns in order."""
    conversation, turn, role, text = columns
    order = [F.col(c).asc_nulls_first() for c in (conversation, turn, role, text)]
    return turns.select(*columns).repartition(conversation).sortWithinPartitions(*order)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting = []
    if waiting:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def repair_conversations(turns: DataFrame, columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text")) -> DataFrame:
    """The edits of every conversation in order, one row each.

    Turns are taken by number (NULL first), then role and text; a NULL role or text
    counts as empty. Returns the conversation's id, ``place`` from 0, ``edit`` and the
    ``role`` and ``text`` after it; those of deleted turns are as they were.
    """
    kind = turns.schema[columns[0]].dataType.simpleString()

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", "place", "edit", "role", "text"]

        def rows(first: pa.RecordBatch) -> Iterator[tuple]:
            for key, group in groupby(_rows(_chain(first, batches)), key=lambda row: row[0]):
                for place, edit in enumerate(_Conversation().edits(group)):
                    yield (key, place, *edit)

        for first in batches:
            types = [first.schema.types[0], pa.int64(), pa.string(), pa.string(), pa.string()]
            yield from _batches(rows(first), pa.schema(list(zip(names, types))))

    out = _in_order(turns, columns).mapInArrow(edited, f"conversation {kind}, place bigint, edit string, role string, text string")
    return out.withColumnRenamed("conversation", columns[0])


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def audit_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """One row per conversation: its faults, and the cost, audit and digest of its repair.

    Turns are taken as in :func:`repair_conversations`. ``gaps`` counts the turn numbers
    missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count each turn by its first fault, ``illegal`` neighbours whose roles don't follow
    each other. ``repaired_sha256`` is of the repaired turns, ``role:text`` in lines.
    ``conversations`` lists ids; those without turns get zeros and an empty audit.
    """
    kind = turns.schema[columns[0]].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in AUDIT_COLUMNS)

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(first: pa.RecordBatch) -> Iterator[tuple]:
            for key, group in groupby(_rows(_chain(first, batches)), key=lambda row: row[0]):
                conversation, letters, digest, line_end = _Conversation(), [], hashlib.sha256(), ""
                for letter, role, text in conversation.edits(group):
                    letters.append(letter)
                    if letter != DELETE:
                        digest.update(f"{line_end}{role}:{text}".encode())
                        line_end = "\n"
                yield (key, *conversation.counts.values(), "".join(letters), digest.hexdigest())

        for first in batches:
            fields = [("conversation", first.schema.types[0]), *[(name, pa.int64()) for name in AUDIT_COLUMNS]]
            yield from _batches(rows(first), pa.schema([*fields, ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    out = _in_order(turns, columns).mapInArrow(audited, f"conversation {kind}, {counts}, audit string, repaired_sha256 string")
    out = out.withColumnRenamed("conversation", columns[0])
    if conversations is None:
        return out
    empty = {name: 0 for name in AUDIT_COLUMNS} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select(columns[0]).distinct().join(out, columns[0], "left").fillna(empty)
