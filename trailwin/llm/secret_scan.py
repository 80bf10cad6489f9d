"""Secret scans: fixed rules, and a small character network for what they miss.

Rules find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other long string of letters and digits is a candidate: a
convolutional network in numpy reads it with the characters around it, a longer
one in overlapping windows, of which the highest score counts. It is
trained on the findings of the rules against other strings, with the surroundings
hidden in half of the examples, so that a secret is also known by its own look. Its threshold
is the highest one that keeps ``MIN_RECALL`` of the findings held back from
training.

All texts with findings take part. Their examples are dealt over tasks; in each round every
task trains on its own share from the same start, and the networks are averaged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.sources.tables import ensure_checkpoint_dir

#: Kinds of findings, in the order in which equal starts are listed; ``network`` comes from the model.
KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Every access key and hexadecimal finding lies in such a string.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Share of known findings, held back from training, that the threshold must keep.
MIN_RECALL = 0.98

_BEFORE, _INSIDE, _AFTER, _WIDTH, _FILTERS = 16, 40, 8, 5, 16
#: Characters from one window of a longer string to the next.
_STEP = 20
#: Windows that are scored at a time (about 8 kB each).
_AT_ONCE = 2_000
_CLASSES = 40
#: Rounds of training, the fewest steps of a task in each, and the windows of one step.
_ROUNDS, _STEPS, _BATCH = 3, 50, 4_096
#: Windows that one task trains on, about; more data makes more tasks.
WINDOWS_PER_TASK = 100_000
#: Steps of the logit in which scores are counted to find the threshold.
_PER_LOGIT = 100


def _character_classes() -> np.ndarray:
    """Classes of characters by code: digits, letters by case and a few groups, and signs one by one."""
    classes = np.full(128, 1)
    for first, characters in ((2, "0123456789"), (3, "abcdef"), (4, "ghijklmnopqrstuvwxyz"), (5, "ABCDEF"), (6, "GHIJKLMNOPQRSTUVWXYZ")):
        classes[[ord(c) for c in characters]] = first
    for k, c in enumerate(" \n.,:;=+-/_@\"'()<>&?#%", 7):
        classes[ord(c)] = k
    return classes


_CLASS_OF = _character_classes()


def rule_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the rules' findings, in code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if LONG_STRING.search(text):
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], f[2]))


def candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Long strings with a letter and a digit that no rule has found."""
    return [
        m.span() for m in LONG_STRING.finditer(text)
        if re.search(r"\d", m[0], re.ASCII) and re.search(r"[A-Za-z]", m[0]) and not any(a < m.end() and m.start() < b for a, b, _ in found)
    ]


def _window(text: str, start: int, end: int) -> np.ndarray:
    """Classes of the characters before, in and after a piece of a string; 0 stands for none."""
    parts = (text[max(0, start - _BEFORE) : start].rjust(_BEFORE, "\0"), text[start:end].ljust(_INSIDE, "\0"), text[end : end + _AFTER].ljust(_AFTER, "\0"))
    codes = np.array([ord(c) for c in "".join(parts)])
    return np.where(codes == 0, 0, np.where(codes < 128, _CLASS_OF[np.minimum(codes, 127)], _CLASSES - 1))


def _windows(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """Overlapping windows along a whole string, the last one up to its end."""
    last = max(start, end - _INSIDE)
    for at in [*range(start, last, _STEP), last]:
        yield _window(text, at, min(end, at + _INSIDE))


#: Letters of the made-up keys that stand in for ordinary strings in training. Keys of the last kind only help to set the threshold.
KEY_LETTERS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "0123456789ABCDEF",
)
#: Made-up keys for each text, and their shortest and greatest length.
MADE_UP_KEYS, KEY_LENGTHS = 6, (16, 48)


@dataclass
class SecretNetwork:
    """One convolution, the maximum over the window, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    threshold: float = 1.0

    def _hidden(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = windows.shape[1] - _WIDTH + 1
        out = self.bias + sum(self.filters[k][windows[:, k : k + steps]] for k in range(_WIDTH))
        at = out.argmax(axis=1)
        return np.maximum(np.take_along_axis(out, at[:, None], 1)[:, 0], 0), at

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Log odds of each window holding a secret."""
        if not len(windows):
            return np.zeros(0)
        return np.clip(self._hidden(windows)[0] @ self.weights[:-1] + self.weights[-1], -40, 40)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each window holding a secret."""
        return 1 / (1 + np.exp(-self.logits(windows)))

    def string_scores(self, text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        """The highest score of any window of each string."""
        out = np.zeros(len(spans))
        windows = ((k, w) for k, (a, b) in enumerate(spans) for w in _windows(text, a, b))
        while some := list(islice(windows, _AT_ONCE)):
            np.maximum.at(out, [k for k, _ in some], self.scores(np.stack([w for _, w in some])))
        return out

    def train(self, windows: np.ndarray, labels: np.ndarray, shares: np.ndarray, steps: int = _STEPS, rate: float = 0.03) -> None:
        """Fit by Adam in at least ``steps`` steps, which take all examples in turn; ``shares`` are their weights, 1 on average."""
        values = [self.filters, self.bias, self.weights]
        means, spreads = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        parts = -(-len(windows) // _BATCH)
        order = np.random.default_rng(5).permutation(len(windows))
        for t in range(1, parts * -(-steps // parts) + 1):
            some = order[t % parts :: parts]
            seen = windows[some].astype(np.int64)
            hidden, at = self._hidden(seen)
            odds = np.clip(hidden @ self.weights[:-1] + self.weights[-1], -40, 40)
            error = (1 / (1 + np.exp(-odds)) - labels[some]) * shares[some] / len(some)
            back = error[:, None] * self.weights[:-1] * (hidden > 0)
            filters = np.zeros_like(self.filters)
            for k in range(_WIDTH):
                np.add.at(filters[k], (np.take_along_axis(seen, at + k, 1), np.arange(_FILTERS)[None]), back)
            slopes = [filters + 1e-4 * self.filters, back.sum(axis=0), np.append(hidden.T @ error, error.sum())]
            for value, mean, spread, slope in zip(values, means, spreads, slopes, strict=True):
                mean += 0.1 * (slope - mean)
                spread += 0.01 * (slope**2 - spread)
                value -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)


def examples(text: str) -> Iterator[tuple[np.ndarray, bool, bool]]:
    """Windows of each training string of a text, whether it is a secret, and whether it is held back.

    Secrets are the rules' findings and keys made up in the place of other strings; all
    other strings of eight and more characters are ordinary. Every fourth string or so is
    held back, and so are all keys of the last kind. Equal texts give equal examples.
    """
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    found = rule_findings(text)
    value = {m.span(): m.start(2) for m in ASSIGN.finditer(text)}
    taken, others = sorted((a, b) for a, b, _ in found), []
    k, reach = 0, 0
    for m in re.finditer(r"[A-Za-z0-9+/_=-]{8,}", text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= m.start():
            others.append(m.span())
    strings = [(text, value.get((a, b), a), b, True, False) for a, b, _ in found] + [(text, a, b, False, False) for a, b in others]
    for k, i in enumerate(rng.permutation(len(others))[:MADE_UP_KEYS]):
        a, b = others[i]
        letters = KEY_LETTERS[k % len(KEY_LETTERS)]
        key = "".join(rng.choice(list(letters), rng.integers(*KEY_LENGTHS)))
        before = text[max(0, a - _BEFORE) : a]
        strings.append((f"{before}{key}{text[b : b + _AFTER]}", len(before), len(before) + len(key), True, letters == KEY_LETTERS[-1]))
        # A key beside an ordinary string does not make that one a secret.
        strings.append((f"{key} {text[a:b]} {key}", len(key) + 1, len(key) + 1 + b - a, False, False))
    for around, start, end, secret, new_kind in strings:
        windows, parts = _windows(around, start, end), []
        while some := list(islice(windows, _AT_ONCE)):
            parts.append(np.stack(some).astype(np.uint8))
        seen = np.concatenate(parts)
        if rng.random() < 0.5:
            seen[:, :_BEFORE] = seen[:, -_AFTER:] = 0
        yield seen, secret, bool(new_kind or rng.random() < 0.25)


def _new_network() -> SecretNetwork:
    rng = np.random.default_rng(11)
    return SecretNetwork(rng.normal(0, 0.2, (_WIDTH, _CLASSES, _FILTERS)), np.zeros(_FILTERS), rng.normal(0, 0.2, _FILTERS + 1))


def _train_on(network: SecretNetwork, strings: list[tuple[np.ndarray, bool]], secrets: float) -> int:
    """Train on the windows of strings, of which the share ``secrets`` are secrets; returns the number of windows.

    Secrets and others weigh the same in all, and so does each string whatever its length.
    """
    sizes = np.array([len(w) for w, _ in strings])
    labels = np.array([s for _, s in strings], dtype=bool)
    shares = np.where(labels, 0.5 / secrets, 0.5 / (1 - secrets)) / sizes * sizes.mean()
    network.train(np.concatenate([w for w, _ in strings]), np.repeat(labels, sizes), np.repeat(shares, sizes))
    return int(sizes.sum())


def _threshold(counts: dict[int, int], min_recall: float) -> float:
    """The highest threshold that keeps ``min_recall`` of the scores, which are counted by step of the logit."""
    spare = int((1 - min_recall) * sum(counts.values()))
    for step in sorted(counts):
        spare -= counts[step]
        if spare < 0:
            return float(1 / (1 + np.exp(-step / _PER_LOGIT)))
    return 1.0


def _steps(network: SecretNetwork, windows: np.ndarray) -> int:
    """The step of the logit that a string's highest score reaches."""
    return int(np.floor(max(network.logits(windows[i : i + _AT_ONCE]).max() for i in range(0, len(windows), _AT_ONCE)) * _PER_LOGIT))


def fit_texts(texts: list[str], min_recall: float = MIN_RECALL) -> SecretNetwork:
    """Train on the ``examples`` of a few texts in this process.

    The threshold finds ``min_recall`` of the secrets held back, among them keys of a kind that training never saw.
    """
    strings = [e for text in texts for e in examples(text)]
    network, known = _new_network(), [(w, s) for w, s, held_back in strings if not held_back]
    secrets, held = sum(s for _, s in known), [w for w, s, held_back in strings if held_back and s]
    if len(held) >= 5 and 0 < secrets < len(known):
        for _ in range(_ROUNDS):
            _train_on(network, known, secrets / len(known))
        steps, counts = np.unique([_steps(network, w) for w in held], return_counts=True)
        network.threshold = _threshold(dict(zip(steps.tolist(), counts.tolist(), strict=True)), min_recall)
    return network


def _examples_of(documents: DataFrame, text_column: str) -> DataFrame:
    """The ``examples`` of all texts with findings, a row per string; a text that occurs several times counts once."""
    text = F.col(text_column)
    likely = text.rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                rows = [(key, k, w.tobytes(), len(w), s, h) for k, (w, s, h) in enumerate(examples(text.as_py()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "k", "windows", "n", "secret", "held_back"])

    rows = documents.where(likely).select(F.xxhash64(text).alias("key"), text.alias("text"))
    return rows.mapInArrow(found, "key long, k long, windows binary, n long, secret boolean, held_back boolean").dropDuplicates(["key", "k"])


def fit_secret_network(documents: DataFrame, text_column: str = "text", min_recall: float = MIN_RECALL) -> SecretNetwork:
    """Train on all documents with findings, and set the threshold by all secrets held back."""
    ensure_checkpoint_dir(documents.sparkSession)
    rows = _examples_of(documents, text_column).checkpoint()
    known, network = ~F.col("held_back"), _new_network()
    size = rows.agg(
        F.sum(F.when(known, F.col("n"))).alias("windows"), F.count_if(known).alias("strings"),
        F.count_if(known & F.col("secret")).alias("secrets"), F.count_if(~known & F.col("secret")).alias("held"),
    ).first()
    if size["held"] < 5 or not 0 < size["secrets"] < size["strings"]:
        return network
    secrets = size["secrets"] / size["strings"]
    dealt = rows.where(known).repartition(-(-size["windows"] // WINDOWS_PER_TASK), "key", "k").select("key", "k", "windows", "secret").checkpoint()

    def unpacked(windows: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(w.as_buffer(), dtype=np.uint8).reshape(-1, _BEFORE + _INSIDE + _AFTER) for w in windows]

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if share:
            # Rows arrive in any order; sorted, they give the same network in every run.
            share = share.sort_by([("key", "ascending"), ("k", "ascending")])
            strings = list(zip(unpacked(share["windows"]), share["secret"].to_pylist(), strict=True))
            n = _train_on(network, strings, secrets)
            values = np.concatenate([v.ravel() for v in (network.filters, network.bias, network.weights)])
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([values.tobytes()])], ["n", "network"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_steps(network, w) for w in unpacked(batch.column("windows"))], pa.int64())], ["step"])

    for _ in range(_ROUNDS):
        parts = sorted((r["n"], bytes(r["network"])) for r in dealt.mapInArrow(trained, "n long, network binary").collect())
        mean = np.average([np.frombuffer(values) for _, values in parts], axis=0, weights=[n for n, _ in parts])
        filters, bias, weights = np.split(mean, np.cumsum([network.filters.size, network.bias.size]))
        network = SecretNetwork(filters.reshape(network.filters.shape).copy(), bias.copy(), weights.copy())
    steps = rows.where(~known & F.col("secret")).select("windows").mapInArrow(scored, "step long").groupBy("step").count().collect()
    network.threshold = _threshold({r["step"]: r["count"] for r in steps}, min_recall)
    return network


def scan_secrets(documents: DataFrame, network: SecretNetwork, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scan whole texts: the id and ``findings``, one row per input row.

    A finding has ``kind``, ``start`` and ``end`` in code points (end
    exclusive), by start and then kind. An empty or NULL text has none; repeated
    rows have the same findings and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch:
                text = text.as_py() or ""
                found = rule_findings(text)
                spans = candidates(text, found)
                if spans:
                    scores = model.string_scores(text, spans)
                    found += [(a, b, 3) for (a, b), p in zip(spans, scores, strict=True) if p >= model.threshold]
                    found.sort(key=lambda f: (f[0], f[2]))
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, b, k in found])
            yield pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return documents.select(id_column, scanned(text_column).alias("findings"))
