"""Toxicity: a linear-chain conditional random field marks toxic words.

Every word is in one of two states, ordinary or toxic. The potential of a word
being toxic is a sum of learnt weights for the word and for its first letters
(so inflected forms of a known stem are recognised), and neighbouring states
share learnt transition weights. Forward-backward gives each word's marginal
probability; a document's score joins the marginals of its suspicious words.

Labels are per document, so training first labels tokens: in a toxic document
the words whose features tell toxic documents from clean ones best are toxic,
and all others are ordinary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwin.llm.memory import release_memory
from trailwin.llm.text_bytes import NOT_IN_WORDS, SpanHasher, text_slices, word_spans

#: Feature weights are kept in a hashed table of this many entries.
TABLE_BITS = 20
#: Lengths, in bytes, of the word beginnings that are features besides the whole word.
STEMS = (4, 5, 6, 8)
#: Most labelled documents that a model is fitted on; they are drawn by a hash of the id.
MAX_TRAINING_DOCUMENTS = 6_000
#: Most words of clean documents, drawn at random, in the first training chain.
MAX_CLEAN_WORDS = 100_000
#: Words on either side of a labelled word that are trained on with it.
WINDOW = 10
#: Words below this marginal are background and do not add up over a long text.
SUSPICIOUS = 0.1

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7

RESULT = "struct<score: double, spans: array<struct<start: int, end: int>>>"


@dataclass
class Chains:
    """Words of many texts in a row: their feature indices and where each text begins."""

    features: np.ndarray
    firsts: np.ndarray

    @property
    def opens(self) -> np.ndarray:
        """Whether each word is the first of its text."""
        at = np.zeros(len(self.features) + 1, dtype=bool)
        at[self.firsts] = True
        return at[:-1]


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Indices into the weight table, a row per word: the whole word, then its beginnings."""
    hasher, shift = SpanHasher(data), np.uint64(64 - TABLE_BITS)
    columns = [hasher.of(starts, ends) >> shift]
    for k, length in enumerate(STEMS, 1):
        beginning = hasher.of(starts, np.minimum(starts + length, ends)) + np.uint64(k << 56)
        columns.append(beginning >> shift)
    return np.stack(columns, axis=1).astype(np.int32)


@dataclass
class ToxicityModel:
    """``weights`` by feature; ``steps[a, b]`` is the potential of state ``b`` after state ``a``."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Probability of each word being toxic, given its whole text."""
        return _forward_backward(self, chains)[0]

    def score(self, texts: pa.Array) -> pa.Array:
        """Score and toxic spans (code points, end exclusive) of each text; 0 and none for a text without words."""
        scores = np.zeros(len(texts))
        rows: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        for row, data, offsets in text_slices(texts):
            starts, ends, firsts = word_spans(data, offsets, NOT_IN_WORDS)
            if not len(starts):
                continue
            p = self.marginals(Chains(_features(data, starts, ends), firsts))
            of_text = np.searchsorted(firsts, np.arange(len(p)), side="right") - 1
            filled = np.flatnonzero(np.diff(firsts))
            scores[row + filled] = np.maximum.reduceat(p, firsts[filled])
            odd = p >= SUSPICIOUS
            clean = np.zeros(len(offsets) - 1)
            np.add.at(clean, of_text[odd], np.log1p(-np.minimum(p[odd], 1 - 1e-12)))
            hit = np.flatnonzero(clean)
            scores[row + hit] = -np.expm1(clean[hit])
            toxic = np.flatnonzero(p >= 0.5)
            if len(toxic):
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i in toxic:
                    start = points[offsets[of_text[i]]]
                    rows[row + of_text[i]].append({"start": int(points[starts[i]] - start), "end": int(points[ends[i]] - start)})
        spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def _ratios(a: np.ndarray, b: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve ``z[i] = (a[i] + b[i] z[i-1]) / (1 + d[i] z[i-1])`` where ``b`` and ``d`` are 0 at each start.

    Steps are composed in doubling strides until every result is independent of
    what lies before its stride, to double precision.
    """
    a, b, d, stride = a.copy(), b.copy(), d.copy(), 1
    while stride < len(a) and (np.abs(b - a * d) > 1e-12 * a * d).any():
        a0, b0, d0 = a[:-stride], b[:-stride], d[:-stride]
        a1, b1, d1 = a[stride:], b[stride:], d[stride:]
        scale = 1 / (1 + d1 * a0)
        joined = ((a1 + b1 * a0) * scale, (a1 * d0 + b1 * b0) * scale, (d0 + d1 * b0) * scale)
        a[stride:], b[stride:], d[stride:] = joined
        stride *= 2
    return a


def _forward_backward(model: ToxicityModel, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of the words, and expected transitions summed over the chains."""
    energy = np.exp(np.clip(model.weights[chains.features].sum(axis=1, dtype=np.float64), -30, 30))
    step = np.exp(model.steps - model.steps[0, 0])
    opens = chains.opens
    closes = np.append(opens[1:], True)
    # before[i]: toxic against ordinary, by all words up to i; after[i]: by all words beyond i.
    before = _ratios(
        energy * step[0, 1], np.where(opens, 0, energy * step[1, 1]), np.where(opens, 0, step[1, 0])
    )
    ahead = np.append(energy[1:], 0)
    after = _ratios(
        np.where(closes, 1, step[1, 0])[::-1],
        np.where(closes, 0, step[1, 1] * ahead)[::-1],
        np.where(closes, 0, step[0, 1] * ahead)[::-1],
    )[::-1]
    odds = before * after
    inner = ~closes
    x, y = before[inner], (ahead * np.append(after[1:], 0))[inner]
    pairs = np.stack([np.full(len(x), step[0, 0]), step[0, 1] * y, step[1, 0] * x, step[1, 1] * x * y])
    return odds / (1 + odds), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def _token_labels(chains: Chains, toxic: np.ndarray, sizes: int) -> np.ndarray:
    """Label the words of toxic documents that tell them from clean ones best.

    A feature's evidence is the number of toxic documents that have it, times
    the log of how much commoner it is there than in clean documents.
    """
    of_text = np.repeat(np.arange(len(chains.firsts) - 1), np.diff(chains.firsts))
    in_toxic = toxic[of_text]
    clean_words = sum(np.bincount(column[~in_toxic], minlength=sizes) for column in chains.features.T)
    here = chains.features[in_toxic].astype(np.int64)
    each = np.unique((here + (of_text[in_toxic] * sizes)[:, None]).ravel()) % sizes
    found = np.bincount(each, minlength=sizes)
    rate = (found + 0.5) / (clean_words + 0.5) * (max(1, (~toxic).sum()) / max(1, toxic.sum()))
    evidence = np.where(found >= 2, found * np.log(np.maximum(rate, 1e-9)), 0)
    best = evidence[here].max(axis=1, initial=0)
    top = np.zeros(len(toxic))
    np.maximum.at(top, of_text[in_toxic], best)
    labels = np.zeros(len(of_text), dtype=bool)
    strong = max(3.0, 0.1 * np.quantile(top[toxic], 0.9)) if toxic.any() else np.inf
    labels[np.flatnonzero(in_toxic)] = (best >= 0.5 * top[of_text[in_toxic]]) & (best >= strong)
    return labels


def _train(chains: Chains, labels: np.ndarray, rounds: int = 30, rate: float = 0.3, decay: float = 1e-4) -> ToxicityModel:
    """Maximise the penalised likelihood of the labelled words by Adam."""
    size = 1 << TABLE_BITS
    model = ToxicityModel(np.zeros(size, dtype=np.float32), np.array([[0.0, -3.0], [0.0, -2.0]]))
    used, columns = np.unique(chains.features, return_inverse=True)
    columns = columns.reshape(chains.features.shape)
    seen = np.bincount(columns.ravel(), np.repeat(labels, columns.shape[1]), len(used))
    inner = ~np.append(chains.opens[1:], True)
    pairs = np.bincount((2 * labels[:-1] + labels[1:])[inner[:-1]], minlength=4).reshape(2, 2)
    scale = 1 / max(1, labels.sum())
    point = np.concatenate([np.zeros(len(used)), model.steps.ravel()])
    mean, spread = np.zeros_like(point), np.zeros_like(point)
    for t in range(1, rounds + 1):
        model.weights[used], model.steps = point[: len(used)], point[len(used) :].reshape(2, 2)
        p, expected = _forward_backward(model, chains)
        slope = np.concatenate([seen - np.bincount(columns.ravel(), np.repeat(p, columns.shape[1]), len(used)), (pairs - expected).ravel()])
        slope = slope * scale - decay * point
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        point += rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-6)
    model.weights[used], model.steps = point[: len(used)], point[len(used) :].reshape(2, 2)
    return model


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit the field on at most ``max_documents`` labelled documents.

    Rows without a label or id do not count, and a text that occurs several
    times counts once. Without toxic examples every score is near 0.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    sample = (
        known.groupBy(id_column).agg(F.max(label_column).alias("_toxic"))
        .orderBy(F.xxhash64(id_column), id_column).limit(max_documents)
    )
    rows: pd.DataFrame = (
        documents.select(id_column, F.col(text_column).alias("_text")).join(F.broadcast(sample), id_column).select("_text", "_toxic").toPandas()
    )
    rows = rows.dropna().drop_duplicates("_text").sort_values("_text", ignore_index=True)
    release_memory()
    model = fit_texts(rows["_text"], rows["_toxic"].to_numpy() > 0)
    del rows
    release_memory()
    return model


def fit_texts(texts: pd.Series, toxic: np.ndarray, max_clean_words: int = MAX_CLEAN_WORDS) -> ToxicityModel:
    """Fit on the given texts; clean ones add ``max_clean_words`` words at most to the chain that is trained on."""
    whole = pa.array(texts, pa.large_string())
    # Room for a word at every other byte; memory is only taken where words are written.
    features = np.empty((whole.nbytes // 2 + len(whole) + 1, len(STEMS) + 1), dtype=np.int32)
    firsts, count = [np.zeros(1, dtype=np.int64)], 0
    for _, data, offsets in text_slices(whole):
        starts, ends, begins = word_spans(data, offsets, NOT_IN_WORDS)
        features[count : count + len(starts)] = _features(data, starts, ends)
        firsts.append(begins[1:] + count)
        count += len(starts)
    chains = Chains(features[:count], np.concatenate(firsts))
    whole = data = offsets = None
    release_memory()
    labels = _token_labels(chains, toxic, 1 << TABLE_BITS)
    of_text = np.repeat(np.arange(len(toxic)), np.diff(chains.firsts))
    if not labels.any():
        return ToxicityModel(np.zeros(1 << TABLE_BITS, dtype=np.float32), np.array([[0.0, -9.0], [0.0, -9.0]]))
    lengths = np.diff(chains.firsts)
    clean = np.random.default_rng(3).permutation(np.flatnonzero(~toxic))
    some = np.zeros(len(toxic), dtype=bool)
    some[clean[np.cumsum(lengths[clean]) <= max_clean_words]] = True
    chosen = _near(labels) | some[of_text]
    model = _train(_parts(chains, of_text, chosen), labels[chosen])
    release_memory()
    # Clean words that this model takes for toxic join the chain for a second fit.
    mistaken = ~toxic[of_text] & (_marginals_in_parts(model, chains) > SUSPICIOUS / 2)
    chosen |= _near(mistaken)
    release_memory()
    return _train(_parts(chains, of_text, chosen), labels[chosen])


def _marginals_in_parts(model: ToxicityModel, chains: Chains, texts: int = 200) -> np.ndarray:
    """The marginals of all words, computed for some texts at a time to bound the memory."""
    parts = [np.zeros(0)]
    for row in range(0, len(chains.firsts) - 1, texts):
        firsts = chains.firsts[row : row + texts + 1]
        if firsts[-1] > firsts[0]:
            parts.append(model.marginals(Chains(chains.features[firsts[0] : firsts[-1]], firsts - firsts[0])))
    return np.concatenate(parts)


def _near(marks: np.ndarray) -> np.ndarray:
    """The marked words and up to ``WINDOW`` words on either side."""
    counts = np.concatenate([np.zeros(WINDOW + 1, dtype=np.int64), np.cumsum(marks), np.full(WINDOW, marks.sum())])
    return counts[2 * WINDOW + 1 :] > counts[: -2 * WINDOW - 1]


def _parts(chains: Chains, of_text: np.ndarray, chosen: np.ndarray) -> Chains:
    """The chosen words as chains of their own, cut wherever words were left out or a text ends."""
    words = np.flatnonzero(chosen)
    breaks = 1 + np.flatnonzero((np.diff(words) > 1) | (np.diff(of_text[words]) > 0))
    return Chains(chains.features[words], np.concatenate([[0], breaks, [len(words)]]))


def toxicity(text: Column, model: ToxicityModel, documents: DataFrame) -> Column:
    """A struct column with the ``score`` (0 to 1) and the toxic ``spans`` of a text column of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield shared.value.score(texts)

    return scored(text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score whole texts: the id, ``score`` and ``spans``, one row per input row.

    An empty or NULL text scores 0; repeated rows score alike and other columns
    are ignored.
    """
    return documents.select(id_column, toxicity(F.col(text_column), model, documents).alias("_found")).select(
        id_column, "_found.score", "_found.spans"
    )
