"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines over character n-grams, one for each
pair of families, and one for each pair of languages of a family. So two closely
related languages are told apart by a machine that has only learnt their differences.
Each pair casts a vote; the sum of the margins breaks ties.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwin.llm.text_bytes import text_slices

#: ISO 639-1 codes of related languages. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "nb", "nn", "no", "sv", "yi"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Semitic": ("am", "ar", "he", "mt"),
}
#: The language of a text without letters.
UNDETERMINED = "und"

#: About so many documents of each language a model is fitted on (all, if there are fewer); they are drawn by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 400
#: Each of them is also learnt from as so many short pieces of so many bytes, so that short texts are known as well.
PIECES, PIECE_BYTES = 3, 80

#: Lengths of the n-grams in bytes, and the number of weights for each length.
GRAMS, TABLE_BITS = (2, 3, 4), 16
#: Lifts the frequencies of n-grams to the scale of the margin.
_SCALE = 10.0

RESULT = "struct<language: string, score: double>"


def _folded_bytes() -> np.ndarray:
    """A-Z in lower case, and every other ASCII character but letters as a space."""
    codes = np.arange(256, dtype=np.uint32)
    codes[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]
    return codes


_FOLDED = _folded_bytes()


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each n-gram length with the table index of the n-gram at every byte."""
    codes = _FOLDED[data]
    value = codes
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] | codes[n - 1 :] << np.uint32(8 * (n - 1))
        if n in GRAMS:
            yield n, (value * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)).astype(np.intp)


@dataclass
class PairwiseVote:
    """A linear machine for each pair of classes. Positive margins speak for the first of the pair."""

    classes: Sequence[str]
    #: By pair: weights (a row for each n-gram length) and a constant.
    machines: dict[tuple[int, int], tuple[np.ndarray, float]] = field(default_factory=dict)

    def vote(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each text ``data[offsets[i]:offsets[i + 1]]``, and its least margin."""
        sizes = np.diff(offsets)
        total = np.maximum(1, sum(np.maximum(0, sizes - n + 1) for n in GRAMS))
        margins = {pair: np.full(len(sizes), constant) for pair, (_, constant) in self.machines.items()}
        for k, (n, index) in enumerate(_grams(data) if self.machines else ()):
            ends = np.maximum(offsets[:-1], offsets[1:] - n + 1)
            for pair, (weights, _) in self.machines.items():
                sums = np.concatenate([[0.0], np.cumsum(weights[k][index], dtype=np.float64)])
                last = len(index)
                margins[pair] += _SCALE * (sums[np.minimum(ends, last)] - sums[np.minimum(offsets[:-1], last)]) / total
        votes = np.zeros((len(sizes), len(self.classes)))
        least = np.full(votes.shape, np.inf)
        for (a, b), margin in margins.items():
            for one, own in ((a, margin), (b, -margin)):
                # A vote counts 1; the hyperbolic tangent of the margin only decides between equal counts.
                votes[:, one] += (own > 0) + np.tanh(own) / (4 * len(self.classes))
                least[:, one] = np.minimum(least[:, one], own)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(best)), best]


@dataclass
class LanguageModel:
    families: PairwiseVote
    languages: list[PairwiseVote]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Language and score of each text."""
        found, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if not self.languages:
            return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["language", "score"])
        for row, data, offsets in text_slices(texts):
            family, margin = self.families.vote(data, offsets)
            for k, within in enumerate(self.languages):
                own = np.flatnonzero(family == k)
                if len(own):
                    sizes = np.diff(offsets)
                    begins = np.concatenate([[0], np.cumsum(sizes[own])])
                    language, least = within.vote(data[np.repeat(family == k, sizes)], begins)
                    found[row + own] = np.array(within.classes, dtype=object)[language]
                    scores[row + own] = 1 / (1 + np.exp(-2 * np.minimum(np.minimum(margin[own], least), 300)))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["language", "score"])


def _frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text by their place in all tables, and how frequent each is, scaled."""
    places = np.concatenate([index + (k << TABLE_BITS) for k, (_, index) in enumerate(_grams(np.frombuffer(text, np.uint8)))])
    found, counts = np.unique(places, return_counts=True)
    return found, _SCALE * counts / max(1, len(places))


def _machine(rows: list[tuple[np.ndarray, np.ndarray]], first: np.ndarray, cost: float = 30.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """A linear support vector machine by dual coordinate descent; ``first`` marks the rows of the first class."""
    weights, constant = np.zeros(len(GRAMS) << TABLE_BITS), 0.0
    signs, dual, rng = np.where(first, 1.0, -1.0), np.zeros(len(rows)), np.random.default_rng(12)
    # Both classes weigh the same, however many rows they have.
    most = cost * np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())) * len(rows)
    norms = [1.0 + values @ values for _, values in rows]
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            places, values = rows[i]
            slope = signs[i] * (weights[places] @ values + constant) - 1
            changed = min(max(dual[i] - slope / norms[i], 0.0), most[i])
            step = (changed - dual[i]) * signs[i]
            if step:
                weights[places] += step * values
                constant += step
                dual[i] = changed
    return weights.reshape(len(GRAMS), -1).astype(np.float32), constant


def _pairwise(classes: Sequence[str], rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> PairwiseVote:
    machines = {}
    for a, b in combinations(range(len(classes)), 2):
        own = np.flatnonzero((labels == classes[a]) | (labels == classes[b]))
        machines[a, b] = _machine([rows[i] for i in own], labels[own] == classes[a])
    return PairwiseVote(classes, machines)


def fit_texts(texts: Sequence[str], languages: Sequence[str], families: Mapping[str, Sequence[str]] = FAMILIES) -> LanguageModel:
    """Fit on labelled texts; those of fewer than four bytes do not count."""
    of_language = {language: family for family, members in families.items() for language in members}
    rng, rows, labels = np.random.default_rng(3), [], []
    for text, language in zip(texts, languages):
        data = text.encode()
        starts = rng.integers(0, max(1, len(data) - PIECE_BYTES), PIECES)
        for piece in (data, *[data[s : s + PIECE_BYTES] for s in starts]):
            if len(piece) >= max(GRAMS):
                rows.append(_frequencies(piece))
                labels.append(language)
    known = np.array(labels, dtype=object)
    groups = np.array([of_language.get(language, language) for language in labels], dtype=object)
    names = sorted(set(groups))
    within = []
    for name in names:
        own = np.flatnonzero(groups == name)
        within.append(_pairwise(sorted(set(known[own])), [rows[i] for i in own], known[own]))
    return LanguageModel(_pairwise(names, rows, groups), within)


def fit_languages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language; rows without a text or language do not count."""
    known = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")).where(
        F.col("text").isNotNull() & F.col("language").isNotNull()
    )
    counts = known.groupBy("language").agg(F.count(F.lit(1)).alias("documents"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) * F.col("documents") < per_language
    rows = known.join(F.broadcast(counts), "language").where(drawn).select("text", "language").toPandas()
    rows = rows.drop_duplicates().sort_values(["language", "text"], ignore_index=True)
    return fit_texts(rows["text"].tolist(), rows["language"].tolist(), families)


def language(text: Column, model: LanguageModel, documents: DataFrame) -> Column:
    """A struct column with the ``language`` of a text column of ``documents`` and a ``score`` from 0 to 1.

    A NULL text and one without any letter are ``und`` and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield shared.value.predict(texts)

    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(unknown)


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every document, by its whole text.

    Repeated rows are judged alike; other columns are ignored.
    """
    found = documents.select(id_column, language(F.col(text_column), model, documents).alias("found"))
    return found.select(id_column, F.col("found.language").alias("lang_pred"), "found.score")
