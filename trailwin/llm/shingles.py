"""Hashed word shingles of whole texts, computed for many texts at once.

A word is a run of characters other than the six ASCII white-space characters,
with A-Z lower-cased. A text's set holds its distinct shingles of five words; a
text of one to four words has its whole word sequence as the only shingle, and
one without words (or a NULL text) has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from trailwin.llm.text_bytes import SpanHasher, mixed, text_slices, word_spans

WORDS_PER_SHINGLE = 5

_STEPS = np.random.default_rng(21).integers(1, 2**63, size=WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of the texts."""
    width = WORDS_PER_SHINGLE
    for _, data, offsets in text_slices(texts):
        starts, ends, firsts = word_spans(data, offsets)
        words = SpanHasher(data).of(starts, ends)
        full = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            full += words[k : k + len(full)] * _STEPS[k]
        full = mixed(full)
        for first, last in zip(firsts[:-1], firsts[1:], strict=True):
            if last - first >= width:
                yield np.unique(full[first : last - width + 1])
            elif last > first:
                few = words[first:last]
                yield mixed(np.array([(few * _STEPS[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))]))
            else:
                yield np.zeros(0, dtype=np.uint64)
