"""Encoding by distinct words against the tokenizer on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailwin.llm.word_bpe import decoded_text, encode_documents, read_vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")


@pytest.mark.parametrize("common_words", [0, 100_000])
def test_ids_and_text_equal_the_tokenizer(spark, common_words):
    rng = random.Random(3)
    parts = ["The", "wörld's", "İΣ", "ΑΣ", "é", "́", "\x1c", "\x85", "　", " ", "12", "1a", "don't", "'S", "ſ", "ß", "<|endoftext|>",
             "x<|startoftext|>y", "<|endof", "text|>", "漢字", "👩‍👩‍👧", "!!!", "\x00", "​", "ǅ", "ﬁ", " ", "\n", "\t", "\v", " \r\n", "  "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "word " * 50_000, texts[0], texts[0], "a" * 20_000] + ["the same text"] * 30
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = read_vocabulary(PATH)
    encoded = encode_documents(documents, vocabulary, common_words=common_words, decode=True)
    got = encoded.withColumn("text", decoded_text(F.col("ids"), vocabulary, encoded)).collect()
    assert all(r.decoded == r.text for r in got)
    tokenizer = Tokenizer.from_file(PATH)
    expected = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), np.array(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in got), key=str) == sorted(expected, key=str)
    assert encode_documents(documents.limit(0), vocabulary).collect() == []
