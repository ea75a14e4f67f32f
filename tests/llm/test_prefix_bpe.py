"""Encoding over prefixes against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import prefix_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b", "a\n\nb \n c", "Don't we'll 12,345 é ñandú ẞ 日本語 🎉🎉", "a" * 3000, "-=" * 50 + "   x",
         "the the then there\tthereafter\r\n", "x<|endoftext|>y", "the the then there\tthereafter\r\n"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_automaton_reports_every_word_that_ends():
    draw = random.Random(2)
    words = {bytes(draw.choices(b"abc", k=draw.randrange(1, 6))): n for n in range(60)}
    automaton = prefix_bpe.SuffixAutomaton(words)
    for _ in range(200):
        text = bytes(draw.choices(b"abcd", k=20))
        for end, (longest, ending) in enumerate(automaton.matches(text), 1):
            found = [number for length, number in ending if length <= longest]
            assert found == [words[text[at:end]] for at in range(end) if text[at:end] in words]


def test_random_pieces_encode_as_in_the_library(library):
    encoder, draw = prefix_bpe.prefix_encoder(FILE), random.Random(8)
    for alphabet in ("etaoinshr", "aA01.-= \n", "éñü日🎉ab", "aaab"):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(1, 24)))
            assert np.frombuffer(encoder(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_token_encodes_as_in_the_library(library):
    encoder = prefix_bpe.prefix_encoder(FILE)
    texts = [token.decode() for token in encoder.vocabulary if token.decode("utf-8", "ignore").encode() == token]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder(text.encode()), "<u4").tolist() == found.ids


def test_documents(spark, library, small):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (0, "again", None)],
                                 "doc_id long, text string, ids string")
    found = sorted(((r.doc_id, r.text, r.ids) for r in prefix_bpe.encode_and_decode(docs, FILE).collect()), key=str)
    texts = [(i, t or "") for i, t in enumerate(TEXTS)] + [(None, "no id"), (0, "again")]
    assert found == sorted(((i, t, library.encode(t, add_special_tokens=False).ids) for i, t in texts), key=str)
    assert prefix_bpe.encode_and_decode(docs.limit(0), FILE).count() == 0
    assert prefix_bpe.prefix_encoder(FILE).decode([50256, 64]) == library.decode([50256, 64], skip_special_tokens=False)

    expected = {}
    for row in spark.read.parquet(f"{small}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[row.doc_id] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), decoded)))
    assert {r[0]: tuple(r[1:]) for r in prefix_bpe.document_id_digests(spark, small).collect()} == expected
