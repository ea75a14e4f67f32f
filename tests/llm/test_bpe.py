"""The transducer against the tiktoken library, and decoding in pieces."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm import bpe

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", " ", "a  b", "a\n\nb \n c", "Don't we'll 12,345 é ñandú ẞ 日本語 🎉🎉", "a" * 3000, "-=" * 50 + "   x",
         "the the then there\tthereafter\r\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(RANKS_FILE),
                             special_tokens={})


def test_random_pieces_encode_as_in_the_library(library):
    encoder, draw = bpe.transducer_encoder(RANKS_FILE), random.Random(5)
    for alphabet in ("etaoinshr", "aA01.-= \n", "éñü日🎉ab"):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(1, 16)))
            assert np.frombuffer(encoder(text.encode()), "<u4").tolist() == library.encode_ordinary(text)


def test_documents_round_trip(spark, library):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(90, None, None)],
                                 "doc_id long, text string, ids string")
    tokens = bpe.encode_documents(docs, RANKS_FILE)
    found = {r.doc_id: (r.ids, r.text) for r in bpe.decode_documents(tokens, RANKS_FILE).collect()}
    assert found == {i: (library.encode_ordinary(t), t) for i, t in enumerate(TEXTS)} | {90: ([], "")}
    assert {r.doc_id: (r.ids, r.text) for r in bpe.round_trip(docs, RANKS_FILE).collect()} == found
    assert bpe.encode_documents(docs.limit(0), RANKS_FILE).count() == 0


def test_stream_holds_back_unfinished_characters():
    text = "aé日🎉z"
    for size in (1, 2, 3, 5):
        stream, data = bpe.Utf8Stream(), text.encode()
        parts = [stream.feed(data[i:i + size]) for i in range(0, len(data), size)]
        assert "".join(parts) + stream.close() == text and "�" not in "".join(parts)
    cut = bpe.Utf8Stream()
    assert cut.feed("日".encode()[:2]) == "" and cut.close() == "�"
