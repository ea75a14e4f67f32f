"""Byte-level BPE as a finite-state transducer, built state by state as texts need it.

Whether two tokens may stand side by side depends on these two alone, and every
prefix of a text has exactly one encoding made of such neighbours. The encoder
therefore reads bytes from left to right and carries, for each token that might
still be unfinished, the encoding before it. A set of these is one state of a
deterministic transducer; what all of them share is emitted, so output lags by at
most the longest token. States and transitions are computed once and then looked up.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import slices
from tidemark.llm.tokens import WordEncoder
from tidemark.session import ship_package

#: How texts are split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Transitions kept before the transducer starts afresh, at roughly half a kilobyte each.
KEPT_TRANSITIONS = 250_000
#: Ids whose bytes are decoded together.
DECODED_AT_ONCE = 65_536


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State:
    """Candidates (unfinished token bytes, token before them, tokens not yet emitted) and known steps."""

    __slots__ = ("candidates", "steps", "rest")

    def __init__(self, candidates: tuple):
        self.candidates, self.steps = candidates, {}
        self.rest = candidates[-1][2]  # what is left to emit if the input ends here


class Transducer:
    """Encodes byte strings with BPE merges given as ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.unfinished = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.start = _State(((b"", -1, ()),))
        self.states, self.known = {self.start.candidates: self.start}, 0

    def merged(self, token: bytes) -> list[list[bytes]]:
        """The parts of ``token`` after every merge, lowest rank first and leftmost among equals."""
        parts = [token[i:i + 1] for i in range(len(token))]
        history = [parts]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
            history.append(parts)
        return history

    def edge_tokens(self, token: int) -> tuple[list[int], list[int]]:
        """The first and the last part of a token at each stage of its merging, without repeats."""
        if token not in self.edges:
            history = self.merged(self.tokens[token])
            if len(history[-1]) > 1:  # no text merges to this token
                self.edges[token] = [], []
            else:
                self.edges[token] = tuple(
                    list(dict.fromkeys(self.ranks[parts[end]] for parts in history)) for end in (0, -1))
        return self.edges[token]

    def adjoin(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' parts before both are complete."""
        key = (left, right)
        if key not in self.neighbours:
            self.neighbours[key] = self._adjoin(left, right)
        return self.neighbours[key]

    def _adjoin(self, left: int, right: int) -> bool:
        rights = self.edge_tokens(right)[0]
        if left < 0 or not rights:
            return bool(rights)
        lefts, i, j, never = self.edge_tokens(left)[1], 0, 0, 1 << 60
        while True:
            joint = self.ranks.get(self.tokens[lefts[i]] + self.tokens[rights[j]], never)
            grow_left = lefts[i + 1] if i + 1 < len(lefts) else never
            grow_right = rights[j + 1] if j + 1 < len(rights) else never
            if joint < grow_left and joint <= grow_right and joint < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def step(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The next state and the tokens emitted; computed on first use."""
        last, candidates, complete = bytes((byte,)), [], None
        unfinished, ranks = self.unfinished, self.ranks
        for part, before, pending in state.candidates:
            part += last
            if part in unfinished:
                candidates.append((part, before, pending))
            if complete is None and (token := ranks.get(part)) is not None and self.adjoin(before, token):
                complete = (b"", token, (*pending, token))
        candidates.append(complete)
        out = complete[2]
        for _, _, pending in candidates:  # only what all candidates begin with is certain
            while out and pending[:len(out)] != out:
                out = out[:-1]
        shared = len(out)
        key = tuple([(part, before, pending[shared:]) for part, before, pending in candidates] if shared else candidates)
        following = self.states.get(key) or self.states.setdefault(key, _State(key))
        self.known += 1
        state.steps[byte] = following, out
        return following, out

    def encode(self, text: bytes) -> list[int]:
        if self.known > KEPT_TRANSITIONS:
            self.start = _State(self.start.candidates)
            self.states, self.known, self.neighbours = {self.start.candidates: self.start}, 0, {}
        state, ids = self.start, []
        for byte in text:
            state, out = state.steps.get(byte) or self.step(state, byte)
            if out:
                ids += out
        return [*ids, *state.rest]


class TransducerEncoder(WordEncoder):
    """Encodes texts as the tiktoken library's ``encode_ordinary`` does with the same ranks."""

    def __init__(self, path: str):
        super().__init__()
        self.transducer = Transducer(read_ranks(path))
        self.split = regex.compile(PATTERN).findall

    def piece(self, word: bytes) -> bytes:
        rank = self.transducer.ranks.get(word)
        ids = [rank] if rank is not None else self.transducer.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(self, text: bytes) -> bytes:
        return b"".join(self.piece(piece.encode()) for piece in self.split(text.decode()))


@lru_cache(maxsize=1)
def transducer_encoder(path: str) -> TransducerEncoder:
    """The worker's encoder for a file of ranks."""
    return TransducerEncoder(path)


class Utf8Stream:
    """Turns a stream of bytes into text, holding back a character until its last byte has come."""

    def __init__(self):
        self.held = b""

    def feed(self, data: bytes) -> str:
        data, self.held = self.held + data, b""
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:  # begins a character of 2, 3 or 4 bytes
                if back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                    data, self.held = data[:-back], data[-back:]
                break
            if lead < 0x80:
                break
        return data.decode("utf-8", "replace")

    def close(self) -> str:
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")


def encode_batches(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    """doc_id and ids for batches of doc_id and text (binary), a few megabytes of text at once."""
    encoder = transducer_encoder(ranks_file)
    for batch in slices(batches):
        ids = [encoder(text) for text in batch["text"].to_pylist()]
        ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])


def decode_batches(batches: Iterable[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids with the decoded text."""
    token_bytes = transducer_encoder(ranks_file).transducer.tokens
    for batch in batches:
        ends, ids = batch["ids"].offsets.to_numpy(), batch["ids"].values.to_numpy()
        texts = []
        for begin, end in zip(ends[:-1], ends[1:]):
            stream = Utf8Stream()
            texts.append("".join(
                stream.feed(b"".join(map(token_bytes.__getitem__, ids[at:min(at + DECODED_AT_ONCE, end)].tolist())))
                for at in range(begin, end, DECODED_AT_ONCE)) + stream.close())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                         ["doc_id", "ids", "text"])


def text_bytes(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return doc_id and ids for ``docs`` (doc_id, text); null and empty texts have no ids."""
    return text_bytes(docs).mapInArrow(lambda batches: encode_batches(batches, ranks_file), "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """Add the decoded ``text`` to ``tokens`` (doc_id, ids); null ids decode to an empty text."""
    ship_package(tokens.sparkSession)
    return tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        lambda batches: decode_batches(batches, ranks_file), "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, ids and the text decoded from them, as encoding and then decoding ``docs`` gives.

    Both run in one Python worker, which then holds one set of tables, and ids travel once.
    """
    return text_bytes(docs).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, ranks_file), ranks_file),
        "doc_id long, ids array<int>, text string")


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids (decimal, joined by a space) and of the text decoded from them."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return round_trip(docs, ranks_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
