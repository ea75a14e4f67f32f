"""Byte-level BPE by dynamic programming over the prefixes of a word.

Every prefix of a word has one encoding, and that of a longer prefix extends that of a
shorter one by a single token. So one token per prefix, its last, holds all encodings. It is the
token that ends there and may stand after the last token of what precedes it. A suffix
automaton of the vocabulary reports the tokens that end at each byte, and following the
stored tokens back from the end of the word gives its ids.
"""

from __future__ import annotations

import json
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
from tidemark.llm.tokens import WordEncoder, byte_alphabet
from tidemark.session import ship_package

#: How a byte-level pre-tokenizer splits texts before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = 1 << 60
#: Pairs of tokens whose compatibility is remembered, at about 170 bytes each.
KEPT_PAIRS = 600_000


class SuffixAutomaton:
    """Recognizes every substring of some words; reading a text, it knows the words that end at each byte."""

    def __init__(self, words: dict[bytes, int]):
        self.steps, self.links, self.lengths = [{}], [-1], [0]
        ends: dict[int, list[tuple[int, int]]] = {}
        for word in words:
            state = 0
            for byte in word:
                state = self._extend(state, byte)
        for word, number in words.items():  # only now: adding words splits states
            state = 0
            for byte in word:
                state = self.steps[state][byte]
            ends.setdefault(state, []).append((len(word), number))
        #: By state, the words that end where it does, longest first; shorter ones are on its links.
        self.ends: list[tuple] = [()] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            own = sorted(ends.get(state, ()), reverse=True)
            self.ends[state] = (*own, *self.ends[self.links[state]])

    def _extend(self, last: int, byte: int) -> int:
        """The state for the current word with one more byte, which starts at state ``last``."""
        steps, links, lengths = self.steps, self.links, self.lengths
        known = steps[last].get(byte)
        if known is not None:
            return known if lengths[known] == lengths[last] + 1 else self._split(last, byte, known)
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        while last >= 0 and byte not in steps[last]:
            steps[last][byte] = new
            last = links[last]
        if last >= 0:
            known = steps[last][byte]
            links[new] = known if lengths[known] == lengths[last] + 1 else self._split(last, byte, known)
        return new

    def _split(self, last: int, byte: int, known: int) -> int:
        """Give the strings of ``known`` that are no longer than what ``last`` leads to a state of their own."""
        new = len(self.steps)
        self.steps.append(dict(self.steps[known]))
        self.lengths.append(self.lengths[last] + 1)
        self.links.append(self.links[known])
        self.links[known] = new
        while last >= 0 and self.steps[last].get(byte) == known:
            self.steps[last][byte] = new
            last = self.links[last]
        return new

    def matches(self, text: bytes) -> Iterator[tuple[int, tuple]]:
        """Per byte of ``text``, the length of the longest substring that ends there, and words as (length, number).

        The words are in falling order of length; those longer than the substring do not match.
        """
        state, length = 0, 0
        for byte in text:
            while (following := self.steps[state].get(byte)) is None and state:
                state = self.links[state]
                length = self.lengths[state]
            state, length = (following, length + 1) if following is not None else (0, 0)
            yield length, self.ends[state]


class PrefixEncoder(WordEncoder):
    """Encodes texts as the tokenizers library does with the same file, special tokens being ordinary text."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            form = json.load(file)
        model = form["model"]
        if model["type"] != "BPE" or form["normalizer"] or form["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        back = {shown: byte for byte, shown in byte_alphabet().items()}
        vocabulary = {bytes(back[ord(c)] for c in token): number for token, number in model["vocab"].items()}
        #: Token bytes by id, also of the added tokens.
        self.tokens = {number: token for token, number in vocabulary.items()}
        self.tokens |= {t["id"]: t["content"].encode() for t in form["added_tokens"]}
        #: By pair of ids, how early they merge; by token, the parts of its merge and when that happens.
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (model["vocab"][part] for part in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merges[left, right] = rank
            self.parts.setdefault(vocabulary[self.tokens[left] + self.tokens[right]], (left, right, rank))
        self.automaton = SuffixAutomaton(vocabulary)
        self.vocabulary = vocabulary
        self.sound: dict[int, bool] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(PATTERN).findall

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The first (0) or last (1) part of a token as it grows from one byte, each with the merge that ends it."""
        out, until = [(token, NEVER)], NEVER
        while token in self.parts:
            *halves, until = self.parts[token]
            token = halves[side]
            out.append((token, until))
        return out[::-1]

    def apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge earlier than ``before`` joins parts of two tokens that stand side by side."""
        lefts, rights = iter(self.edge(left, 1)), iter(self.edge(right, 0))
        (a, a_until), (b, b_until) = next(lefts), next(rights)
        while True:
            joint = self.merges.get((a, b), NEVER)
            # Of equal merges the leftmost goes first: one inside the left token, but not inside the right.
            if joint < before and joint < a_until and joint <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                a, a_until = next(lefts)
            else:
                b, b_until = next(rights)

    def is_sound(self, token: int) -> bool:
        """Whether the token's own bytes merge to it."""
        if token not in self.sound:
            self.sound[token] = True
            if token in self.parts:
                left, right, rank = self.parts[token]
                self.sound[token] = self.is_sound(left) and self.is_sound(right) and self.apart(left, right, rank)
        return self.sound[token]

    def adjoin(self, left: int, right: int) -> bool:
        pair = left, right
        if pair not in self.neighbours:
            if len(self.neighbours) >= KEPT_PAIRS:
                self.neighbours.clear()
            self.neighbours[pair] = self.is_sound(right) and self.apart(left, right)
        return self.neighbours[pair]

    def piece(self, word: bytes) -> bytes:
        token = self.vocabulary.get(word)
        if token is not None and self.is_sound(token):
            return struct.pack("<I", token)
        last = [(0, -1)]  # per prefix, the length and id of its last token
        for end, (longest, ending) in enumerate(self.automaton.matches(word), 1):
            for length, token in ending:
                if length <= longest:
                    before = last[end - length][1]
                    if self.is_sound(token) if before < 0 else self.adjoin(before, token):
                        last.append((length, token))
                        break
        ids, end = [], len(word)
        while end:
            length, token = last[end]
            ids.append(token)
            end -= length
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def whole(self, text: bytes) -> bytes:
        return b"".join(self.piece(piece.encode()) for piece in self.split(text.decode()))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixEncoder:
    """The worker's encoder for a tokenizer file."""
    return PrefixEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, ids and the text decoded from them, for ``docs`` (doc_id, text).

    Null and empty texts have no ids and an empty text. Rows keep their doc_id, null or repeated as it may be.
    """
    ship_package(docs.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(tokenizer_file)
        for batch in slices(batches):
            ids = [np.frombuffer(encoder(text), "<i4") for text in batch["text"].to_pylist()]
            ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            texts = pa.array([encoder.decode(i.tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))), texts], ["doc_id", "ids", "text"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(read, "doc_id long, ids array<int>, text string")


def document_id_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids (decimal, joined by a comma) and of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
