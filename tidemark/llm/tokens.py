"""Whole-text encoding with the tokenizers library, with a cache of words per worker.

A pre-tokenized BPE never merges across the pieces its splitter makes, so a text
may be cut wherever the splitter always cuts. Each distinct word then goes
through the library once per worker and every repeat is a dictionary lookup.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

#: Letters that every byte-level splitter keeps in one piece and that no normalizer recomposes.
LATIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch
#: The marks after a word, without the apostrophe, which may begin a contraction.
END_MARKS = re.compile(rb"[!-&(-/:-@\[-`{-~]+$").search
#: A separator that may belong to a run of white space, whose cut depends on what follows.
SPACE_RUN = re.compile(rb"[ \n][\s\x1c-\x1f\x85\xc2\xe1-\xe3]|[\x1c-\x1f]").search
#: Words kept per worker: about 200 bytes each.
CACHED_WORDS = 700_000


def byte_alphabet() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(rest)}


class _Words(dict):
    """Word bytes to its ids as little-endian 32-bit bytes, for words after one lead character."""

    def __init__(self, encoder: WordEncoder, lead: bytes):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: bytes) -> bytes:
        marks = END_MARKS(word)
        if marks and LATIN_WORD(word[: marks.start()]):
            ids = self[word[: marks.start()]] + self.encoder.first[marks[0]]
        elif self.lead != b"\n" and LATIN_WORD(word):
            ids = self.encoder.piece(self.lead + word)
        else:
            ids = self.encoder.whole(self.lead + word)
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, word by word.

    Subclasses say how to encode a ``whole`` text and a ``piece`` that the splitter
    leaves uncut. ``drops_space`` is for vocabularies without white space.
    """

    drops_space = False

    def __init__(self):
        self.first, self.spaced, self.lined = (_Words(self, lead) for lead in (b"", b" ", b"\n"))

    def whole(self, text: bytes) -> bytes:
        raise NotImplementedError

    def piece(self, word: bytes) -> bytes:
        raise NotImplementedError

    def __call__(self, text: bytes) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.drops_space:
            return b"".join(map(self.first.__getitem__, text.split()))
        if SPACE_RUN(text):
            return self.whole(text)
        out = []
        for n, line in enumerate(text.split(b"\n")):
            head, *words = line.split(b" ")
            out.append((self.lined if n else self.first)[head])
            out.extend(map(self.spaced.__getitem__, words))
        return b"".join(out)


class LibraryEncoder(WordEncoder):
    """Encodes as ``Tokenizer.encode`` of the tokenizers library does without special tokens."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.drops_space = not self.tokenizer.encode(" \n", add_special_tokens=False).ids
        self.alphabet = byte_alphabet()

    def whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece(self, word: bytes) -> bytes:
        text = word.decode().lower().encode() if self.lowers else word
        ids = [t.id for t in self.model.tokenize(text.decode("latin-1").translate(self.alphabet))]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> LibraryEncoder:
    """The worker's encoder for a tokenizer file; its cache lasts over batches and tasks."""
    return LibraryEncoder(path)
