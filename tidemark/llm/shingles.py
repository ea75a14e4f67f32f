"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text hashed together, unless one text is longer.
BYTES_AT_ONCE = 2 << 20
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: One random number per byte value; A to Z have those of a to z.
VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
VALUES[65:91] = VALUES[97:123]


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """base to the powers 0 to count - 1, modulo 2 ** 64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct five-word shingles, ignoring ASCII case.

    A text of fewer words gives one shingle of them all; one without words gives none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]) + b" ", np.uint8)
    room = 1 << int(len(data)).bit_length()
    sums = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[data] * powers(FACTOR, room)[:len(data)], dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    words = mix((sums[ends] - sums[starts]) * powers(INVERSE, room)[starts] + (ends - starts).astype(np.uint64))
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        runs = mix(runs + words[k:k + len(runs)])
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            out.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = mix(short + word)
            out.append(short if b > a else short[:0])
    return out


def slices(batches: Iterable[pa.RecordBatch], most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their ``text`` stays near ``most`` bytes; a longer text is on its own."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
