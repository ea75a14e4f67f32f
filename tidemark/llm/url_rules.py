"""URL filter rules as wildcard patterns, all simulated at once by a bit-parallel automaton.

A rule's pattern is laid out over the bits of 64-bit words, one bit per character.
Reading a character shifts every pattern on by one state and masks out those that
do not expect it (Shift-And); a ``*`` is a state that keeps its bit whatever comes.
A whole batch of URLs takes each step together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: URLs that step together; bounds the memory of their state.
URLS_AT_ONCE = 4096


#: Stands between host and path; no UTF-8 text holds this byte, so a ``*`` cannot cross it unseen.
BORDER = b"\xff"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host with a path, such as ``example.com/en/``; it covers subdomains and longer paths."""

    verdict: str
    site: str

    @property
    def glob(self) -> bytes:
        host, slash, path = self.site.partition("/")
        return b"*." + host.encode() + BORDER + (slash + path).encode() + b"*"


RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))


class WildcardAutomaton:
    """Which of many glob patterns (``*`` only) match whole byte strings."""

    def __init__(self, globs: list[bytes]):
        states: list[int | None] = []  # the byte each state expects; None before the first of a pattern
        start, stays, self.ends = [], [], []
        for glob in globs:
            start.append(len(states))
            states.append(None)
            for byte in glob:
                if byte == ord("*"):
                    stays.append(len(states) - 1)
                else:
                    states.append(byte)
            self.ends.append(len(states) - 1)
        self.words = 1 + (len(states) - 1) // 64
        self.start, self.stays = self._mask(start), self._mask(stays)
        self.expects = np.stack([self._mask([s for s, b in enumerate(states) if b == byte]) for byte in range(256)])

    def _mask(self, states: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for s in states:
            mask[s // 64] |= np.uint64(1 << s % 64)
        return mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A boolean row per text and column per pattern."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")  # texts that still have characters come first
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        live = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(live):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.expects[data[begins[:n] + at]]) | (now & self.stays)
        found = np.zeros((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            found[order, k] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty for a null or a text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"(?s)/.*", 0)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, otherwise: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for ``pages`` (page_id, url).

    The longest rule that fits decides; equal ones go to the first given. Without one,
    ``rule`` is null and the verdict is ``otherwise``. Null, empty and malformed URLs
    have an empty host and path, which no rule fits. Each row is judged by itself.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r.site))
    sites = pa.array([r.site for r in ranked] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [otherwise])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton([r.glob for r in ranked])
        for whole in batches:
            for at in range(0, whole.num_rows, URLS_AT_ONCE):
                batch = whole.slice(at, URLS_AT_ONCE)
                urls = [b"." + host.encode() + BORDER + path.encode()
                        for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
                fits = automaton.matches(urls)
                best = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked)))
                yield pa.RecordBatch.from_arrays([*batch.columns, sites.take(best), verdicts.take(best)],
                                                 ["page_id", "host", "path", "rule", "verdict"])

    host, path = url_parts(F.col("url"))
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the host and path rules on every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
