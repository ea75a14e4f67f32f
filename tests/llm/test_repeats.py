"""Suffix order against sorting, and removed passages against a search for every window."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tidemark.llm import repeats
from tidemark.llm.repeats import remove_repeats, sort_suffixes, without_repeats
from pyspark.sql import functions as F


def test_suffix_order():
    draw = random.Random(1)
    for _ in range(60):
        strings = [bytes(draw.choices(b"ab\xff\0", k=draw.randrange(0, 12))) for _ in range(draw.randrange(1, 9))]
        owner, size, common = sort_suffixes(strings)
        found = [strings[o][len(strings[o]) - n:] for o, n in zip(owner, size)]
        assert found == sorted(s[i:] for s in strings for i in range(len(s) + 1))
        for a, b, n in zip(found, found[1:], common[1:]):
            assert n == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def plain_removed(texts: dict[int, bytes]) -> dict[int, bytes]:
    seen, out = set(), {}
    for doc in sorted(texts):
        text, gone = texts[doc], set()
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(text[i:i + 100])
        out[doc] = bytes(b for i, b in enumerate(text) if i not in gone)
    return out


@pytest.mark.parametrize("large", [repeats.LARGE_ANCHOR, 2_000, 0])
def test_every_repeat_is_removed(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_ANCHOR", large)
    draw = random.Random(2)

    def some(n: int) -> str:
        return "".join(draw.choices("abcdefgh é日", k=n))

    passages = [some(n) for n in (90, 99, 100, 101, 130, 400)]
    texts = ["", "short", "x" * 300, "x" * 99, "xy" * 200, None]
    for _ in range(60):
        texts.append(some(draw.randrange(60)) + draw.choice(passages) + some(draw.randrange(200)) + draw.choice(passages)[7:])
    texts += [texts[10], texts[11][:150] + texts[12], texts[13] * 3]
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", 5_000)
    docs = spark.createDataFrame([(3 * i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ranges string")
    binary = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).repartition(4)
    found = without_repeats(binary, lambda text, runs: (repeats.remaining(text, runs),), "rest binary").collect()
    expected = plain_removed({3 * i: (t or "").encode() for i, t in enumerate(texts)})
    assert {r.doc_id: bytes(r.rest) for r in found} == expected
    cleaned = remove_repeats(docs)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {d: t.decode("utf-8", "ignore") for d, t in expected.items()}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_no_task_sorts_all_surroundings_of_a_common_line(spark, monkeypatch):
    draw, most = random.Random(4), 20_000
    monkeypatch.setattr(repeats, "LARGE_ANCHOR", most)
    monkeypatch.setattr(repeats, "SORTED_AT_ONCE", most)

    def sized(strings: pd.DataFrame) -> pd.DataFrame:
        assert strings["string"].str.len().sum() < 5 * most
        return later_windows(strings)

    later_windows = repeats.later_windows
    monkeypatch.setattr(repeats, "later_windows", sized)
    line = "".join(draw.choices("abcdefgh", k=90))
    texts = {i: "".join(draw.choices("abcdefgh", k=60)) + line + "".join(draw.choices("abcdefgh", k=60)) for i in range(2_000)}
    texts |= {i + 2_000: "new " + texts[i][20:180] for i in range(0, 2_000, 9)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = plain_removed({i: t.encode() for i, t in texts.items()})
    assert {r.doc_id: r.text.encode() for r in remove_repeats(docs).collect()} == expected
