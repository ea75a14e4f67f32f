"""Text statistics against a plain count, and the robust estimates against junk and numpy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import quality
from tidemark.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
TEXTS = ["", " \n ", "one", "a b c d e a b c d e f", "x\ny\nx\n \n \nx y", "a\xa0b\x1c c #*$%&|<> \r\n c",
         "é " * 40, "the same line of words\n" * 9, "w " * 30000, None]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(quality.WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = Counter(line for line in text.split("\n") if re.search(quality.WORD, line))
    return (len(words), sum(map(len, words)), len(re.findall(quality.SYMBOLS, text)),
            sum(lines.values()) - len(lines), len(repeated))


def test_statistics(spark):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choices("ab \n#", k=draw.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, "s", "clash") for i, t in enumerate(texts)], SCHEMA)
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = {r.doc_id: tuple(r[c] for c in columns) for r in quality.text_statistics(docs).collect()}
    assert found == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_distance_is_that_of_the_inverse_covariance(spark):
    rng = np.random.default_rng(1)
    half = rng.normal(size=(3, 3))
    cov, x, mean = half @ half.T + np.eye(3), rng.normal(size=3), rng.normal(size=3)
    names = list(quality.VECTOR)
    row = dict(zip(names, x.tolist())) | {f"mean_{n}": m for n, m in zip(names, mean.tolist())}
    row |= {f"cov_{a}_{b}": float(cov[names.index(a), names.index(b)]) for a, b in quality.PAIRS}
    found = spark.createDataFrame([row]).select(quality.squared_distance()).first()[0]
    assert np.isclose(found, (x - mean) @ np.linalg.inv(cov) @ (x - mean))


def test_junk_is_rejected_and_does_not_hide_itself(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(400):
        said = draw.choices(words, k=draw.randrange(12, 300))
        junk = i % 5 == 0
        rows.append((i, " ".join(w + "$$$" if junk else w for w in said), ["en", None][i % 2], "s", None))
    rows += [(900, "too short", "en", "s", None), (901, "the same words again " * 20, "en", "s", None),
             (902, None, None, None, None), (903, " ".join(words[:50]), "xx", "alone", None)]
    found = {r.doc_id: r for r in quality.judge_documents(
        spark.createDataFrame(rows, SCHEMA), new_run_dir(spark, "quality-test")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {i for i in range(400) if i % 5 == 0} | {900, 901, 902}
    assert {i for i, r in found.items() if r.base_failed} == {900, 901, 902}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge_documents(docs, new_run_dir(spark, "quality-empty")).count() == 0
