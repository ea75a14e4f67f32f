"""Patterns against plain regular expressions, and what the field adds; all data are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from tidemark.llm import pii

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text: str) -> list[tuple]:
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = "".join(d if i % 2 == 0 else str(2 * int(d)) for i, d in enumerate(digits[::-1]))
            luhn = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn and doubled or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_patterns():
    draw = random.Random(7)
    parts = ["a", "b.c", "@", "1", "255", "256", ".", "-", " ", "+4", "(", ")", "4111 1111 1111 1111", "é", "\n", "_", "00",
             "x@y.org", "10.0.0.1", "+49 (30) 123-4567"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert pii.pattern_spans(text) == plain_spans(text), text
    for long in ("a" * 200_000, "1" * 200_000, "a@" * 50_000, "+1 " * 50_000, "1." * 50_000):
        pii.pattern_spans(long)
        pii.Words().add(0, long, [])


def people(spark):
    draw = random.Random(1)
    rows = []
    for i in range(300):
        number = "".join(draw.choices("123456789", k=11))
        rows.append((i, f"call +{number} or write p{i}@mail.example.org on page {i % 90} of {draw.randrange(2000)} .", "c"))
    rows += [(900, "Ring +49301234567 today. Later: 49301234567, again (49-30-1234567). Room 12 in 1999.", "c"),
             (901, None, None), (902, "", "c"), (903, "nothing here at all", "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_field_carries_labels_to_similar_words(spark):
    found = {r.doc_id: r.spans for r in pii.find_personal_data(people(spark)).collect()}
    text = "Ring +49301234567 today. Later: 49301234567, again (49-30-1234567). Room 12 in 1999."
    spans = [(s.kind, text[s.start:s.end], s.by_pattern) for s in found[900]]
    assert spans == [("phone", "+49301234567", True), ("phone", "49301234567", False), ("phone", "49-30-1234567", False)]
    assert found[901] == found[902] == found[903] == []
    assert all(len(found[i]) == 2 for i in range(300))


def test_numbers_written_with_spaces_are_found_again(spark):
    text = ("Ring +1 (017) 555-7713 today. Later 017-555-7713, 10175557713, (017) 555 7713 or 001 017 555 77 13. "
            "Room 12 017 555 7713 in 1999, not 017 555 7714.")
    docs = people(spark).union(spark.createDataFrame([(950, text, "c")], "doc_id long, text string, spans string"))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end], s.by_pattern) for s in found[950]] == [
        ("phone", "+1 (017) 555-7713", True), *(("phone", again, False) for again in (
            "017-555-7713", "10175557713", "(017) 555 7713", "001 017 555 77 13", "017 555 7713"))]


def test_every_mention_in_a_long_text_is_found(spark):
    text = "Ring 49301234567 or so. " * 40 + "That is +49301234567 today. " + "Ring 49301234567 or so. " * 40
    docs = people(spark).union(spark.createDataFrame([(960, text, "c")], "doc_id long, text string, spans string"))
    found = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [s.by_pattern for s in found[960]] == [False] * 40 + [True] + [False] * 40


def test_masking_keeps_columns(spark):
    docs = people(spark)
    masked = {r.doc_id: r for r in pii.mask_personal_data(docs).collect()}
    assert masked[5].text.startswith("call [phone] or write [email] on page 5 of") and masked[5].spans == "c"
    assert masked[901].text is None and masked[903].text == "nothing here at all"
    assert pii.mask_personal_data(docs.limit(0)).schema == docs.schema
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_message_passing_is_exact_on_a_chain():
    words = pii.Words()
    words.features = np.random.default_rng(0).normal(size=(4, 12)).tolist()
    words.labels, words.edges = [0, 2, 0, 0], ([(0, 1), (1, 2)], [(2, 3)])
    field = pii.SkipChainField(pii.Words())
    rng = np.random.default_rng(1)
    field.weights, field.pairs = rng.normal(size=(12, 5)), [(p + p.T) / 2 for p in rng.normal(size=(2, 5, 5))]
    own, total = np.array(words.features) @ field.weights, np.zeros((4, 5))
    for y in np.ndindex(5, 5, 5, 5):
        if y[1] == 2:
            weight = np.exp(sum(own[i, y[i]] for i in (0, 2, 3)) + field.pairs[0][y[0], y[1]]
                            + field.pairs[0][y[1], y[2]] + field.pairs[1][y[2], y[3]])
            for i in range(4):
                total[i, y[i]] += weight
    assert np.allclose(field.marginals(words), total / total.sum(1, keepdims=True), atol=1e-3)
