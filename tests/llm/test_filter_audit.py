"""Every order of the filters, applied one by one to plain lists."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tidemark.llm import filter_audit

COLUMNS = ("part", "filter_order", "step", *filter_audit.COUNTS, "shapley")


def failed(doc_id, text, texts) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(t == text and i < doc_id for i, t in texts)}
    return "".join(letter for letter, fail in fails.items() if fail)


def plain_audit(docs, labels) -> set[tuple]:
    texts = [(i, t or "") for i, t, _ in docs]
    rows = {}
    for part in {s or "" for _, _, s in docs}:
        members = [(i, failed(i, t or "", texts)) for i, t, s in docs if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = dict(members)
            for step, f in enumerate(order, 1):
                removed = [i for i, fails in left.items() if f in fails]
                redundant = sum(f in fails and i not in left for i, fails in members)
                left = {i: fails for i, fails in left.items() if f not in fails}
                shapley[f] += len(removed)
                rows[part, order, step] = (len(left), len(removed), redundant, sum(fails == f for _, fails in members),
                                           *(sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)))
        for (p, order, step), row in list(rows.items()):
            if p == part:
                rows[p, order, step] = (*row, shapley[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_all_orders(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdé", k=4)) for _ in range(200)]
    texts = [None, "", " \x0b\n", " ".join(words[:50]), " ".join(words[:49]), "\x0c".join([*words[:65], *words[:35]]),
             " ".join([*words[:64], *words[:36]]), "A" * 5 + "b" * 95, "A" * 6 + "b" * 94, "a|b"]
    for _ in range(60):
        some = draw.choices(words[:draw.choice([20, 200])], k=draw.choice([10, 49, 50, 51, 90]))
        texts.append(draw.choice([" ", "\n"]).join(some) + draw.choice(["", " #", " " + "ABC" * 20]))
    texts += draw.choices(texts, k=40)
    docs = [(n * 7 % 997, text, draw.choice([None, "", "web", "books"])) for n, text in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i, _, _ in docs if draw.random() < 0.7}
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame([(i, *m, "clash") for i, m in labels.items()], "doc_id long, quality int, toxic int, part string")
    found = filter_audit.audit_orders(filter_audit.failure_cells(table.repartition(5), marks))
    assert found.columns == list(COLUMNS)
    rows = found.collect()
    assert len(rows) == 600 * 3 and {tuple(r) for r in rows} == plain_audit(docs, labels)
    assert filter_audit.audit_orders(filter_audit.failure_cells(table.limit(0), marks)).count() == 0


def test_rows_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "same", "s"), (None, "same", "s"), (4, "same", "s"), (4, "same", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(None, 1, 1), (4, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int")
    cells = {r["mask"]: tuple(r) for r in filter_audit.failure_cells(docs, labels).where("documents > 0").collect()}
    assert cells == {1: ("s", 1, 1, 1, 1), 17: ("s", 17, 3, 1, 1)}
