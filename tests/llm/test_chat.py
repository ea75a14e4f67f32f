"""Record layouts, reversible formatting and digests; all chat texts are made up for the test."""

from __future__ import annotations

import hashlib
import json
import random

from tidemark.llm.chat import Template, canonical_turns, format_turns, formatted_chat_digests

RECORDS = [
    {"id": 1, "messages": [{"role": "user", "content": "hi", "x": [1]}, {"role": "assistant", "content": None}]},
    {"id": "b", "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    {"id": 3, "prompt": "p", "completion": "c", "extra": {"id": 9}},
    {"id": 4, "instruction": "i", "input": "n", "output": "o"},
    {"conv_id": 5, "turn": 7, "role": "user", "text": "t"},
    {"unknown": 1}, [1, 2],
]


def test_fingerprints_select_layouts(spark):
    lines = [json.dumps(r) for r in RECORDS] + ["no json", None]
    turns = canonical_turns(spark.createDataFrame([(line, 1) for line in lines], "record string, role int"))
    assert sorted((tuple(r) for r in turns.collect()), key=str) == sorted([
        ("messages", "1", 0, "user", "hi"), ("messages", "1", 1, "assistant", ""),
        ("from and value", "b", 0, "user", "q"), ("from and value", "b", 1, "assistant", "a"),
        ("prompt", "3", 0, "user", "p"), ("prompt", "3", 1, "assistant", "c"),
        ("instruction", "4", 0, "system", "i"), ("instruction", "4", 1, "user", "n"),
        ("instruction", "4", 2, "assistant", "o"), ("turn rows", "5", 7, "user", "t"),
        (None, None, None, "", '{"unknown": 1}'), (None, None, None, "", "[1, 2]"),
        (None, None, None, "", "no json"), (None, None, None, "", "")], key=str)
    assert format_turns(turns).count() == 10


def test_fields_of_other_layouts_do_not_hide_a_conversation(spark):
    records = [{"id": 1, "instruction": "i", "input": "n", "output": "o", "text": "i n o"},
               {"id": 2, "messages": [{"role": "user", "content": "hi"}], "prompt": "hi"},
               {"id": 3, "instruction": "i", "output": "o"}]
    turns = canonical_turns(spark.createDataFrame([(json.dumps(r),) for r in records], "record string"))
    assert sorted(tuple(r) for r in turns.collect()) == [
        ("instruction", "1", 0, "system", "i"), ("instruction", "1", 1, "user", "n"), ("instruction", "1", 2, "assistant", "o"),
        ("instruction", "3", 0, "system", "i"), ("instruction", "3", 1, "assistant", "o"), ("messages", "2", 0, "user", "hi")]


def test_template_is_reversible():
    draw, template = random.Random(1), Template()
    parts = ["<s>", "</s>", "[INST]", "[/INST]", " [/INST]", "<", "\\", "[", "s>", "a", "\n", "<\\s>", "[\\\\INST]"]
    for _ in range(2000):
        turns = [tuple("".join(draw.choices(parts, k=draw.randrange(6))) for _ in "ab") for _ in range(3)]
        written = [template.write(*turn) for turn in turns]
        assert list(template.read("".join(w[0] for w in written))) == turns
        for (text, start, end), (_, said) in zip(written, turns):
            assert template.unescape(text[start:end]) == said
            assert not any(control in text[start:end] for control in template.controls)


def test_digests(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]", 0), (1, 1, "assistant", "é\n", 0), (1, 2, "assistant", "x" * 9999, 0),
            (2, 1, None, None, 0), (2, None, "assistant", "first", 0), (None, 1, "user", "no id", 0),
            (3, 0, "user", "twice", 0), (3, 0, "user", "twice", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conversation int")
    found = {r.conv_id: r for r in formatted_chat_digests(table.repartition(4)).collect()}
    assert len(found) == 4
    for key, row in found.items():
        turns = sorted((r[1:4] for r in rows if r[0] == key), key=lambda t: -1 if t[0] is None else t[0])
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert formatted_chat_digests(table.limit(0)).count() == 0
