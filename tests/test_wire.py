"""Byte-level checks of the Avro encoding and decoding, with an independent
pure-Python reader to check the corruption reasons against."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tidemark.functions import avro
from tidemark.operators import wire
from tidemark.plans import wire as wire_jobs
from tidemark.sources import logs

BOOK_V1 = wire.parse_schema(1, "shop.books-value", 1, json.dumps(
    {"type": "record", "name": "Book", "fields": [{"name": "book_id", "type": "string"},
                                                  {"name": "book_title", "type": "string"}]}))
ORDER_V1 = wire.parse_schema(2, "shop.orders-value", 1, json.dumps(
    {"type": "record", "name": "Order", "fields": [
        {"name": "order_id", "type": "string"}, {"name": "book_id", "type": "string"},
        {"name": "quantity", "type": "int"}, {"name": "card_number", "type": "string"}]}))
COUNT_V1 = wire.parse_schema(3, "shop.counts-value", 1, json.dumps(
    {"type": "record", "name": "Count", "fields": [
        {"name": "book_id", "type": "string"}, {"name": "book_title", "type": "string"},
        {"name": "total", "type": "int"}]}))
REGISTRY = {1: BOOK_V1, 2: ORDER_V1, 3: COUNT_V1}

# Known Avro bodies: (record, fields, body hex).
VECTORS = [
    ("book", ("A", "Alpha"), "02410A416C706861"),
    ("book", ("", "Café"), "000A436166C3A9"),
    ("order", ("o1", "A", 3, "0"), "046F3102410602 30".replace(" ", "")),
    ("order", ("o5", "A", -12, "0"), "046F3502411702 30".replace(" ", "")),
    ("count", ("A", "Alpha", 300), "02410A416C706861D804"),
    ("count", ("A", "", 2147483647), "024100FEFFFFFF0F"),
]


def test_encode_vectors(spark):
    for kind, vals, body in VECTORS:
        if kind == "book":
            df = spark.createDataFrame([vals], "a STRING, b STRING")
            col = wire.encode_book(F.col("a"), F.col("b"))
            sid = 1
        elif kind == "order":
            df = spark.createDataFrame([vals], "a STRING, b STRING, c INT, d STRING")
            col = wire.encode_order(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
            sid = 2
        else:
            df = spark.createDataFrame([vals], "a STRING, b STRING, c INT")
            col = wire.encode_count(F.col("a"), F.col("b"), F.col("c"))
            sid = 3
        got = df.select(col.alias("v")).first().v
        assert bytes(got).hex().upper() == "00" + format(sid, "08X") + body


def _py_varint(buf: bytes, pos: int):
    raw = 0
    for i in range(5):
        if pos + i >= len(buf):
            return None
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            return raw, i + 1
    return None


def py_reason(value: bytes | None, topic: str) -> str | None:
    """An independent reader, written separately from the Spark jobs."""
    if value is None:
        return None
    if len(value) == 0:
        return "empty"
    if len(value) < 5:
        return "short"
    if value[0] != 0:
        return "magic"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in REGISTRY:
        return "unknown_schema"
    schema = REGISTRY[sid]
    if not schema.compatible_with(wire.READERS[topic]):
        return "mismatch"
    pos = 5
    for _, typ in schema.fields:
        v = _py_varint(value, pos)
        if v is None:
            return "body"
        raw, n = v
        pos += n
        if typ == "string":
            length = (raw >> 1) ^ -(raw & 1)
            if length < 0 or pos + length > len(value):
                return "body"
            pos += length
    return None


def test_corruption_reasons_match_independent_reader(spark):
    good = bytes.fromhex("0000000001" + "02410A416C706861")
    # made-up corrupt values covering each failure of the framing and body
    cases = [
        ("shop.books", good), ("shop.books", None), ("shop.books", b""), ("shop.books", b"\x00\x00\x01"),
        ("shop.books", b"\x01" + good[1:]), ("shop.books", bytes.fromhex("0000000009") + good[5:]),
        ("shop.books", bytes.fromhex("0000000002") + good[5:]),
        ("shop.books", good[:-2]), ("shop.books", bytes.fromhex("0000000001") + b"\x03A"),
        ("shop.books", bytes.fromhex("0000000001") + b"\xff\xff\xff\xff\xff\x01"),
        ("shop.counts", bytes.fromhex("0000000003" + "02410A416C706861D804")),
        ("shop.counts", bytes.fromhex("0000000003" + "02410A416C706861D8")),
        ("shop.orders", bytes.fromhex("0000000002" + "046F310241060230")),
        ("shop.orders", bytes.fromhex("0000000001" + "02410A416C706861")),
    ]
    df = spark.createDataFrame([(t, v, i) for i, (t, v) in enumerate(cases)], "topic STRING, value BINARY, i INT")
    decoded = wire.decode_bodies(df, REGISTRY)
    got = {r.i: r.reason for r in decoded.select("i", wire.corrupt_reason_by_topic(REGISTRY).alias("reason")).collect()}
    assert got == {i: py_reason(v, t) for i, (t, v) in enumerate(cases)}


def test_decode_vectors(spark):
    rows = [(bytes.fromhex("0000000003" + body), i) for i, (k, _, body) in enumerate(VECTORS) if k == "count"]
    df = spark.createDataFrame([("shop.counts", v, i, 0, 0) for v, i in rows],
                               "topic STRING, value BINARY, i INT, partition INT, offset BIGINT")
    df = df.withColumn("key", F.lit(None).cast("binary")).withColumn("timestamp", F.current_timestamp())
    out = wire.decode_topic(df, REGISTRY, logs.COUNTS_TOPIC).select("book_id", "book_title", "total").collect()
    assert sorted(tuple(r) for r in out) == sorted([("A", "Alpha", 300), ("A", "", 2147483647)])


def _py_fields(value: bytes, types: list[str]) -> tuple | None:
    pos, out = 5, []
    for kind in types:
        v = _py_varint(value, pos)
        if v is None:
            return None
        number, pos = (v[0] >> 1) ^ -(v[0] & 1), pos + v[1]
        if kind == "string":
            if number < 0 or pos + number > len(value):
                return None
            out.append(value[pos:pos + number].decode("utf-8", errors="replace"))
            pos += number
        else:
            out.append((number + 2**31) % 2**32 - 2**31)
    return tuple(out)


def test_batches_decode_as_single_records():
    """Random bodies, made up for the test, many of them cut short or not UTF-8."""
    rng = random.Random(5)
    values = [bytes(5) + bytes(rng.choice([0, 1, 2, 4, 6, 65, 128, 200, 255]) for _ in range(rng.randrange(14)))
              for _ in range(20_000)]
    for types in (["string", "int"], ["int", "string", "string"], ["int"]):
        expected = [_py_fields(v, types) for v in values[3:]]
        whole, fields = avro.decode_bodies(pa.array(values, pa.binary())[3:], types)
        assert list(whole) == [e is not None for e in expected]
        assert list(zip(*(f.to_pylist() for f in fields))) == [e for e in expected if e is not None]


def test_round_trip_of_typed_logs(spark, small):
    """Encoding the typed books log and decoding it again returns every value."""
    encoded = wire_jobs.encode_book_records(spark, small).withColumn("topic", F.lit(logs.BOOKS_TOPIC))
    reg = wire.load_registry(logs.registry_schemas(spark, small))
    back = wire.decode_topic(encoded, reg, logs.BOOKS_TOPIC)
    original = logs.book_log(spark, small).distinct().select(
        "partition", "offset", "key", F.col("value.book_id").alias("book_id"),
        F.col("value.book_title").alias("book_title"))
    assert rows_of(back.select("partition", "offset", "key", "book_id", "book_title")) == rows_of(original)


def test_corrupt_report_matches_independent_reader(spark, medium):
    env = logs.topic_records(spark, medium).dropDuplicates(["topic", "partition", "offset"]).collect()
    reg = wire.load_registry(logs.registry_schemas(spark, medium))
    REGISTRY_SAVED = dict(REGISTRY)
    REGISTRY.clear()
    REGISTRY.update(reg)
    try:
        expected = sorted((r.topic, r.partition, r.offset, py_reason(None if r.value is None else bytes(r.value), r.topic))
                          for r in env if r.value is not None and py_reason(bytes(r.value), r.topic) is not None)
    finally:
        REGISTRY.clear()
        REGISTRY.update(REGISTRY_SAVED)
    got = sorted(tuple(r) for r in wire_jobs.corrupt_record_report(spark, medium)
                 .select("topic", "partition", "offset", "reason").collect())
    assert got == expected and len(got) > 0


def test_decode_fails_on_corrupt_counts(spark, medium):
    with pytest.raises(Exception, match="corrupt record shop.counts/"):
        wire_jobs.decode_count_records(spark, medium).collect()


def test_wire_totals_equal_typed_totals_of_decoded_topics(spark, medium):
    """The wire flagship equals the typed flagship run on the decoded topics."""
    from tidemark.plans.totals import book_totals_frame
    reg = wire.load_registry(logs.registry_schemas(spark, medium))
    env = logs.topic_records(spark, medium)
    books = wire.decode_topic(env.dropDuplicates(["topic", "partition", "offset"]), reg, logs.BOOKS_TOPIC)
    orders = wire.decode_topic(env.dropDuplicates(["topic", "partition", "offset"]), reg, logs.ORDERS_TOPIC, False)
    book_log = books.select("key", F.when(~F.col("deleted"), F.struct("book_id", "book_title")).alias("value"),
                            "topic", "partition", "offset", "timestamp")
    order_log = orders.select("key", F.struct("order_id", "book_id", "quantity", "card_number").alias("value"),
                              "topic", "partition", "offset", "timestamp")
    expected = rows_of(book_totals_frame(book_log, order_log))
    got = rows_of(wire_jobs.book_totals_from_wire(spark, medium).drop("count_value"))
    assert got == expected and len(got) > 0
