"""Generators: repeatable for a seed whatever the partitioning, valid ids and
card numbers, exact paced times; and the scalar functions they use."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from conftest import rows_of
from pyspark.sql import functions as F

from tidemark.functions.scalars import card_valid, name_uuid, wrap_int32
from tidemark.plans import generate
from tidemark.sources import logs

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def luhn_ok(digits: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d = d * 2 - 9 if d * 2 > 9 else d * 2
        total += d
    return total % 10 == 0


def test_name_uuid_vectors(spark):
    texts = ["Alpha", "Café", "small ring", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r.t: r.u for r in df.select("t", name_uuid(F.col("t")).alias("u")).collect()}
    assert got == {t: _py_name_uuid(t) for t in texts}
    assert got["Alpha"] == "6132295f-cf55-30fb-8b0a-944ef322a598"
    assert got[""] == "d41d8cd9-8f00-3204-a980-0998ecf8427e"


def _py_name_uuid(text: str) -> str:
    import hashlib
    b = bytearray(hashlib.md5(text.encode("utf-8")).digest())
    b[6] = (b[6] & 0x0F) | 0x30
    b[8] = (b[8] & 0x3F) | 0x80
    return str(uuid.UUID(bytes=bytes(b)))


def test_wrap_int32(spark):
    vals = [0, 2147483647, 2147483648, -2147483648, -2147483649, 4294967296 + 5, -12]
    df = spark.createDataFrame([(v,) for v in vals], "v BIGINT")
    got = [r.w for r in df.select(wrap_int32(F.col("v")).alias("w")).collect()]
    assert got == [((v + 2**31) % 2**32) - 2**31 for v in vals]


def test_card_valid(spark):
    # made-up card numbers: valid, invalid check digit, grouped, too short, letters, empty
    cards = ["4111111111111111", "4111111111111112", "4111-1111 1111-1111", "41111111", "4111a11111111111", "", None]
    df = spark.createDataFrame([(c,) for c in cards], "c STRING")
    got = [r.v for r in df.select(card_valid(F.col("c")).alias("v")).collect()]
    assert got == [True, False, True, False, False, False, False]


def test_generated_orders_repeatable_and_valid(spark, small):
    pool = logs.title_pool(spark, small)
    a = generate.orders_frame(spark, pool, 500, 7)
    b = generate.orders_frame(spark, pool, 500, 7).repartition(5)
    assert rows_of(a) == rows_of(b)
    rows = a.collect()
    titles = {r.title for r in pool.collect()}
    ids = {_py_name_uuid(t) for t in titles}
    assert len({r.order_id for r in rows}) == 500
    for r in rows:
        assert UUID4.match(r.order_id)
        assert r.book_id in ids
        assert 1 <= r.quantity <= 10
        assert len(r.card_number) == 16 and r.card_number.isdigit() and luhn_ok(r.card_number)


def test_generated_books_use_pool_titles(spark, small):
    pool = logs.title_pool(spark, small)
    rows = generate.books_frame(spark, pool, 300, 1).collect()
    titles = {r.title for r in pool.collect()}
    assert sorted(r.row_no for r in rows) == list(range(300))
    assert all(r.book_title in titles and r.book_id == _py_name_uuid(r.book_title) for r in rows)


def test_paced_feed_times(spark, small):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = generate.paced_feeds_frame(spark, logs.title_pool(spark, small), start, dt.timedelta(seconds=60), 3)
    rows = df.collect()
    books = sorted(r.seq_no for r in rows if r.feed == "books")
    orders = sorted(r.seq_no for r in rows if r.feed == "orders")
    assert books == list(range(9)) and orders == list(range(15))
    for r in rows:
        period = 7000 if r.feed == "books" else 4000
        at = r.at.replace(tzinfo=dt.timezone.utc) if r.at.tzinfo is None else r.at
        assert at == start + dt.timedelta(milliseconds=500 + r.seq_no * period)


def test_append_orders_continue_offsets(spark, small):
    log = logs.order_log(spark, small)
    ends = {r.partition: r.m for r in log.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    new = generate.append_orders_on_demand(spark, small, 50).collect()
    existing = {r.value.order_id for r in log.where(F.col("value").isNotNull()).collect()}
    seen = set()
    for r in new:
        assert r.partition in ends and r.offset > ends[r.partition]
        assert (r.partition, r.offset) not in seen
        seen.add((r.partition, r.offset))
        assert r.key == r.value.order_id and r.value.order_id not in existing
    per = {}
    for r in new:
        per.setdefault(r.partition, []).append(r.offset)
    for p, offs in per.items():
        assert sorted(offs) == list(range(ends[p] + 1, ends[p] + 1 + len(offs)))
