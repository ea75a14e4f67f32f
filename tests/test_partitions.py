"""Topics with a new number of partitions."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidemark.functions.murmur import murmur2
from tidemark.plans import partitions, wire
from tidemark.plans.partitions import move_consumer_groups, repartition_topics, repartitioned
from tidemark.sources import logs


def test_published_hash_values():
    values = {b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
              b"a-little-bit-longer-string": -1486304829,
              b"lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971, b"abc": 479470107}
    assert murmur2(pd.Series(list(values))).tolist() == list(values.values())
    assert murmur2(pd.Series([b"foobar"])).tolist() == [-790332482] and len(murmur2(pd.Series([None, b""]))) == 2


def test_records_keep_their_content_and_order(spark, medium):
    found = repartition_topics(spark, medium).cache()
    source = logs.topic_records(spark, medium).dropDuplicates(logs.IDENTITY)
    old = ["key", "value", "topic", "source_partition", "source_offset", "timestamp"]
    assert rows_of(found.select(old)) == rows_of(source.selectExpr(
        "key", "value", "topic", "partition AS source_partition", "offset AS source_offset", "timestamp"))
    ends = found.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset") + 1, F.count("*"), F.count_distinct("offset"))
    assert all(r[2] == 0 and r[3] == r[4] == r[5] and 0 <= r[1] < 12 for r in ends.collect())
    assert found.where("key is not null").groupBy("topic", "key").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()
    rows = sorted(found.select("topic", "partition", "source_partition", "source_offset", "offset").collect())
    assert [r.offset for r in rows] == [r.offset for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset))]


def test_records_without_a_key(spark):
    rows = [(None, b"v", "t", p, 5, None) for p in (0, 3, 14)]
    table = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert {(r.source_partition, r.partition) for r in repartitioned(table).collect()} == {(0, 0), (3, 3), (14, 2)}


@pytest.mark.parametrize("block_bits", [3, 16])
def test_groups_go_on_where_they_stopped(spark, medium, tmp_path, monkeypatch, block_bits):
    monkeypatch.setattr(partitions, "BLOCK_BITS", block_bits)
    found = {tuple(r[:3]): tuple(r[3:]) for r in move_consumer_groups(spark, medium, str(tmp_path / "moved"), 5).collect()}
    old = logs.topic_records(spark, medium).dropDuplicates(logs.IDENTITY).orderBy("topic", "partition", "offset").collect()
    latest, written = {}, defaultdict(list)
    for r in old:
        latest[r.topic, r.partition] = time = max(r.timestamp, latest.get((r.topic, r.partition), r.timestamp))
        new = r.partition if r.key is None else int(murmur2(pd.Series([bytes(r.key)]))[0]) & 0x7FFFFFFF
        written[r.topic, new % 5].append((time, r.partition, r.offset))
    stands = {(r.group_id, r.topic, r.partition): r.position for r in wire.latest_committed_offsets(spark, medium).collect()}
    expected = {}
    for group, topic in {key[:2] for key in stands}:
        for new in range(5):
            unread = [offset >= stands.get((group, topic, p), offset + 1) for _, p, offset in sorted(written[topic, new])]
            start = unread.index(True) if any(unread) else len(unread)
            expected[group, topic, new] = start, sum(unread), len(unread) - start - sum(unread)
    assert found == expected
    commits = spark.read.parquet(str(tmp_path / "moved/consumer_offsets.parquet"))
    assert {(r.group_id, r.topic, r.partition): r.committed_offset for r in commits.collect()} == {k: v[0] for k, v in found.items()}
