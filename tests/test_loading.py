"""Loading the topics in one run and in several, against the separate decoding jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidemark.operators import wire
from tidemark.plans import loading
from tidemark.plans import wire as wire_plans
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.sources.stored import StoredTable


@pytest.fixture(scope="module", params=["small", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def loaded(spark, folder):
    return loading.load_topics(spark, folder).cache()


def test_rows_equal_the_decoded_topics(spark, folder, loaded):
    for topic, decode in ((logs.BOOKS_TOPIC, wire_plans.decode_book_records), (logs.ORDERS_TOPIC, wire_plans.decode_order_records)):
        expected = decode(spark, folder)
        columns = [c for c in expected.columns if c not in ("schema_id", "deleted")]
        assert rows_of(loaded.where(F.col("topic") == topic).select(columns)) == rows_of(expected.select(columns))
    assert loaded.where("status = 'row' and topic = 'shop.counts' and total is not null").count() > 0
    assert loaded.where("status = 'delete' and coalesce(book_id, book_title) is not null").count() == 0


def test_quarantine_equals_the_report_of_corrupt_records(spark, folder, loaded):
    columns = ["topic", "partition", "offset", "timestamp", "reason"]
    found = loaded.where("status = 'quarantined' and reason <> 'null_order'").select(columns)
    assert rows_of(found) == rows_of(wire_plans.corrupt_record_report(spark, folder).select(columns))
    assert loaded.count() == logs.topic_records(spark, folder).select(logs.IDENTITY).distinct().count()


def test_runs_add_up_to_one(spark, folder, loaded):
    records = logs.topic_records(spark, folder)
    registry = wire.load_registry(logs.registry_schemas(spark, folder))
    path = new_run_dir(spark, "test-tables")
    store = StoredTable(spark, path)
    counts = []
    # later files may hold earlier offsets, and records that were loaded before
    for part in ("offset % 100 >= 40", "partition = 0 and offset > 20", "false", "true", "true"):
        loading.load_new_records(records.where(part), registry, path)
        counts.append(loading.loaded_records(spark, path).count())
    assert counts[0] <= counts[1] == counts[2] < counts[3] == counts[4]
    assert rows_of(loading.loaded_records(spark, path)) == rows_of(loaded)
    last = spark.read.parquet(f"{path}/{store.folders()[-1]}/orders")
    assert last.count() == 0  # the last run found nothing new


def test_odd_records(spark):
    """Made-up envelopes: a null order, deletes, an empty value and a topic that is not loaded."""
    rows = [(None, None, logs.ORDERS_TOPIC, 0, 0), (b"k", None, logs.BOOKS_TOPIC, 0, 0), (b"k", None, logs.COUNTS_TOPIC, 0, 1),
            (b"k", b"", logs.BOOKS_TOPIC, 0, 70_000), (b"k", b"", logs.BOOKS_TOPIC, 0, 70_000), (b"k", b"x", "shop.other", 0, 0)]
    table = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(0)))
    path = new_run_dir(spark, "test-tables")
    loading.load_new_records(table, {}, path)
    found = {(r.topic, r.offset): (r.status, r.reason) for r in loading.loaded_records(spark, path).collect()}
    assert found == {(logs.ORDERS_TOPIC, 0): ("quarantined", "null_order"), (logs.BOOKS_TOPIC, 0): ("delete", None),
                     (logs.COUNTS_TOPIC, 1): ("delete", None), (logs.BOOKS_TOPIC, 70_000): ("quarantined", "empty")}


def test_a_failed_run_leaves_no_trace(spark, small, monkeypatch):
    records = logs.topic_records(spark, small)
    registry, path = wire.load_registry(logs.registry_schemas(spark, small)), new_run_dir(spark, "test-tables")

    def fail(*_):
        raise RuntimeError("lost before the list was written")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "publish", fail)
        with pytest.raises(RuntimeError):
            loading.load_new_records(records, registry, path)
    assert loading.loaded_records(spark, path).count() == 0
    loading.load_new_records(records, registry, path)
    assert loading.loaded_records(spark, path).count() == records.select(logs.IDENTITY).distinct().count()


def test_ranges_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(loading, "BLOCK", 10)
    offsets = [0, 1, 2, 4, 8, 9, 10, 11, 25, 25]
    records = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    ranges = loading.offset_ranges(records)
    assert sorted((r.first, r.last) for r in ranges.collect()) == [(0, 2), (4, 4), (8, 9), (10, 11), (25, 25)]
    every = spark.createDataFrame([(t, p, o) for t in "tu" for p in (0, 1) for o in range(30)], records.schema)
    left = {tuple(r) for r in loading.not_in_ranges(every, ranges).collect()}
    assert left == {tuple(r) for r in every.collect()} - {("t", 0, o) for o in offsets}
