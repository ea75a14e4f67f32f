"""Streaming jobs fed in several batches, stopped and restarted on the same
checkpoint, must end with the batch snapshot."""

from __future__ import annotations

import uuid

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from trace import FINAL, logs_upto

from tidemark.operators import wire
from tidemark.operators.records import order_rows
from tidemark.plans import books as book_jobs
from tidemark.plans import totals
from tidemark.plans import wire as wire_jobs
from tidemark.session import scratch_root
from tidemark.sources import logs
from tidemark.streaming import jobs
from tidemark.streaming.restarts import resumed_totals
from tidemark.streaming.sinks import read_changelog_table


def _run_dir(spark, name):
    return f"{scratch_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def _land(df, folder, name, parts, salt):
    """Write ``df`` as ``parts`` files named for ``name``: one landing."""
    df.repartition(parts).write.mode("append").parquet(f"{folder}/{name}-{salt}")


def _split(df, n):
    return df.randomSplit([1.0] * n, seed=3)


def test_book_totals_stream_restarts(spark, medium):
    run = _run_dir(spark, "totals")
    src = f"{run}/src"
    bl, ol = logs.book_log(spark, medium), logs.order_log(spark, medium)
    b_parts, o_parts = _split(bl, 3), _split(ol, 3)
    for i in range(3):
        _land(b_parts[i], f"{src}/books", "book_log", 2, i)
        # copies landing again in a later batch must count once
        _land(o_parts[i].unionByName(o_parts[max(i - 1, 0)]), f"{src}/orders", "order_log", 2, i)
        books_s = spark.readStream.schema(logs.BOOK_LOG).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(f"{src}/books")
        orders_s = spark.readStream.schema(logs.ORDER_LOG).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(f"{src}/orders")
        jobs.start_book_totals(books_s, orders_s, f"{run}/ck", f"{run}/changes").awaitTermination()
    got = read_changelog_table(spark, f"{run}/changes", ["key"])
    assert rows_of(got) == rows_of(totals.book_totals(spark, medium))


def test_trace_in_three_batches(spark):
    run = _run_dir(spark, "trace")
    for lo, hi, expected in [(1, 4, {("A", "A", "Alpha", 7)}), (5, 9, set()), (10, 16, FINAL)]:
        b, o, _ = logs_upto(spark, hi, lo)
        b.write.mode("append").parquet(f"{run}/books/b{lo}")
        o.write.mode("append").parquet(f"{run}/orders/o{lo}")
        bs = spark.readStream.schema(logs.BOOK_LOG).option("recursiveFileLookup", "true").parquet(f"{run}/books")
        os_ = spark.readStream.schema(logs.ORDER_LOG).option("recursiveFileLookup", "true").parquet(f"{run}/orders")
        jobs.start_book_totals(bs, os_, f"{run}/ck", f"{run}/changes").awaitTermination()
        assert {tuple(r) for r in read_changelog_table(spark, f"{run}/changes", ["key"]).collect()} == expected


def test_landing_moves_and_keeps_no_more_than_the_totals_need(spark):
    """One partition of orders lands in several files, read in several batches, without what the totals do not read."""
    path, (books, orders) = _run_dir(spark, "landing"), (log.coalesce(1) for log in logs_upto(spark)[:2])
    found = resumed_totals(spark, (books, orders), (books.limit(0), orders.limit(0)), path)
    assert {tuple(r) for r in found.drop("total_at_stop").collect()} == FINAL
    landed = logs.order_log(spark, f"{path}/landed")
    assert landed.where("value.card_number IS NOT NULL OR value.order_id IS NOT NULL").count() == 0
    assert landed.count() == orders.count() and len(landed.inputFiles()) >= 4
    assert spark.read.parquet(f"{path}/changes").select("batch_id").distinct().count() >= 2


def test_resumed_totals(spark):
    parts = [logs_upto(spark, 7)[:2], logs_upto(spark, 99, 6)[:2]]  # two records land in both
    found = resumed_totals(spark, *parts, _run_dir(spark, "resumed"))
    assert rows_of(found) == [("A", 11, "A", "Alpha 3e", 0), ("C", None, "X", "Gamma", 7)]


def test_latest_books_and_units_streams(spark, small):
    assert rows_of(jobs.latest_books_stream(spark, small)) == rows_of(book_jobs.latest_books(spark, small))
    assert rows_of(jobs.units_by_book_stream(spark, small)) == rows_of(totals.units_by_book(spark, small))


# Per stream: the log it reads, how it starts, the key of its table (none: rows are appended) and the batch result.
RESTARTED = {
    "units_by_book": ("order_log", jobs.start_units_by_book, ["book_id"], totals.units_by_book),
    "latest_books": ("book_log", jobs.start_latest_books, ["key"], book_jobs.latest_books),
    "wire_totals": ("topic_records", None, ["key"], wire_jobs.book_totals_from_wire),
    "landed_records": ("topic_records", jobs.start_dedup_records, None,
                       lambda spark, tables: logs.topic_records(spark, tables).dropDuplicates(logs.IDENTITY)),
    "order_scan": ("order_log", jobs.start_order_scan, None,
                   lambda spark, tables: order_rows(logs.order_log(spark, tables)).drop("topic")),
}


@pytest.mark.parametrize("name", sorted(RESTARTED))
def test_stop_and_restart(spark, small, name):
    """Later records land first; then the stream is resumed over the others and copies of some that it has read."""
    table, start, key, batch = RESTARTED[name]
    if start is None:
        registry = wire.load_registry(logs.registry_schemas(spark, small))

        def start(rows, *paths):
            return jobs.start_wire_totals(rows, registry, *paths)
    run, records = _run_dir(spark, name), logs.read_table(spark, small, table)
    for part in (F.col("offset") % 3 > 0, F.col("offset") % 2 == 0, F.col("offset") % 3 == 0):
        records.where(part).write.mode("append").parquet(logs.table_path(run, table))
        start(logs.read_table_stream(spark, run, table), f"{run}/state", f"{run}/out").awaitTermination()
    expected = batch(spark, small)
    found = read_changelog_table(spark, f"{run}/out", key) if key else spark.read.parquet(f"{run}/out")
    assert rows_of(found.select(expected.columns)) == rows_of(expected)


def test_streams_match_sql(spark, small):
    from conftest import sql_rows
    assert rows_of(jobs.scan_order_stream(spark, small)) == sql_rows(small, jobs.SCAN_ORDER_STREAM_SQL)
    assert rows_of(jobs.dedup_landed_records_stream(spark, small)) == sql_rows(
        small, jobs.DEDUP_LANDED_RECORDS_STREAM_SQL)


def test_dedup_and_scan_streams(spark, small):
    dedup = jobs.dedup_landed_records_stream(spark, small)
    assert rows_of(dedup) == rows_of(logs.topic_records(spark, small).dropDuplicates(["topic", "partition", "offset"]))
    scan = jobs.scan_order_stream(spark, small)
    expected = logs.order_log(spark, small).dropDuplicates(["topic", "partition", "offset"]).select(
        "key", "value.order_id", "value.book_id", "value.quantity", "value.card_number", "partition", "offset",
        "timestamp")
    assert rows_of(scan) == rows_of(expected)


def test_wire_stream_equals_wire_batch(spark, small):
    got = jobs.book_totals_from_wire_stream(spark, small)
    assert rows_of(got) == rows_of(wire_jobs.book_totals_from_wire(spark, small))


def test_wire_stream_publishes_tombstones(spark, small):
    """Hidden keys are published as tombstones: null count value."""
    run = _run_dir(spark, "wire")
    reg = wire.load_registry(logs.registry_schemas(spark, small))
    env = spark.readStream.schema(logs.ENVELOPE).option("pathGlobFilter", "topic_records.parquet").parquet(small)
    jobs.start_wire_totals(env, reg, f"{run}/ck", f"{run}/changes").awaitTermination()
    log = spark.read.parquet(f"{run}/changes")
    deletes = log.where(F.col("op") == "delete")
    assert deletes.where(F.col("count_value").isNotNull()).count() == 0
