"""Tables stored as folders of files, schema ids of any size, and topics that only grow."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import rows_of
from tidemark import run
from tidemark.functions.avro import header_schema_id
from tidemark.plans import books, totals
from tidemark.session import new_run_dir, passing_run_dir
from tidemark.sources import logs
from tidemark.streaming import jobs


def test_streams_read_folder_tables(spark, small):
    path = new_run_dir(spark, "folder-tables")
    for name in ("book_log", "order_log"):
        logs.read_table(spark, small, name).repartition(3).write.parquet(logs.table_path(path, name))
    found = rows_of(jobs.book_totals_stream(spark, path))
    assert found and found == rows_of(totals.book_totals(spark, small))
    assert rows_of(jobs.latest_books_stream(spark, path)) == rows_of(books.latest_books(spark, small))
    with pytest.raises(FileNotFoundError):
        jobs.dedup_landed_records_stream(spark, path)


def test_schema_ids_above_the_signed_range(spark):
    values = [bytes.fromhex(h) for h in ("00ffffffff01", "0080000000", "007fffffff", "0000000007", "01ffffffff", "00ff")]
    found = spark.createDataFrame([(v,) for v in values], "value binary").select(header_schema_id(F.col("value"))).collect()
    assert [r[0] for r in found] == [-1, -(1 << 31), (1 << 31) - 1, 7, None, None]


def test_requested_orders_are_added_with_new_ids(spark, small, monkeypatch):
    path = new_run_dir(spark, "orders-on-request")
    log = logs.table_path(path, "order_log")
    logs.order_log(spark, small).write.parquet(log)
    logs.title_pool(spark, small).write.parquet(logs.table_path(path, "title_pool"))
    before = logs.order_log(spark, path).count()
    monkeypatch.setattr(run, "build_session", lambda *a, **b: spark)
    for _ in range(2):
        run.main(["append_orders_on_demand", path, log])
    after = logs.order_log(spark, path)
    added = after.join(logs.order_log(spark, small).select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
    assert after.count() == before + 200
    assert added.select("value.order_id").distinct().count() == added.select("partition", "offset").distinct().count() == 200


def test_passing_tables_are_deleted(spark):
    with pytest.raises(ValueError), passing_run_dir(spark, "passing") as path:
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
        raise ValueError
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
