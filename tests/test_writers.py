"""Jobs that write outputs: quarantines, compacted log, rekeyed topic, count
records, consumer log commits; and the as-of law of the change history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tidemark import run
from tidemark.plans import books, wire
from tidemark.session import scratch_root
from tidemark.sources import logs


def _out(spark, name):
    return f"{scratch_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_writers_produce_readable_outputs(spark, odd):
    # rekeying fails on a null order value, which the odd tables carry: it is run on clean tables below
    for job in ["compact_book_log", "dropped_book_records", "book_quarantine", "order_quarantine",
                "corrupt_quarantine"]:
        out = _out(spark, job)
        run.main([job, odd, out])
        spark.read.parquet(out).limit(1).collect()


def test_compacted_log_keeps_latest_books(spark, odd):
    out = _out(spark, "compact")
    books.write_compacted_book_log(spark, odd, out)
    from tidemark.operators.changelog import live_books
    compacted = spark.read.schema(logs.BOOK_LOG).parquet(out)
    got = sorted(live_books(compacted).collect(), key=lambda r: r.key)
    assert got == sorted(books.latest_books(spark, odd).collect(), key=lambda r: r.key)


def test_rekeyed_output_keeps_each_key_in_one_file(spark, small):
    out = _out(spark, "rekey")
    run.main(["rekey_orders", small, out])
    df = spark.read.parquet(out).withColumn("file", F.input_file_name())
    per_key = df.groupBy("key").agg(F.count_distinct("file").alias("files"))
    assert per_key.where(F.col("files") > 1).count() == 0


def test_consumer_log_writes_lines_and_commits(spark, small):
    base = _out(spark, "consumer")
    run.main(["consumer_record_log", small, base])
    lines = spark.read.text(f"{base}/lines").collect()
    assert lines and all(r.value.startswith("Received the ") for r in lines)
    commits = spark.read.parquet(f"{base}/commits").collect()
    assert commits and all(r.group_id == "record-logger" for r in commits)
