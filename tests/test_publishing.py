"""Repairing the published counts, and the totals as a table divided by key."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidemark.operators import wire
from tidemark.plans import publishing, totals
from tidemark.session import new_run_dir
from tidemark.sources import logs


def _schema(name, fields):
    return json.dumps({"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]})


def _topics(spark, folder):
    """Made-up topics in which the published counts are wrong in every way that can happen."""
    def records(rows, types, topic, value):
        df = spark.createDataFrame(rows, f"k string, o long, gone boolean, {types}")
        return df.select(wire.utf8_key(F.col("k")).alias("key"), F.when(~F.col("gone"), value).alias("value"),
                         F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("o").alias("offset"),
                         F.timestamp_seconds(F.col("o")).alias("timestamp"))

    books = [(k, i, False, k, f"Title {k}") for i, k in enumerate("abcdefg")] + [("g", 9, True, "g", "")]
    orders = [("o", i, False, "o", k, 2**30, "0") for i, k in enumerate("aabcdefg")] + [("o", 20, False, "o", "a", 2**30, "0")]
    counts = [
        ("a", 0, False, "a", "Title a", 3 * 2**30 - 2**32),  # right, as a 32-bit number
        ("b", 1, False, "b", "Title b", 2**30), ("b", 2, True, "b", "", 0),  # deleted since
        ("c", 3, False, "c", "Title c", 5), ("d", 4, False, "d", "title d", 2**30),  # total, title
        ("g", 5, False, "g", "Title g", 7), ("x", 6, False, "x", "X", 1), ("y", 7, True, "y", "", 0),
        (None, 8, False, "a", "no key", 1)]
    c = F.col
    env = (records(books, "id string, title string", logs.BOOKS_TOPIC, wire.encode_book(c("id"), c("title")))
           .union(records(orders, "id string, book string, n int, card string", logs.ORDERS_TOPIC,
                          wire.encode_order(c("id"), c("book"), c("n"), c("card"))))
           .union(records(counts, "id string, title string, n int", logs.COUNTS_TOPIC,
                          wire.encode_count(c("id"), c("title"), c("n"))))
           .union(records([("e", 9, False, 0)], "n int", logs.COUNTS_TOPIC, F.lit(b"\x00\x00"))))  # cut short
    env.union(env).write.parquet(logs.table_path(folder, "topic_records"))
    schemas = [(f"{t}-value", 1, i, _schema(wire.RECORD_NAMES[t], wire.READERS[t]))
               for t, i in ((logs.BOOKS_TOPIC, 1), (logs.ORDERS_TOPIC, 2), (logs.COUNTS_TOPIC, 3))]
    registry = spark.createDataFrame(schemas, "subject string, version int, schema_id int, schema string")
    registry.write.parquet(logs.table_path(folder, "registry_schemas"))


def test_every_kind_of_correction(spark):
    folder = new_run_dir(spark, "test-counts")
    _topics(spark, folder)
    found = publishing.repair_published_counts(spark, folder, f"{folder}/out")
    assert rows_of(found.drop("value")) == [
        ("b", "missing", None, 2**30), ("c", "differs", 5, 2**30), ("d", "differs", 2**30, 2**30),
        ("e", "unreadable", None, 2**30), ("f", "missing", None, 2**30), ("g", "extra", 7, None), ("x", "extra", 1, None)]
    assert {r.key for r in found.where("value is null").collect()} == {"g", "x"}

    # With the corrections in the topic nothing is left to mend.
    new = spark.read.parquet(f"{folder}/out").select(
        "key", "value", "topic", F.lit(0).alias("partition"), (F.monotonically_increasing_id() + 100).alias("offset"),
        F.current_timestamp().alias("timestamp"))
    new.write.mode("append").parquet(logs.table_path(folder, "topic_records"))
    assert publishing.repair_published_counts(spark, folder).isEmpty()


def test_stored_totals(spark, medium):
    path = new_run_dir(spark, "test-totals")
    for _ in range(2):  # another run replaces the table
        stored = publishing.store_book_totals(spark, medium, path, 4, "stored_totals")
    assert rows_of(stored.drop("bucket")) == rows_of(totals.book_totals(spark, medium))
    assert stored.where("bucket is null or bucket <> pmod(hash(key), 4)").isEmpty()
    assert stored.select("bucket").distinct().count() == 4


def test_stored_totals_join_without_a_shuffle(spark, small):
    publishing.store_book_totals(spark, small, buckets=4, table="totals_before")
    publishing.store_book_totals(spark, small, buckets=4, table="totals_after")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("totals_before").join(spark.table("totals_after"), "key")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_null_order_fails(spark, odd):
    with pytest.raises(Exception, match="null order value"):
        publishing.store_book_totals(spark, odd)
