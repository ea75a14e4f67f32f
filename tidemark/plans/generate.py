"""Synthetic books and orders at scale, paced feeds and producers.

Rows come from ``spark.range``; every random field is a hash of (seed, field,
row number), so the same parameters give the same rows whatever the number of
partitions or executors. Titles are drawn from the title pool by joining on a
drawn pool index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import card_number, draw, draw_int, name_uuid, random_uuid
from tidemark.operators import wire
from tidemark.sources import logs

BOOK_PERIOD_MS = 7000
ORDER_PERIOD_MS = 4000
FIRST_DELAY_MS = 500

DEFAULT_START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_SEED = 42


def _indexed_pool(pool: DataFrame) -> tuple[DataFrame, int]:
    """Pool titles with a dense 0-based index, and the pool size."""
    n = pool.count()
    if n == 0:
        raise ValueError("title pool is empty")
    # the pool is a small catalogue table; a single ordered window over it is cheap
    indexed = pool.select("title", F.row_number().over(Window.orderBy("title_no")).alias("_i")) \
        .select("title", (F.col("_i") - 1).cast("long").alias("_pool_index"))
    return indexed, n


def _with_title(rows: DataFrame, pool: DataFrame, seed: int, field: str = "title") -> DataFrame:
    indexed, n = _indexed_pool(pool)
    picked = rows.withColumn("_pool_index", F.pmod(draw(seed, field, F.col("row_no")), F.lit(n)))
    return picked.join(indexed, "_pool_index").drop("_pool_index")


def books_frame(spark: SparkSession, pool: DataFrame, n: int, seed: int) -> DataFrame:
    rows = spark.range(n).select(F.col("id").alias("row_no"))
    return _with_title(rows, pool, seed).select(
        "row_no", name_uuid(F.col("title")).alias("book_id"), F.col("title").alias("book_title"))


def orders_frame(spark: SparkSession, pool: DataFrame, n: int, seed: int) -> DataFrame:
    rows = spark.range(n).select(F.col("id").alias("row_no"))
    r = F.col("row_no")
    return _with_title(rows, pool, seed, "order_title").select(
        "row_no",
        random_uuid(seed, "order_id", r).alias("order_id"),
        name_uuid(F.col("title")).alias("book_id"),
        draw_int(seed, "quantity", r, 1, 10).alias("quantity"),
        card_number(seed, r).alias("card_number"))


def generate_books(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` book records drawn from the title pool (default: as many as the books log has)."""
    rows = n if n is not None else logs.book_log(spark, tables_dir).count()
    return books_frame(spark, logs.title_pool(spark, tables_dir), rows, seed)


def generate_orders(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` order records for pool books (default: as many as the orders log has)."""
    rows = n if n is not None else logs.order_log(spark, tables_dir).count()
    return orders_frame(spark, logs.title_pool(spark, tables_dir), rows, seed)


def _count_in(duration_ms: int, period_ms: int) -> int:
    if duration_ms <= FIRST_DELAY_MS:
        return 0
    return (duration_ms - FIRST_DELAY_MS + period_ms - 1) // period_ms


def paced_feeds_frame(spark: SparkSession, pool: DataFrame, start: dt.datetime, duration: dt.timedelta,
                      seed: int) -> DataFrame:
    dur_ms = int(duration.total_seconds() * 1000)
    nb, no = _count_in(dur_ms, BOOK_PERIOD_MS), _count_in(dur_ms, ORDER_PERIOD_MS)
    base = F.lit(start)

    def at(period: int) -> Column:
        return F.timestamp_micros(F.unix_micros(base) + (F.lit(FIRST_DELAY_MS) + F.col("row_no") * period) * 1000)

    books = books_frame(spark, pool, nb, seed).select(
        F.lit("books").alias("feed"), F.col("row_no").alias("seq_no"), at(BOOK_PERIOD_MS).alias("at"),
        "book_id", "book_title",
        F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("string").alias("card_number"))
    orders = orders_frame(spark, pool, no, seed).select(
        F.lit("orders").alias("feed"), F.col("row_no").alias("seq_no"), at(ORDER_PERIOD_MS).alias("at"),
        "book_id", F.lit(None).cast("string").alias("book_title"),
        "order_id", "quantity", "card_number")
    return books.unionByName(orders)


def generate_paced_feeds(spark: SparkSession, tables_dir: str, start: dt.datetime = DEFAULT_START,
                         duration: dt.timedelta | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """A book every 7 s and an order every 4 s from 0.5 s after ``start``.

    Default duration: long enough for as many orders as the orders log holds.
    """
    if duration is None:
        n = logs.order_log(spark, tables_dir).count()
        duration = dt.timedelta(milliseconds=FIRST_DELAY_MS + n * ORDER_PERIOD_MS)
    return paced_feeds_frame(spark, logs.title_pool(spark, tables_dir), start, duration, seed)


def _paced_ts(start: dt.datetime, period_ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.lit(start)) + (F.lit(FIRST_DELAY_MS) + F.col("row_no") * period_ms) * 1000)


def publish_book_feed(spark: SparkSession, tables_dir: str, n: int | None = None, start: dt.datetime = DEFAULT_START,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Paced book records as keyed, framed Avro envelopes for the books topic."""
    rows = n if n is not None else logs.book_log(spark, tables_dir).count()
    books = books_frame(spark, logs.title_pool(spark, tables_dir), rows, seed)
    return books.select(
        F.col("row_no").alias("seq_no"), wire.utf8_key(F.col("book_id")).alias("key"),
        wire.encode_book(F.col("book_id"), F.col("book_title")).alias("value"),
        F.lit(logs.BOOKS_TOPIC).alias("topic"), _paced_ts(start, BOOK_PERIOD_MS).alias("timestamp"))


def publish_order_feed(spark: SparkSession, tables_dir: str, n: int | None = None, start: dt.datetime = DEFAULT_START,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Paced order records as keyed, framed Avro envelopes for the orders topic."""
    rows = n if n is not None else logs.order_log(spark, tables_dir).count()
    orders = orders_frame(spark, logs.title_pool(spark, tables_dir), rows, seed)
    return orders.select(
        F.col("row_no").alias("seq_no"), wire.utf8_key(F.col("order_id")).alias("key"),
        wire.encode_order(F.col("order_id"), F.col("book_id"), F.col("quantity"), F.col("card_number")).alias("value"),
        F.lit(logs.ORDERS_TOPIC).alias("topic"), _paced_ts(start, ORDER_PERIOD_MS).alias("timestamp"))


def append_to_topic(envelopes: DataFrame, topic_out: str) -> None:
    """Append published envelopes to a topic output, leaving existing rows untouched."""
    envelopes.write.mode("append").parquet(topic_out)


def append_orders_on_demand(spark: SparkSession, tables_dir: str, n: int = 100,
                            requested_at: dt.datetime = DEFAULT_START, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` new orders for the typed orders log, continuing each partition's offsets.

    Rows go round-robin over the partitions already in use; the j-th new row
    of a partition takes offset max + 1 + j. Per-partition maxima are one row
    per topic partition, so the frame they form is small.
    """
    log = logs.order_log(spark, tables_dir)
    ends = log.groupBy("partition").agg(F.max("offset").alias("max_offset"))
    # one row per topic partition: a single ordered window is bounded by the partition count
    ends = ends.select("partition", "max_offset",
                       (F.row_number().over(Window.orderBy("partition")) - 1).alias("_slot"))
    n_parts, last_offsets = ends.agg(F.count("*"), F.sum("max_offset")).first()
    if n_parts == 0:
        raise ValueError("orders log has no partitions to append to")
    # offsets only grow, so a repeated request draws other orders
    salt = int(requested_at.timestamp() * 1_000_000) + 1_000_003 * last_offsets
    fresh = orders_frame(spark, logs.title_pool(spark, tables_dir), n, seed + salt)
    placed = fresh.withColumn("_slot", F.pmod(F.col("row_no"), F.lit(n_parts))) \
        .join(F.broadcast(ends), "_slot") \
        .withColumn("offset", F.col("max_offset") + 1 + F.floor(F.col("row_no") / n_parts).cast("long"))
    return placed.select(
        F.col("order_id").alias("key"),
        F.struct("order_id", "book_id", "quantity", "card_number").alias("value"),
        F.lit(logs.ORDERS_TOPIC).alias("topic"), "partition", "offset",
        F.lit(requested_at).cast("timestamp").alias("timestamp"))


def run_append_orders(spark: SparkSession, tables_dir: str, out_dir: str, n: int,
                      requested_at: dt.datetime, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append the new orders as new files next to the log's existing files.

    Before writing, checks that no new order id already exists in the log.
    """
    new = append_orders_on_demand(spark, tables_dir, n, requested_at, seed).cache()
    existing = logs.order_log(spark, tables_dir).select(F.col("value.order_id").alias("order_id"))
    clash = existing.join(new.select(F.col("value.order_id").alias("order_id")), "order_id", "left_semi")
    if clash.limit(1).count():
        raise ValueError("a generated order id already exists; choose another seed")
    new.write.mode("append").parquet(out_dir)
    return new
