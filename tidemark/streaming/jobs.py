"""The streaming jobs.

Each job is a function that starts a Structured Streaming query over a
folder of landed table files and returns it; the ``(spark, tables_dir)``
wrappers run the query to completion with ``availableNow`` in a fresh folder
under the shared scratch root and return the resulting table.

State. Totals and current books never expire (a deleted book keeps its total
for when it returns), so there is no watermark and nothing is dropped as
late. Landed copies of a record are removed by ``first_deliveries`` wherever a
record is counted; its state is a compressed bitmap per block of offsets, kept
in RocksDB, so it grows with gaps in the offsets and not with the records.

Hot keys. Every keyed aggregate here is combined per micro-batch before the
state store exchange, so a hot book costs one partial row per task and batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.scalars import wrap_int32
from tidemark.operators import wire
from tidemark.operators.records import checked_field, require_values
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.streaming.deliveries import first_deliveries
from tidemark.streaming.sinks import ChangelogSink, read_changelog_table, start_append_query, start_update_query


def _stream(spark: SparkSession, source_dir: str, name: str, glob: str | None = None,
            max_files_per_trigger: int | None = None) -> DataFrame:
    return logs.read_table_stream(spark, source_dir, name, max_files_per_trigger=max_files_per_trigger,
                                  glob=glob or f"{name}.parquet")


def _fresh_state(spark: SparkSession) -> dict:
    """Trigger options for a run on a fresh checkpoint: available-now, with
    state partitions sized to the cluster's cores."""
    return {"partitions": max(1, spark.sparkContext.defaultParallelism)}


def read_or_empty(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    try:
        return read_changelog_table(spark, path, key)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- units per book


def units_stream_frame(orders: DataFrame) -> DataFrame:
    """Streaming per-book totals: fail on null values, count identities once."""
    return deduped_orders(orders).groupBy("book_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("total"), F.count(F.lit(1)).alias("orders"))


def start_units_by_book(orders: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    sink = ChangelogSink(out, lambda b: b.select("book_id", "total", "orders", F.lit("upsert").alias("op")))
    return start_update_query(units_stream_frame(orders), checkpoint, sink, **trigger)


UNITS_SCHEMA = "book_id STRING, total BIGINT, orders BIGINT"


def units_by_book_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals per book id kept up to date over the orders stream."""
    run = new_run_dir(spark, "units_by_book_stream")
    q = start_units_by_book(_stream(spark, tables_dir, "order_log"), f"{run}/checkpoint", f"{run}/changes",
                            **_fresh_state(spark))
    q.awaitTermination()
    return read_or_empty(spark, f"{run}/changes", ["book_id"], UNITS_SCHEMA)


# ---------------------------------------------------------------- current books


def latest_books_stream_frame(books: DataFrame) -> DataFrame:
    """Streaming current book per key: the highest offset wins, whenever it arrives."""
    keyed = books.where(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.max(F.struct("offset", "value", "partition", "timestamp")).alias("c"))


def _book_changes(batch: DataFrame) -> DataFrame:
    live = F.col("c.value").isNotNull()
    return batch.select(
        "key", F.when(live, "upsert").otherwise("delete").alias("op"),
        F.col("c.value.book_id").alias("book_id"), F.col("c.value.book_title").alias("book_title"),
        F.col("c.partition").alias("partition"), F.col("c.offset").alias("offset"),
        F.col("c.timestamp").alias("timestamp"))


def start_latest_books(books: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    return start_update_query(latest_books_stream_frame(books), checkpoint, ChangelogSink(out, _book_changes),
                              **trigger)


LATEST_BOOKS_SCHEMA = ("key STRING, book_id STRING, book_title STRING, partition INT, offset BIGINT, "
                       "timestamp TIMESTAMP")


def latest_books_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current book per key kept up to date as book records stream in."""
    run = new_run_dir(spark, "latest_books_stream")
    q = start_latest_books(_stream(spark, tables_dir, "book_log"), f"{run}/checkpoint", f"{run}/changes",
                           **_fresh_state(spark))
    q.awaitTermination()
    return read_or_empty(spark, f"{run}/changes", ["key"], LATEST_BOOKS_SCHEMA)


# ---------------------------------------------------------------- the joined totals


def joined_state_frame(books: DataFrame, orders: DataFrame) -> DataFrame:
    """One keyed stateful aggregate over books and orders tagged into one stream.

    Spark cannot join two unwindowed streaming aggregates, so both inputs are
    unioned under the join key and folded together: sum and count of order
    quantities, and the latest book by offset. Either side can change a row.
    """
    b = books.where(F.col("key").isNotNull()).select(
        F.col("key").alias("k"), F.lit(None).cast("long").alias("qty"),
        F.struct(F.col("offset"), F.col("value").isNull().alias("deleted"),
                 F.col("value.book_id").alias("book_id"), F.col("value.book_title").alias("book_title")).alias("book"))
    o = orders.select(F.col("book_id").alias("k"), F.col("quantity").cast("long").alias("qty"),
                      F.lit(None).cast("struct<offset:bigint,deleted:boolean,book_id:string,book_title:string>")
                      .alias("book"))
    return b.unionByName(o).groupBy("k").agg(
        F.sum("qty").alias("total"), F.count("qty").alias("n_orders"), F.max("book").alias("book"))


def _visible() -> F.Column:
    return F.col("book").isNotNull() & ~F.col("book.deleted") & (F.col("n_orders") > 0)


def _totals_changes(batch: DataFrame) -> DataFrame:
    vis = _visible()
    return batch.select(
        F.col("k").alias("key"), F.when(vis, "upsert").otherwise("delete").alias("op"),
        F.when(vis, F.col("book.book_id")).alias("book_id"),
        F.when(vis, F.col("book.book_title")).alias("book_title"),
        F.when(vis, F.col("total")).alias("total"))


def deduped_orders(orders: DataFrame) -> DataFrame:
    rows = require_values(orders, "order").select(
        *logs.IDENTITY, checked_field("book_id", "order").alias("book_id"),
        checked_field("quantity", "order").alias("quantity"))
    return first_deliveries(rows)


def start_book_totals(books: DataFrame, orders: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    state = joined_state_frame(books, deduped_orders(orders))
    return start_update_query(state, checkpoint, ChangelogSink(out, _totals_changes), **trigger)


TOTALS_SCHEMA = "key STRING, book_id STRING, book_title STRING, total BIGINT"


def book_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals kept up to date as books and orders arrive, as upserts and deletes."""
    run = new_run_dir(spark, "book_totals_stream")
    q = start_book_totals(_stream(spark, tables_dir, "book_log"), _stream(spark, tables_dir, "order_log"),
                          f"{run}/checkpoint", f"{run}/changes", **_fresh_state(spark))
    q.awaitTermination()
    return read_or_empty(spark, f"{run}/changes", ["key"], TOTALS_SCHEMA)


# ---------------------------------------------------------------- totals from the wire


def wire_state_frame(envelopes: DataFrame, registry: dict[int, wire.WriterSchema]) -> DataFrame:
    """Decode the raw books and orders topics and fold them as ``joined_state_frame``."""
    books = wire.decode_topic(envelopes, registry, logs.BOOKS_TOPIC)
    orders = first_deliveries(
        wire.decode_topic(envelopes, registry, logs.ORDERS_TOPIC, allow_tombstones=False)
        .select(*logs.IDENTITY, "book_id", "quantity"))
    book_log = books.select("key", F.when(~F.col("deleted"), F.struct("book_id", "book_title")).alias("value"),
                            "topic", "partition", "offset", "timestamp")
    return joined_state_frame(book_log, orders.select("book_id", "quantity"))


def _count_records(batch: DataFrame) -> DataFrame:
    vis = _visible()
    value = F.when(vis, wire.encode_count(F.col("book.book_id"), F.col("book.book_title"),
                                          wrap_int32(F.col("total"))))
    return batch.select(
        F.col("k").alias("key"), F.when(vis, "upsert").otherwise("delete").alias("op"),
        F.when(vis, F.col("book.book_id")).alias("book_id"),
        F.when(vis, F.col("book.book_title")).alias("book_title"),
        F.when(vis, F.col("total")).alias("total"),
        value.alias("count_value"),
        wire.utf8_key(F.col("k")).alias("record_key"))


def start_wire_totals(envelopes: DataFrame, registry: dict[int, wire.WriterSchema], checkpoint: str, out: str,
                      **trigger) -> StreamingQuery:
    """Publish Count records (tombstones for hidden keys) keyed by the UTF-8 book key."""
    return start_update_query(wire_state_frame(envelopes, registry), checkpoint,
                              ChangelogSink(out, _count_records), **trigger)


def start_wire_totals_to_kafka(envelopes: DataFrame, registry: dict[int, wire.WriterSchema], checkpoint: str,
                               bootstrap: str, topic: str, extra: dict | None = None, **trigger) -> StreamingQuery:
    """The wire-level totals published straight to a Kafka counts topic: Count
    records keyed by the UTF-8 book key, tombstones for hidden keys. Needs the
    Kafka connector on the classpath (not available in this test environment)."""
    from tidemark.sources.kafka import write_records

    def publish(batch: DataFrame, batch_id: int) -> None:
        recs = _count_records(batch)
        write_records(recs.select(F.col("record_key").alias("key"), F.col("count_value").alias("value")),
                      bootstrap, topic, extra)

    return start_update_query(wire_state_frame(envelopes, registry), checkpoint, publish, **trigger)


WIRE_TOTALS_SCHEMA = "key STRING, book_id STRING, book_title STRING, total BIGINT, count_value BINARY"


def book_totals_from_wire_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wire-level totals run continuously over the raw topics."""
    run = new_run_dir(spark, "book_totals_from_wire_stream")
    registry = wire.load_registry(logs.registry_schemas(spark, tables_dir))
    q = start_wire_totals(_stream(spark, tables_dir, "topic_records"), registry, f"{run}/checkpoint",
                          f"{run}/changes", **_fresh_state(spark))
    q.awaitTermination()
    t = read_or_empty(spark, f"{run}/changes", ["key"], WIRE_TOTALS_SCHEMA + ", record_key BINARY")
    return t.select("key", "book_id", "book_title", "total", "count_value")


# ---------------------------------------------------------------- append-only streams


def start_dedup_records(envelopes: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    """Append each landed identity once, whichever batch its copies arrive in."""
    return start_append_query(first_deliveries(envelopes), checkpoint, out, **trigger)


def dedup_landed_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw envelopes with landing duplicates dropped, one row per identity."""
    run = new_run_dir(spark, "dedup_landed_records_stream")
    q = start_dedup_records(_stream(spark, tables_dir, "topic_records"), f"{run}/checkpoint", f"{run}/out",
                            **_fresh_state(spark))
    q.awaitTermination()
    return spark.read.schema(logs.ENVELOPE).parquet(f"{run}/out")


def order_scan_frame(orders: DataFrame) -> DataFrame:
    fields = [checked_field(c, "order").alias(c) for c in ("order_id", "book_id", "quantity", "card_number")]
    rows = require_values(orders, "order").select("topic", "key", *fields, "partition", "offset", "timestamp")
    return first_deliveries(rows).drop("topic")


def start_order_scan(orders: DataFrame, checkpoint: str, out: str, **trigger) -> StreamingQuery:
    return start_append_query(order_scan_frame(orders), checkpoint, out, **trigger)


ORDER_SCAN_SCHEMA = ("key STRING, order_id STRING, book_id STRING, quantity INT, card_number STRING, "
                     "partition INT, offset BIGINT, timestamp TIMESTAMP")


def scan_order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders topic read as an append-only typed stream, one row per record."""
    run = new_run_dir(spark, "scan_order_stream")
    q = start_order_scan(_stream(spark, tables_dir, "order_log"), f"{run}/checkpoint", f"{run}/out",
                         **_fresh_state(spark))
    q.awaitTermination()
    return spark.read.schema(ORDER_SCAN_SCHEMA).parquet(f"{run}/out")


SCAN_ORDER_STREAM_SQL = """
SELECT key, value.order_id AS order_id, value.book_id AS book_id, value.quantity AS quantity,
       value.card_number AS card_number, "partition", "offset", "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log)
"""

DEDUP_LANDED_RECORDS_STREAM_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM topic_records
"""
