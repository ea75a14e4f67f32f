"""The paced producers as an unbounded stream in wall-clock time.

A ``rate`` source ticks every 500 ms; tick v = 1 + 14 i is book i (every 7 s
from 0.5 s) and tick v = 1 + 8 i is order i (every 4 s from 0.5 s). Each
record is generated from its sequence number with the same column functions
as the batch generators, encoded as a framed Avro envelope and appended to
its topic output. The title pool is a small static table joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.scalars import card_number, draw, draw_int, name_uuid, random_uuid
from tidemark.operators import wire
from tidemark.plans.generate import BOOK_PERIOD_MS, FIRST_DELAY_MS, ORDER_PERIOD_MS, _indexed_pool
from tidemark.sources import logs

TICK_MS = 500


def _ticks(spark: SparkSession) -> DataFrame:
    return spark.readStream.format("rate").option("rowsPerSecond", str(1000 // TICK_MS)).load()


def paced_envelopes(spark: SparkSession, pool: DataFrame, seed: int) -> DataFrame:
    """Book and order envelopes as the ticks arrive: topic, seq_no, key, value, timestamp."""
    indexed, n = _indexed_pool(pool)
    ticks = _ticks(spark).where(F.col("value") >= FIRST_DELAY_MS // TICK_MS)
    step_b, step_o = BOOK_PERIOD_MS // TICK_MS, ORDER_PERIOD_MS // TICK_MS
    v = F.col("value") - FIRST_DELAY_MS // TICK_MS
    books = ticks.where(F.pmod(v, F.lit(step_b)) == 0).select(
        F.lit(logs.BOOKS_TOPIC).alias("topic"), (v / step_b).cast("long").alias("row_no"), "timestamp")
    orders = ticks.where(F.pmod(v, F.lit(step_o)) == 0).select(
        F.lit(logs.ORDERS_TOPIC).alias("topic"), (v / step_o).cast("long").alias("row_no"), "timestamp")
    both = books.unionByName(orders)
    both = both.withColumn("_pool_index", F.pmod(
        F.when(F.col("topic") == logs.BOOKS_TOPIC, draw(seed, "title", F.col("row_no")))
        .otherwise(draw(seed, "order_title", F.col("row_no"))), F.lit(n)))
    r = F.col("row_no")
    with_title = both.join(indexed, "_pool_index").withColumn("book_id", name_uuid(F.col("title")))
    order_id = random_uuid(seed, "order_id", r)
    key = F.when(F.col("topic") == logs.BOOKS_TOPIC, F.col("book_id")).otherwise(order_id)
    value = F.when(F.col("topic") == logs.BOOKS_TOPIC, wire.encode_book(F.col("book_id"), F.col("title"))) \
        .otherwise(wire.encode_order(order_id, F.col("book_id"), draw_int(seed, "quantity", r, 1, 10),
                                     card_number(seed, r)))
    return with_title.select("topic", F.col("row_no").alias("seq_no"), wire.utf8_key(key).alias("key"),
                             value.alias("value"), "timestamp")


def start_live_feeds(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint: str, seed: int = 42,
                     trigger: str = "1 second") -> StreamingQuery:
    """Publish the paced feeds until stopped; each topic is a folder under ``out_dir``."""
    pool = logs.title_pool(spark, tables_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        for topic in (logs.BOOKS_TOPIC, logs.ORDERS_TOPIC):
            part = batch.where(F.col("topic") == topic)
            part.write.mode("overwrite").parquet(f"{out_dir}/{topic}/batch_id={batch_id}")

    return paced_envelopes(spark, pool, seed).writeStream.foreachBatch(publish) \
        .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
