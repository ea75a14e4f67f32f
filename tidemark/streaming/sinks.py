"""Changelog sinks for update-mode streaming queries.

Parquet has no upsert, so a keyed output table is kept as a changelog: every
micro-batch writes its upserts and deletes into its own ``batch_id=N`` folder,
overwriting that folder when a batch is replayed after a failure, which makes
the sink idempotent. The table itself is the latest change per key across
batches, with deleted keys removed; ``compact_changelog`` rewrites it as a
plain snapshot when the changelog grows long.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB (on local disk, checkpointed) unless the
    session already chose a provider: totals never expire, so state grows with
    the number of keys and must not live on the JVM heap."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


class ChangelogSink:
    """``foreachBatch`` target that writes one folder per micro-batch.

    ``to_changes`` turns the batch's updated rows into the published columns,
    which must include the key columns and ``op`` ('upsert' or 'delete').
    """

    def __init__(self, path: str, to_changes: Callable[[DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.to_changes = to_changes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.to_changes(batch).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_changelog_table(spark: SparkSession, path: str, key: list[str], schema: str | None = None) -> DataFrame:
    """The table a changelog describes: latest change per key, deletes removed."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    payload = [c for c in log.columns if c not in (*key, "batch_id")]
    latest = log.groupBy(*key).agg(F.max(F.struct("batch_id", *payload)).alias("_c"))
    table = latest.select(*key, *[F.col(f"_c.{c}").alias(c) for c in payload])
    return table.where(F.col("op") == "upsert").drop("op")


def compact_changelog(spark: SparkSession, path: str, key: list[str], out_path: str) -> None:
    """Rewrite a changelog's table as a snapshot, cutting the change history."""
    read_changelog_table(spark, path, key).write.mode("overwrite").parquet(out_path)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start queries with ``n`` state partitions (a new checkpoint keeps the
    count it starts with); the session setting is restored afterwards."""
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def start_update_query(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                       available_now: bool = True,
                       processing_time: str | None = None, name: str | None = None,
                       partitions: int | None = None) -> StreamingQuery:
    """Start an update-mode query into a ``foreachBatch`` sink (usually a ``ChangelogSink``).

    ``partitions`` sizes the keyed state of a new checkpoint; an existing
    checkpoint keeps its own count.
    """
    prefer_rocksdb(df.sparkSession)
    writer: DataStreamWriter = df.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def start_append_query(df: DataFrame, checkpoint: str, out_path: str, available_now: bool = True,
                       processing_time: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start an append-mode query into a Parquet file sink (exactly-once through
    the sink's own metadata log)."""
    prefer_rocksdb(df.sparkSession)
    writer = df.writeStream.outputMode("append").format("parquet") \
        .option("checkpointLocation", checkpoint).option("path", out_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()
