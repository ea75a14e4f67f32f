"""Changelog tables: the latest record per key, tombstones and compaction.

A changelog is read as a table by keeping, per key, the record with the
highest offset, whatever its timestamp; a null value in that record deletes
the key. All records of one key sit in one topic partition, so offsets of a
key are comparable. The pick is a ``max`` over a struct led by the offset:
a declarative aggregate that Spark combines map-side, so a hot key costs one
partial row per task rather than a skewed shuffle. Copies of a record carry
the same offset and payload, so they need no deduplication first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(log: DataFrame, key: str = "key", order: str = "offset") -> DataFrame:
    """Per non-null key, the whole record with the highest ``order``; tombstones kept."""
    others = [c for c in log.columns if c not in (key, order)]
    packed = F.struct(F.col(order).alias("_order"), *[F.col(c) for c in others])
    return (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(key, F.col("_latest._order").alias(order), *[F.col(f"_latest.{c}").alias(c) for c in others])
        .select(*log.columns)
    )


def live_books(book_log: DataFrame) -> DataFrame:
    """The books log read as a table: the current book per key, deleted keys removed.

    Columns: key, book_id, book_title, partition, offset, timestamp.
    """
    latest = latest_per_key(book_log)
    return latest.where(F.col("value").isNotNull()).select(
        "key",
        F.col("value.book_id").alias("book_id"),
        F.col("value.book_title").alias("book_title"),
        "partition", "offset", "timestamp",
    )


def key_states(book_log: DataFrame) -> DataFrame:
    """Per non-null key: whether the current record is live, with its payload.

    Columns: key, live, book_id, book_title.
    """
    latest = latest_per_key(book_log)
    return latest.select(
        "key",
        F.col("value").isNotNull().alias("live"),
        F.col("value.book_id").alias("book_id"),
        F.col("value.book_title").alias("book_title"),
    )


def deleted_keys(book_log: DataFrame) -> DataFrame:
    """Keys whose current record is a tombstone, with the delete and the last live title.

    One aggregation pass per key: the latest record, the latest live record
    and the number of distinct records.
    """
    keyed = book_log.where(F.col("key").isNotNull())
    live_pick = F.when(F.col("value").isNotNull(), F.struct(F.col("offset"), F.col("value.book_title").alias("t")))
    agg = keyed.groupBy("key").agg(
        F.max(F.struct("offset", "timestamp", F.col("value").isNull().alias("gone"))).alias("last"),
        F.max(live_pick).alias("last_live"),
        F.count_distinct("topic", "partition", "offset").alias("records"),
    )
    return agg.where(F.col("last.gone")).select(
        "key",
        F.col("last.offset").alias("deleted_offset"),
        F.col("last.timestamp").alias("deleted_at"),
        F.col("last_live.t").alias("prior_title"),
        "records",
    )
