"""Upkeep of the stored log of changes to the totals.

The log would grow for ever, and every reader of the current totals would replay all of it. Folding
puts a snapshot in place of the changes up to a given time: per key the last of them. Changes
are stored in folders by day, so folding rewrites the day that the time falls in and leaves later ones alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.history import DEFAULT_CUT, PROCESSING_ORDER, book_count_changes_frame
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.sources.stored import StoredTable

CHANGE_COLUMNS = ["topic", "partition", "offset", "key", "op", "book_id", "book_title", "total"]
CHANGE_SCHEMA = ("kind string, topic string, partition int, offset bigint, key string, op string, book_id string, "
                 "book_title string, total bigint, effective_time timestamp, side int")


def last_per_key(changes: DataFrame) -> DataFrame:
    """The last change of each key in processing order; its other columns unchanged."""
    others = [c for c in changes.columns if c not in (*PROCESSING_ORDER, "key")]
    last = changes.groupBy("key").agg(F.max(F.struct(*PROCESSING_ORDER, *others)).alias("last"))
    return last.select("key", "last.*").select(changes.columns)


class ChangeLog:
    """Changes to the totals under ``path``: a snapshot per key, and the changes since."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = StoredTable(spark, path)

    def read(self) -> DataFrame:
        """All rows: those of the snapshot have the kind 'snapshot', later ones 'change'."""
        return self.store.read(CHANGE_SCHEMA)

    def totals(self) -> DataFrame:
        """The current totals: key, book_id, book_title and total."""
        return last_per_key(self.read()).where("op = 'upsert'").select("key", "book_id", "book_title", "total")

    def _write(self, changes: DataFrame) -> list[str]:
        """Store changes by day and return the folders, whose names end in the day."""
        folder, day = self.store.new_folder(), F.date_format("effective_time", "yyyy-MM-dd")
        path = f"{self.store.path}/{folder}"
        # Few files for a small day, several for a large one.
        changes.withColumn("day", day).hint("rebalance", "day").write.partitionBy("day").parquet(path)
        days = changes.sparkSession.read.schema("day string").parquet(path).distinct().collect()
        return [f"{folder}/day={row.day}" for row in sorted(days)]

    def append(self, changes: DataFrame) -> None:
        """Add ``changes`` as ``book_count_changes_frame`` gives them; they must be later than the snapshot."""
        new = self._write(changes.select(F.lit("change").alias("kind"), *CHANGE_COLUMNS, "effective_time", "side"))
        self.store.publish([*self.store.folders(), *new])

    def fold(self, until: dt.datetime) -> None:
        """Replace the changes with an effective time up to ``until`` by a snapshot.

        A key whose last such change is a delete leaves nothing. Readers see the log before or after it, never
        between. Folding up to the same or an earlier time again changes nothing.
        """
        spark, folders = self.store.spark, self.store.folders()
        last_day = until.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
        later = [f for f in folders if "/day=" in f and f.rsplit("=", 1)[1] > last_day]
        touched = [f"{self.store.path}/{f}" for f in folders if f not in later]
        if not touched:
            return
        rows = spark.read.schema(CHANGE_SCHEMA).parquet(*touched)
        due = F.col("effective_time") <= F.lit(until)
        if rows.where(due & (F.col("kind") == "change")).isEmpty():
            return
        snapshot = last_per_key(rows.where(due | (F.col("kind") == "snapshot"))).where("op = 'upsert'")
        folder = self.store.new_folder()
        snapshot.withColumn("kind", F.lit("snapshot")).write.parquet(f"{self.store.path}/{folder}")
        self.store.publish([folder, *self._write(rows.where(~due & (F.col("kind") == "change"))), *later])


def compact_count_changes(spark: SparkSession, tables_dir: str, path: str | None = None,
                          until: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The stored change log after folding everything up to ``until`` into a snapshot.

    Without a ``path`` to a stored log, a new one is filled with the whole change history first.
    """
    log = ChangeLog(spark, path or new_run_dir(spark, "count-changes"))
    if not log.store.folders():
        log.append(book_count_changes_frame(logs.book_log(spark, tables_dir), logs.order_log(spark, tables_dir)))
    log.fold(until)
    return log.read().select("kind", *CHANGE_COLUMNS)
