"""Moving topics to another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.murmur import murmur2_column
from tidemark.operators.records import distinct_records
from tidemark.operators.scan import Running, running_aggregates
from tidemark.plans.wire import committed_positions
from tidemark.session import new_run_dir, ship_package
from tidemark.sources import logs

PARTITIONS = 12
# Records are counted in blocks of two to this power old offsets.
BLOCK_BITS = 16


def repartitioned(envelopes: DataFrame, partitions: int = PARTITIONS, order: tuple[str, ...] = ()) -> DataFrame:
    """``envelopes`` with the partition that a producer would choose for each key, and new offsets without gaps.

    Records follow each other by the columns of ``order``, then by old partition and offset. Those without a
    key are dealt by their old partition. The old position stays as source_partition and source_offset.
    """
    ship_package(envelopes.sparkSession)
    chosen = F.when(F.col("key").isNull(), F.col("partition")).otherwise(murmur2_column("key").bitwiseAND(F.lit(0x7FFFFFFF)))
    moved = distinct_records(envelopes).select(
        "key", "value", "topic", F.pmod(chosen, F.lit(partitions)).cast("int").alias("partition"), "timestamp",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *order)
    numbered = running_aggregates(moved, ["topic", "partition"], [*order, "source_partition", "source_offset"],
                                  [Running("place", "count", F.lit(1))])
    return numbered.select("key", "value", "topic", "partition", (F.col("place") - 1).alias("offset"), "timestamp",
                           "source_partition", "source_offset")


def repartition_topics(spark: SparkSession, tables_dir: str, path: str | None = None,
                       partitions: int = PARTITIONS) -> DataFrame:
    """Write the raw topics with ``partitions`` partitions each to a new folder, and return what it holds."""
    path = path or new_run_dir(spark, "repartitioned-topics")
    found = repartitioned(logs.topic_records(spark, tables_dir), partitions)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def moved_in_time(envelopes: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """``repartitioned`` records in the order in which they were written, as far as their times tell.

    A producer's clock may go backwards, so a record counts as written at the latest time up to it in its old partition.
    """
    timed = running_aggregates(distinct_records(envelopes), ["topic", "partition"], ["offset"],
                               [Running("written_at", "max", F.col("timestamp"))])
    return repartitioned(timed, partitions, ("written_at",))


def moved_positions(records: DataFrame, commits: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Where each group goes on in the new partitions of ``records`` so that it misses nothing it had not read.

    A group starts at its first unread record, or at the end; ``repeated`` counts what it reads again from there.
    Partitions in which a group never committed count as read. Unread records are found per block of old offsets: whole
    blocks after a group's position, and single records only in the block where it stands.
    """
    new = ["group_id", "topic", "partition"]
    stands = committed_positions(commits).select(
        "group_id", "topic", F.col("partition").alias("source_partition"), F.col("position").alias("read_to"),
        F.shiftright("position", BLOCK_BITS).alias("own"), "committed_at")
    placed = records.select("topic", "partition", "offset", "source_partition", "source_offset",
                            F.shiftright("source_offset", BLOCK_BITS).alias("block"))
    summary = [F.count("*").alias("pending"), F.min("offset").alias("position")]
    blocks = placed.groupBy("topic", "source_partition", "partition", "block").agg(*summary)
    later = stands.join(blocks, ["topic", "source_partition"]).where("block > own").select(*new, "pending", "position")
    here = (stands.withColumnRenamed("own", "block").join(placed, ["topic", "source_partition", "block"])
            .where("source_offset >= read_to").groupBy(*new).agg(*summary))
    unread = later.unionByName(here).groupBy(*new).agg(F.sum("pending").alias("pending"), F.min("position").alias("position"))
    ends = placed.groupBy("topic", "partition").agg(F.count("*").alias("end"))
    every = stands.groupBy("group_id", "topic").agg(F.max("committed_at").alias("committed_at")).withColumn(
        "partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    end, pending = (F.coalesce(c, F.lit(0).cast("long")) for c in ("end", "pending"))
    position = F.coalesce("position", end)
    return every.join(ends, ["topic", "partition"], "left").join(unread, new, "left").select(
        *new, position.alias("position"), pending.alias("pending"), (end - position - pending).alias("repeated"), "committed_at")


def move_consumer_groups(spark: SparkSession, tables_dir: str, path: str | None = None,
                         partitions: int = PARTITIONS) -> DataFrame:
    """Write the raw topics with ``partitions`` partitions each, and commits that take every group over to them.

    Topics and commits are new tables under ``path``; the old ones stay as they are. A commit keeps the time of
    the group's last one on the topic. Returns each group's position per new partition.
    """
    path = path or new_run_dir(spark, "moved-groups")
    records = moved_in_time(logs.topic_records(spark, tables_dir), partitions)
    records.write.parquet(f"{path}/records")
    records = spark.read.schema(records.schema).parquet(f"{path}/records")
    found = moved_positions(records, logs.consumer_offsets(spark, tables_dir), partitions)
    found.write.parquet(f"{path}/positions")
    found = spark.read.schema(found.schema).parquet(f"{path}/positions")
    found.select("group_id", "topic", "partition", F.col("position").alias("committed_offset"), "committed_at",
                 F.lit(None).cast("string").alias("metadata")).write.parquet(f"{path}/consumer_offsets.parquet")
    return found.drop("committed_at")
