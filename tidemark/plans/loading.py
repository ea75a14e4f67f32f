"""Loading the raw topics into typed tables, run after run.

Every run loads the records that no earlier run has loaded and adds them to one table per topic;
those that cannot be read go to a quarantine table with their bytes and the reason, and stop nothing.
What was loaded is remembered as ranges of offsets, which stay few however many records there are,
and not by the end of each partition alone: a file that lands late may hold earlier offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import wire
from tidemark.operators.records import distinct_records
from tidemark.session import new_run_dir
from tidemark.sources import logs
from tidemark.sources.stored import StoredTable

#: Offsets whose ranges are found together. Ranges do not cross the borders of these blocks, which
#: makes them a key that new and loaded records can be joined on.
BLOCK = 1 << 16

POSITION = "topic string, partition int, offset bigint, timestamp timestamp, key string"
TABLES = {
    logs.BOOKS_TOPIC: ("books", f"{POSITION}, deleted boolean, book_id string, book_title string"),
    logs.ORDERS_TOPIC: ("orders", f"{POSITION}, order_id string, book_id string, quantity int, card_number string"),
    logs.COUNTS_TOPIC: ("counts", f"{POSITION}, deleted boolean, book_id string, book_title string, total int"),
}
QUARANTINE = ("quarantine", f"{POSITION}, reason string, raw_key binary, raw_value binary")
RANGES = ("ranges", "topic string, partition int, block bigint, first bigint, last bigint")
FIELDS = {"order_id": "string", "book_id": "string", "book_title": "string", "quantity": "int", "card_number": "string",
          "total": "int"}


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` (topic, partition, offset) as ranges without gaps, per block of offsets."""
    block = ["topic", "partition", "block"]
    in_order = Window.partitionBy(*block).orderBy("offset")
    return (records.select("topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block"), "offset").distinct()
            .withColumn("run", F.col("offset") - F.row_number().over(in_order))  # the same until an offset is missing
            .groupBy(*block, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run"))


def not_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """``records`` whose offset lies in none of ``ranges``."""
    r, l = records.withColumn("block", F.floor(F.col("offset") / BLOCK)).alias("r"), ranges.alias("l")
    same = [F.col(f"r.{c}") == F.col(f"l.{c}") for c in ("topic", "partition", "block")]
    inside = F.col("r.offset").between(F.col("l.first"), F.col("l.last"))
    return r.join(l, [*same, inside], "left_anti").drop("block")


def judged_records(envelopes: DataFrame, registry: dict[int, wire.WriterSchema]) -> DataFrame:
    """Every envelope with its status, the reason if it is quarantined, and its decoded fields.

    status is 'row', 'delete' for a null value where the topic allows one, or 'quarantined'.
    """
    orders = F.col("topic") == logs.ORDERS_TOPIC
    reason = F.when(F.col("value").isNull() & orders, "null_order").otherwise(wire.corrupt_reason_by_topic(registry))
    status = F.when(F.col("reason").isNotNull(), "quarantined").when(F.col("value").isNull(), "delete").otherwise("row")

    def field(name: str) -> Column:
        found = [F.when(F.col("topic") == topic, wire.reader_field(registry, reader, name))
                 for topic, reader in wire.READERS.items() if name in dict(reader)]
        return F.when(F.col("status") == "row", F.coalesce(*found)).cast(FIELDS[name]).alias(name)

    judged = wire.decode_bodies(envelopes, registry).withColumn("reason", reason).withColumn("status", status)
    return judged.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), "status",
                         "reason", *map(field, FIELDS), (F.col("status") == "delete").alias("deleted"),
                         F.when(F.col("reason").isNotNull(), F.col("key")).alias("raw_key"),
                         F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw_value"))


def load_new_records(envelopes: DataFrame, registry: dict[int, wire.WriterSchema], path: str) -> None:
    """Add the records of ``envelopes`` that are not loaded yet to the tables under ``path``.

    All tables change at once; a run that fails changes none, and its records are loaded by the next.
    """
    spark, store = envelopes.sparkSession, StoredTable(envelopes.sparkSession, path)
    known = envelopes.where(F.col("topic").isin(list(TABLES)))
    new = distinct_records(not_in_ranges(known, store.read(RANGES[1], RANGES[0])))
    staged = new_run_dir(spark, "loaded-records")  # decoded once, though it goes to several tables
    judged_records(new, registry).write.parquet(staged)
    judged, folder = spark.read.parquet(staged), store.new_folder()

    def add(rows: DataFrame, table: tuple[str, str]) -> None:
        name, schema = table
        columns = [field.split()[0] for field in schema.split(", ")]
        rows.select(*columns).write.parquet(f"{store.path}/{folder}/{name}")

    for topic, table in TABLES.items():
        add(judged.where((F.col("topic") == topic) & (F.col("status") != "quarantined")), table)
    add(judged.where("status = 'quarantined'"), QUARANTINE)
    add(offset_ranges(judged), RANGES)
    store.publish([*store.folders(), folder])


def loaded_records(spark: SparkSession, path: str) -> DataFrame:
    """All tables under ``path`` as one: a row per record, with its status and whatever fields its topic has."""
    store, out = StoredTable(spark, path), None
    for name, schema in [*TABLES.values(), QUARANTINE]:
        rows = store.read(schema, name)
        deleted = F.col("deleted") if "deleted" in rows.columns else F.lit(False)
        status = F.lit("quarantined") if name == QUARANTINE[0] else F.when(deleted, "delete").otherwise("row")
        rows = rows.select(
            "topic", "partition", "offset", "timestamp", "key", status.alias("status"),
            (F.col("reason") if name == QUARANTINE[0] else F.lit(None).cast("string")).alias("reason"),
            *((F.col(f) if f in rows.columns else F.lit(None)).cast(kind).alias(f) for f, kind in FIELDS.items()))
        out = rows if out is None else out.unionByName(rows)
    return out


def load_topics(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load what the raw topics have that is new into the tables under ``path``, and return all that they hold.

    Without a path the tables are new ones, under the session's checkpoint folder.
    """
    path = path or new_run_dir(spark, "topic-tables")
    registry = wire.load_registry(logs.registry_schemas(spark, tables_dir))
    load_new_records(logs.topic_records(spark, tables_dir), registry, path)
    return loaded_records(spark, path)
