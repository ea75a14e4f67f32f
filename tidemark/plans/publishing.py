"""The totals as others read them: the published counts topic, and a stored table divided by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import wrap_int32
from tidemark.operators import wire
from tidemark.plans.totals import TOTALS_COLUMNS, book_totals
from tidemark.plans.wire import wire_totals_frame, write_count_records
from tidemark.session import new_run_dir
from tidemark.sources import logs


def published_counts(envelopes: DataFrame, registry: dict[int, wire.WriterSchema]) -> DataFrame:
    """What readers of the counts topic hold per key: its latest record, unless that is a delete.

    Only these latest records are decoded. Where one is corrupt, ``readable`` is false and the fields are null.
    """
    latest = (envelopes.where((F.col("topic") == logs.COUNTS_TOPIC) & F.col("key").isNotNull())
              .groupBy(F.col("key").cast("string").alias("key"))
              .agg(F.max(F.struct("offset", "partition", "value")).alias("last"))
              .select("key", "last.value").where(F.col("value").isNotNull()))
    decoded = wire.decode_bodies(latest, registry)
    readable = wire.corrupt_reason(registry, wire.COUNT_READER).isNull()
    fields = [F.when(readable, wire.reader_field(registry, wire.COUNT_READER, name)).alias(name)
              for name, _ in wire.COUNT_READER]
    return decoded.select("key", readable.alias("readable"), *fields)


def count_corrections(wanted: DataFrame, published: DataFrame) -> DataFrame:
    """One row per key whose published count is not the wanted one, with the record value that mends it."""
    w, p = wanted.withColumn("total", wrap_int32(F.col("total"))).alias("w"), published.alias("p")
    same = F.lit(True)
    for name, _ in wire.COUNT_READER:
        same = same & F.col(f"w.{name}").eqNullSafe(F.col(f"p.{name}"))
    issue = (F.when(F.col("p.key").isNull(), "missing").when(F.col("w.key").isNull(), "extra")
             .when(~F.col("p.readable"), "unreadable").when(~same, "differs"))
    both = w.join(p, F.col("w.key") == F.col("p.key"), "full").withColumn("issue", issue)
    return both.where(F.col("issue").isNotNull()).select(
        F.coalesce("w.key", "p.key").alias("key"), "issue", F.col("p.total").alias("published_total"),
        F.col("w.total").alias("total"), F.col("w.count_value").alias("value"))


def repair_published_counts(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Compare the published counts with totals made anew from the raw books and orders, and publish corrections.

    The corrections are appended to the counts output at ``out_path`` and returned. A key that should not be
    there gets a tombstone. Once the corrections are in the topic, another run finds nothing to do.
    """
    run = new_run_dir(spark, "repair-counts")
    registry = wire.load_registry(logs.registry_schemas(spark, tables_dir))
    envelopes = logs.topic_records(spark, tables_dir)
    found = count_corrections(wire_totals_frame(envelopes, registry), published_counts(envelopes, registry))
    # Stored first, so that exactly the rows that are returned get published.
    found.write.parquet(f"{run}/corrections")
    corrections = spark.read.schema(found.schema).parquet(f"{run}/corrections")
    write_count_records(corrections.withColumnRenamed("value", "count_value"), out_path or f"{run}/{logs.COUNTS_TOPIC}")
    return corrections


TOTALS_BUCKETS = 16


def store_book_totals(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      buckets: int = TOTALS_BUCKETS, table: str | None = None) -> DataFrame:
    """Store the totals as a table in ``buckets`` by key, and read it back with the bucket of each row.

    Tables with as many buckets by the same key join without a shuffle. The catalog knows the table
    as ``table``, with its files in ``out_path``; a table of that name is replaced.
    """
    name = table or f"book_totals_{uuid.uuid4().hex[:12]}"
    # One task per bucket, by the hash that buckets go by, so that each bucket is one file.
    (book_totals(spark, tables_dir).repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key")
     .option("path", out_path or new_run_dir(spark, "book-totals")).mode("overwrite").saveAsTable(name))
    # Spark writes the number of the bucket at the end of a file's name, before its extensions.
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*$", 1).cast("int")
    return spark.table(name).select(*TOTALS_COLUMNS, bucket.alias("bucket"))
