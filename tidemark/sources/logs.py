"""Declared schemas and readers for the landed topic tables.

Every reader passes an explicit schema: nothing is inferred, and a file whose
columns disagree fails at scan time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("book_title", T.StringType()),
])

ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("book_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("card_number", T.StringType()),
])

COUNT = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("total", T.IntegerType()),
])

_POSITION = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
]

BOOK_LOG = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", BOOK), *_POSITION])
ORDER_LOG = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", ORDER), *_POSITION])
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    *_POSITION,
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

REGISTRY_SCHEMAS = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema", T.StringType()),
])

TITLE_POOL = T.StructType([
    T.StructField("title_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
])

SCHEMAS = {
    "book_log": BOOK_LOG,
    "order_log": ORDER_LOG,
    "topic_records": ENVELOPE,
    "consumer_offsets": CONSUMER_OFFSETS,
    "registry_schemas": REGISTRY_SCHEMAS,
    "title_pool": TITLE_POOL,
}

BOOKS_TOPIC = "shop.books"
ORDERS_TOPIC = "shop.orders"
COUNTS_TOPIC = "shop.counts"

IDENTITY = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, source_dir: str, name: str,
                      max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """A landed table read as a file stream with its declared schema.

    A table stored as a folder is streamed from that folder, so files that land in it
    later are picked up. Otherwise ``source_dir`` holds the table's files, and ``glob`` picks
    them when several tables share it. A table without any file is an error.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(table_path(source_dir, name))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(table_path(source_dir, name))
    pattern = glob or f"{name}*.parquet"
    if not files.globStatus(hadoop.Path(source_dir, pattern)):
        raise FileNotFoundError(f"no files of table {name} in {source_dir}")
    return reader.option("pathGlobFilter", pattern).parquet(source_dir)


def book_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_log")


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_log")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_offsets")


def registry_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_schemas")


def title_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_pool")
