"""Jobs over the books changelog: the current table, compaction, deletes,
record history, quarantines and data checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.scalars import name_uuid
from tidemark.operators.changelog import deleted_keys, latest_per_key, live_books
from tidemark.operators.scan import Running, running_aggregates
from tidemark.session import ship_package
from tidemark.sources import logs


def latest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The books topic read as a table: current book per key, deleted keys removed."""
    return live_books(logs.book_log(spark, tables_dir))


def compact_book_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted books log: the latest record per key, tombstones kept."""
    return latest_per_key(logs.book_log(spark, tables_dir))


def write_compacted_book_log(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    compact_book_log(spark, tables_dir).repartition("partition").sortWithinPartitions("partition", "offset") \
        .write.mode("overwrite").parquet(out_path)


def deleted_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current record is a delete, when it happened and the last title before it."""
    return deleted_keys(logs.book_log(spark, tables_dir))


def dropped_book_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book records without a key, which the books table skips: the quarantine."""
    log = logs.book_log(spark, tables_dir)
    return log.where(F.col("key").isNull()).select(
        "partition", "offset", "timestamp",
        F.col("value.book_id").alias("book_id"), F.col("value.book_title").alias("book_title"),
    ).distinct()


def write_dropped_book_records(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    dropped_book_records(spark, tables_dir).write.mode("overwrite").parquet(out_path)


def book_history(book_log: DataFrame) -> DataFrame:
    """Each keyed book record with the record before it of the same key."""
    rows = book_log.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "timestamp",
        F.col("value").isNull().alias("deleted"),
        F.col("value.book_id").alias("book_id"),
        F.col("value.book_title").alias("book_title"),
    ).distinct()
    me = F.struct(F.col("deleted"), F.col("book_id"), F.col("book_title"))
    return running_aggregates(rows, ["key"], ["offset"], [Running("previous", "last", me, inclusive=False)])


def classify_change(prev: Column) -> Column:
    return (
        F.when(F.col("deleted"), "delete")
        .when(prev.isNull() | prev["deleted"], "create")
        .when((prev["book_id"] == F.col("book_id")) & (prev["book_title"] == F.col("book_title")), "resend")
        .otherwise("update")
    )


def book_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed book record in log order, classed as create, update, resend or delete."""
    hist = book_history(logs.book_log(spark, tables_dir))
    return hist.select(
        "key", "partition", "offset", "timestamp", "book_id", "book_title",
        classify_change(F.col("previous")).alias("change"),
    )


def book_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each live book's id (and key) is the name-based UUID of its title."""
    books = live_books(logs.book_log(spark, tables_dir))
    expected = name_uuid(F.col("book_title"))
    return books.select("key", "book_id", "book_title", expected.alias("expected_id")).select(
        "key", "book_id", "book_title", "expected_id",
        (F.col("book_id") == F.col("expected_id")).alias("id_matches"),
        (F.col("key") == F.col("expected_id")).alias("key_matches"),
    )


def title_pool_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate book id of every pool title."""
    pool = logs.title_pool(spark, tables_dir)
    return pool.select("title_no", "title", name_uuid(F.col("title")).alias("book_id"))


@F.pandas_udf(T.BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """Whether each text equals its Unicode NFC form (null stays null)."""
    return text.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s)).astype("boolean")


BOOK_CHECKS = ["null_key", "tombstone", "key_differs", "empty_title", "untrimmed_title",
               "doubled_space", "not_nfc", "long_title"]


def book_checks(book_log: DataFrame) -> DataFrame:
    """Distinct book records with the array of data checks each one fails."""
    ship_package(book_log.sparkSession)
    rows = book_log.distinct()
    title = F.col("value.book_title")
    live = F.col("value").isNotNull()
    conds = {
        "null_key": F.col("key").isNull(),
        "tombstone": ~live,
        "key_differs": F.col("key").isNotNull() & live & (F.col("key") != F.col("value.book_id")),
        "empty_title": live & (F.length(title) == 0),
        "untrimmed_title": live & title.rlike(r"^\s|\s$"),
        "doubled_space": live & (F.instr(title, "  ") > 0),
        "not_nfc": live & ~is_nfc(title),
        "long_title": live & (F.length(title) > 1000),
    }
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conds.items()]),
                      lambda x: x.isNotNull())
    return rows.withColumn("checks", failed)


def _report(checked: DataFrame, names: list[str], duplicates: DataFrame) -> DataFrame:
    counts = checked.select(F.explode("checks").alias("check")).groupBy("check").count()
    dup = duplicates.select(F.lit("duplicate_row").alias("check"), F.col("n").alias("count"))
    spark = checked.sparkSession
    all_checks = spark.createDataFrame([(n,) for n in [*names, "duplicate_row"]], "check STRING")
    found = counts.unionByName(dup)
    return all_checks.join(found, "check", "left").select(
        "check", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("records"))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows beyond the first of each identity, as a one-row count ``n``."""
    per_identity = log.groupBy(*logs.IDENTITY).count()
    return per_identity.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))


def book_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many book records fail each data check."""
    log = logs.book_log(spark, tables_dir)
    return _report(book_checks(log), BOOK_CHECKS, duplicate_rows(log))


def write_book_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Failing book records, one row per (record, failed check), partitioned by check."""
    checked = book_checks(logs.book_log(spark, tables_dir))
    checked.select("*", F.explode("checks").alias("check")).drop("checks") \
        .write.mode("overwrite").partitionBy("check").parquet(out_path)


LATEST_BOOKS_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
)
SELECT key, value.book_id AS book_id, value.book_title AS book_title, "partition", "offset", "timestamp"
FROM b WHERE rn = 1 AND value IS NOT NULL
"""

COMPACT_BOOK_LOG_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM b WHERE rn = 1
"""

DELETED_BOOKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_log WHERE key IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM d)
SELECT b.key, b."offset" AS deleted_offset, b."timestamp" AS deleted_at,
  (SELECT p.value.book_title FROM d p WHERE p.key = b.key AND p.value IS NOT NULL
   ORDER BY p."offset" DESC LIMIT 1) AS prior_title,
  (SELECT COUNT(*) FROM d c WHERE c.key = b.key) AS records
FROM b WHERE rn = 1 AND value IS NULL
"""

DROPPED_BOOK_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", value.book_id AS book_id, value.book_title AS book_title
FROM book_log WHERE key IS NULL
"""

BOOK_TITLE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_log WHERE key IS NOT NULL),
h AS (
  SELECT key, "partition", "offset", "timestamp", value IS NULL AS deleted,
         value.book_id AS book_id, value.book_title AS book_title,
         lag(value IS NULL) OVER w AS p_deleted, lag(value.book_id) OVER w AS p_id,
         lag(value.book_title) OVER w AS p_title, lag("offset") OVER w AS p_offset
  FROM d WINDOW w AS (PARTITION BY key ORDER BY "offset")
)
SELECT key, "partition", "offset", "timestamp", book_id, book_title,
  CASE WHEN deleted THEN 'delete'
       WHEN p_offset IS NULL OR p_deleted THEN 'create'
       WHEN p_id = book_id AND p_title = book_title THEN 'resend'
       ELSE 'update' END AS change
FROM h
"""

_NAME_UUID_SQL = """
  substr(md5(%s), 1, 8) || '-' || substr(md5(%s), 9, 4) || '-3' || substr(md5(%s), 14, 3) || '-' ||
  lower(printf('%%x', 8 + (('0x' || substr(md5(%s), 17, 1))::INTEGER %% 4))) ||
  substr(md5(%s), 18, 3) || '-' || substr(md5(%s), 21, 12)
"""


def name_uuid_sql(expr: str) -> str:
    """DuckDB SQL for the name-based UUID of a text expression."""
    return _NAME_UUID_SQL % ((expr,) * 6)


BOOK_ID_CHECK_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
), l AS (
  SELECT key, value.book_id AS book_id, value.book_title AS book_title FROM b WHERE rn = 1 AND value IS NOT NULL
), e AS (SELECT *, """ + name_uuid_sql("book_title") + """ AS expected_id FROM l)
SELECT key, book_id, book_title, expected_id, book_id = expected_id AS id_matches, key = expected_id AS key_matches
FROM e
"""

TITLE_POOL_IDS_SQL = "SELECT title_no, title, " + name_uuid_sql("title") + " AS book_id FROM title_pool"

BOOK_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_log),
c AS (
  SELECT 'null_key' AS "check", COUNT(*) FILTER (WHERE key IS NULL) AS records FROM d
  UNION ALL SELECT 'tombstone', COUNT(*) FILTER (WHERE value IS NULL) FROM d
  UNION ALL SELECT 'key_differs', COUNT(*) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL
                                                     AND key <> value.book_id) FROM d
  UNION ALL SELECT 'empty_title', COUNT(*) FILTER (WHERE value IS NOT NULL AND length(value.book_title) = 0) FROM d
  UNION ALL SELECT 'untrimmed_title', COUNT(*) FILTER (WHERE value IS NOT NULL
                                                         AND regexp_matches(value.book_title, '^\\s|\\s$')) FROM d
  UNION ALL SELECT 'doubled_space', COUNT(*) FILTER (WHERE value IS NOT NULL
                                                       AND contains(value.book_title, '  ')) FROM d
  UNION ALL SELECT 'not_nfc', COUNT(*) FILTER (WHERE value IS NOT NULL
                                                 AND nfc_normalize(value.book_title) <> value.book_title) FROM d
  UNION ALL SELECT 'long_title', COUNT(*) FILTER (WHERE value IS NOT NULL AND length(value.book_title) > 1000) FROM d
  UNION ALL SELECT 'duplicate_row', (SELECT COUNT(*) FROM book_log)
                                    - (SELECT COUNT(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM book_log))
)
SELECT "check", CAST(records AS BIGINT) AS records FROM c
"""
