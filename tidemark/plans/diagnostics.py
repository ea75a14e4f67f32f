"""Health and shape of the landed logs: copies, late records, offset gaps,
key mismatches, repeated ids, hot keys and order data checks."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import card_digits, card_valid, is_uuid_text
from tidemark.operators.records import join_per_key, order_rows, order_rows_lenient
from tidemark.operators.scan import Running, running_aggregates
from tidemark.plans.books import _report, duplicate_rows
from tidemark.sources import logs

LOG_TABLES = ["book_log", "order_log", "topic_records"]


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key differs from the id in their own payload."""
    def pick(df: DataFrame, payload_id: str) -> DataFrame:
        pid = F.col(f"value.{payload_id}")
        return df.where(F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("key") != pid)).select(
            "topic", "partition", "offset", "key", pid.alias("payload_id"),
            (F.lower(F.col("key")) == F.lower(pid)).alias("same_ignoring_case"))

    books = pick(logs.book_log(spark, tables_dir), "book_id")
    orders = pick(logs.order_log(spark, tables_dir), "order_id")
    return books.unionByName(orders).distinct()


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identities landed in more than one row, per log table, and whether the copies agree."""
    parts = []
    for name in LOG_TABLES:
        df = logs.read_table(spark, tables_dir, name)
        row = F.struct(*[F.col(c) for c in df.columns])
        g = df.groupBy(*logs.IDENTITY).agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(row).alias("lo"), F.max(row).alias("hi"))
        parts.append(g.where(F.col("copies") >= 2).select(
            F.lit(name).alias("source_table"), *logs.IDENTITY, "copies",
            F.col("lo").eqNullSafe(F.col("hi")).alias("all_equal")))
    return reduce(DataFrame.unionByName, parts)


def repeated_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids carried by two or more distinct order records."""
    orders = order_rows_lenient(logs.order_log(spark, tables_dir))
    payload = F.struct("book_id", "quantity", "card_number")
    g = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(payload).alias("lo"), F.max(payload).alias("hi"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    return g.where(F.col("records") >= 2).select(
        "order_id", "records", (F.col("lo") == F.col("hi")).alias("same_payload"), "units", "first_at", "last_at")


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a timestamp earlier than one written before them in their partition.

    The running maximum goes by ranges of offsets, so one large topic partition
    is spread over many tasks.
    """
    parts = []
    for name in LOG_TABLES:
        df = logs.read_table(spark, tables_dir, name).select(*logs.IDENTITY, "timestamp").distinct()
        scanned = running_aggregates(df, ["topic", "partition"], ["offset"],
                                     [Running("max_earlier", "max", F.col("timestamp"), inclusive=False)])
        parts.append(scanned.where(F.col("max_earlier") > F.col("timestamp")).select(
            F.lit(name).alias("source_table"), *logs.IDENTITY, "timestamp", "max_earlier",
            (F.unix_micros("max_earlier") - F.unix_micros("timestamp")).alias("lateness_us")))
    return reduce(DataFrame.unionByName, parts)


def partition_offset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of each log: records, rows, offset range, gaps, tombstones,
    null keys and time range. One shuffle on the identity, then a small aggregate."""
    parts = []
    for name in LOG_TABLES:
        df = logs.read_table(spark, tables_dir, name)
        per_record = df.groupBy(*logs.IDENTITY).agg(
            F.count(F.lit(1)).alias("copies"),
            F.max(F.col("value").isNull().cast("int")).alias("tomb"),
            F.max(F.col("key").isNull().cast("int")).alias("nokey"),
            F.min("timestamp").alias("ts"))
        g = per_record.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("copies").alias("rows"),
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.sum("tomb").cast("long").alias("tombstones"),
            F.sum("nokey").cast("long").alias("null_keys"),
            F.min("ts").alias("min_time"), F.max("ts").alias("max_time"))
        parts.append(g.select(
            F.lit(name).alias("source_table"), "topic", "partition", "records", "rows",
            "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            "tombstones", "null_keys", "min_time", "max_time"))
    return reduce(DataFrame.unionByName, parts)


def orders_before_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed before their book was first published, per book key.

    Null order values are skipped. A hot book's orders meet its publish time in
    many tasks. Copies are removed from the early orders only, which are few.
    """
    books = logs.book_log(spark, tables_dir)
    first = books.where(F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .groupBy("key").agg(F.min("timestamp").alias("first_published"))
    orders = order_rows(logs.order_log(spark, tables_dir).where(F.col("value").isNotNull()),
                        ["book_id", "quantity", "timestamp"], dedupe=False)
    early = join_per_key(orders.withColumnRenamed("book_id", "key"), first, "key") \
        .where(F.col("timestamp") < F.col("first_published")).distinct()
    return early.groupBy("key", "first_published").agg(
        F.count(F.lit(1)).alias("early_orders"), F.sum(F.col("quantity").cast("long")).alias("early_units"))


def order_counts(order_log: DataFrame) -> DataFrame:
    """Per exact book id: record count and units, identities once, null values skipped."""
    orders = order_rows_lenient(order_log, ["book_id", "quantity"])
    return orders.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("long")).alias("units"))


def hot_book_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` book ids by order records, with units and share of all records.

    The ranking is a top-k over the per-book counts (no global sort) and the
    total is a scalar subquery over the same counts.
    """
    counts = order_counts(logs.order_log(spark, tables_dir))
    total = counts.agg(F.sum("orders")).scalar()
    ranked = counts.orderBy(F.desc("orders"), F.asc("book_id")).limit(top)
    w = Window.orderBy(F.desc("orders"), F.asc("book_id"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "book_id", "orders", "units",
        (F.col("orders") / total).alias("share"))


def approx_distinct_orders_per_book(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per book id (HyperLogLog sketches, relative sd of at most ``rsd``).

    A sketch grows with the ids it has seen, up to a fixed size, so the many books with few orders take
    little memory. The ids are hashed first, as a sketch skips empty texts.
    """
    orders = order_rows_lenient(logs.order_log(spark, tables_dir), ["order_id", "book_id"])
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)  # as a power of two, within what a sketch allows
    ids = F.when(F.col("order_id").isNotNull(), F.xxhash64("order_id"))
    return orders.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ids, registers)).cast("double").alias("distinct_orders_est"),
        F.count(F.lit(1)).alias("orders"))


def approx_hot_books(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                     max_tracked: int = 20_000) -> DataFrame:
    """Heavy-hitter book ids by order records from one bounded-memory sketch pass.

    A frequent-items sketch (``approx_top_k``) of bounded size per task is
    merged across tasks; its count error is a small fraction of all records,
    so ids well above ``min_share`` are kept and ids under half of it dropped.
    """
    orders = order_rows_lenient(logs.order_log(spark, tables_dir), ["book_id"]).select("book_id")
    k = int(2 / min_share)
    sketch = orders.agg(
        F.call_function("approx_top_k", F.col("book_id"), F.lit(k), F.lit(max_tracked)).alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = sketch.select(F.explode("top").alias("t"), "n")
    est = items.select(F.col("t.item").alias("book_id"), (F.col("t.count") / F.col("n")).alias("share_est"))
    return est.where(F.col("share_est") >= 0.75 * min_share)


def card_number_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's card number: digits after removing spaces and hyphens, and Luhn validity."""
    orders = order_rows_lenient(logs.order_log(spark, tables_dir), ["card_number"])
    return orders.select("partition", "offset", "card_number",
                         card_digits(F.col("card_number")).alias("digits"),
                         card_valid(F.col("card_number")).alias("valid"))


ORDER_CHECKS = ["null_value", "null_key", "key_differs", "non_positive_quantity", "malformed_book_id",
                "unknown_book", "card_invalid", "repeated_order_id"]


def order_checks(order_log: DataFrame, book_log: DataFrame) -> DataFrame:
    """Distinct order records with the array of data checks each one fails.

    The two cross-record checks join small per-key tables: known book keys
    (one row per key) and order ids seen in more than one record.
    """
    keys = book_log.where(F.col("key").isNotNull()).select(
        F.col("key").alias("_book"), F.lit(True).alias("_known")).distinct()
    repeated = order_log.distinct().where(F.col("value").isNotNull()).groupBy(F.col("value.order_id").alias("_rid")) \
        .count().where(F.col("count") >= 2).select("_rid")
    rows = join_per_key(order_log.withColumn("_book", F.col("value.book_id")), keys, "_book", "left").drop("_book").distinct()
    rows = rows.join(repeated, rows["value.order_id"] == repeated["_rid"], "left")
    live = F.col("value").isNotNull()
    conds = {
        "null_value": ~live,
        "null_key": F.col("key").isNull(),
        "key_differs": F.col("key").isNotNull() & live & (F.col("key") != F.col("value.order_id")),
        "non_positive_quantity": live & (F.col("value.quantity") <= 0),
        "malformed_book_id": live & ~is_uuid_text(F.col("value.book_id")),
        "unknown_book": live & F.col("_known").isNull(),
        "card_invalid": live & ~card_valid(F.col("value.card_number")),
        "repeated_order_id": live & F.col("_rid").isNotNull(),
    }
    failed = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conds.items()]),
                      lambda x: x.isNotNull())
    return rows.withColumn("checks", failed).drop("_known", "_rid")


def order_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order records fail each data check."""
    log = logs.order_log(spark, tables_dir)
    checked = order_checks(log, logs.book_log(spark, tables_dir))
    return _report(checked, ORDER_CHECKS, duplicate_rows(log))


def write_order_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Failing order records, one row per (record, failed check), partitioned by check."""
    checked = order_checks(logs.order_log(spark, tables_dir), logs.book_log(spark, tables_dir))
    checked.select("*", F.explode("checks").alias("check")).drop("checks") \
        .write.mode("overwrite").partitionBy("check").parquet(out_path)


def rekey_orders(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Orders re-keyed by their payload book id and hash-partitioned on it.

    Every row of one new key lands in one output partition, as a keyed topic
    requires; a hot book therefore makes one large partition by design.
    """
    orders = order_rows(logs.order_log(spark, tables_dir),
                        ["key", "order_id", "book_id", "quantity", "card_number"])
    out = orders.select(
        F.col("book_id").alias("key"), F.col("key").alias("source_key"),
        "order_id", "book_id", "quantity", "card_number",
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return out.repartition(n, "key")


def write_rekeyed_orders(spark: SparkSession, tables_dir: str, out_path: str, partitions: int | None = None) -> None:
    rekey_orders(spark, tables_dir, partitions).write.mode("overwrite").parquet(out_path)


KEY_PAYLOAD_MISMATCH_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value.book_id AS payload_id,
       lower(key) = lower(value.book_id) AS same_ignoring_case
FROM book_log WHERE key IS NOT NULL AND value IS NOT NULL AND key <> value.book_id
UNION ALL
SELECT DISTINCT topic, "partition", "offset", key, value.order_id AS payload_id,
       lower(key) = lower(value.order_id) AS same_ignoring_case
FROM order_log WHERE key IS NOT NULL AND value IS NOT NULL AND key <> value.order_id
"""

REPEATED_ORDER_IDS_SQL = """
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL)
SELECT value.order_id AS order_id, COUNT(*) AS records,
       COUNT(DISTINCT (value.book_id, value.quantity, value.card_number)) = 1 AS same_payload,
       CAST(SUM(CAST(value.quantity AS BIGINT)) AS BIGINT) AS units,
       MIN("timestamp") AS first_at, MAX("timestamp") AS last_at
FROM o GROUP BY value.order_id HAVING COUNT(*) >= 2
"""

LATE_RECORDS_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (
  SELECT '{t}' AS source_table, topic, "partition", "offset", "timestamp",
         MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM {t})
) WHERE max_earlier > "timestamp"
""".replace("SELECT * FROM", "SELECT *, epoch_us(max_earlier) - epoch_us(\"timestamp\") AS lateness_us FROM")
    for t in LOG_TABLES)

PARTITION_OFFSET_STATS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS source_table, topic, "partition",
  COUNT(DISTINCT "offset") AS records, COUNT(*) AS "rows",
  MIN("offset") AS min_offset, MAX("offset") AS max_offset,
  MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing,
  COUNT(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
  COUNT(DISTINCT CASE WHEN key IS NULL THEN "offset" END) AS null_keys,
  MIN("timestamp") AS min_time, MAX("timestamp") AS max_time
FROM {t} GROUP BY topic, "partition"
""" for t in LOG_TABLES)

ORDERS_BEFORE_BOOK_SQL = """
WITH f AS (
  SELECT key, MIN("timestamp") AS first_published FROM book_log
  WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
), o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL)
SELECT f.key, f.first_published, COUNT(*) AS early_orders,
       CAST(SUM(CAST(o.value.quantity AS BIGINT)) AS BIGINT) AS early_units
FROM o JOIN f ON o.value.book_id = f.key
WHERE o."timestamp" < f.first_published
GROUP BY f.key, f.first_published
"""

HOT_BOOK_KEYS_SQL = """
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL),
g AS (
  SELECT value.book_id AS book_id, COUNT(*) AS orders, CAST(SUM(CAST(value.quantity AS BIGINT)) AS BIGINT) AS units
  FROM o GROUP BY value.book_id
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, book_id ASC) AS INTEGER) AS rank, book_id, orders, units,
       orders / (SELECT SUM(orders) FROM g) AS share
FROM g ORDER BY orders DESC, book_id ASC LIMIT 10
"""

CARD_NUMBER_CHECK_SQL = """
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL),
c AS (SELECT "partition", "offset", value.card_number AS card_number,
             regexp_replace(value.card_number, '[ -]', '', 'g') AS digits FROM o)
SELECT "partition", "offset", card_number, digits,
  COALESCE(regexp_full_match(digits, '[0-9]{12,19}') AND (
    list_sum([CASE WHEN (i % 2) = 0
                   THEN (CASE WHEN TRY_CAST(substr(reverse(digits), i, 1) AS INTEGER) * 2 > 9
                              THEN TRY_CAST(substr(reverse(digits), i, 1) AS INTEGER) * 2 - 9
                              ELSE TRY_CAST(substr(reverse(digits), i, 1) AS INTEGER) * 2 END)
                   ELSE TRY_CAST(substr(reverse(digits), i, 1) AS INTEGER) END
              FOR i IN range(1, length(digits) + 1)]) % 10 = 0), false) AS valid
FROM c
"""

DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS source_table, topic, "partition", "offset", COUNT(*) AS copies,
       COUNT(DISTINCT (key, value, "timestamp")) + MAX(CASE WHEN (key, value, "timestamp") IS NULL THEN 1 ELSE 0 END)
         <= 1 AS all_equal
FROM {t} GROUP BY topic, "partition", "offset" HAVING COUNT(*) >= 2
""" for t in LOG_TABLES)


def card_valid_sql(card: str) -> str:
    """DuckDB SQL: the card has 12 to 19 digits after removing spaces and hyphens and passes Luhn."""
    d = f"regexp_replace({card}, '[ -]', '', 'g')"
    digit = f"TRY_CAST(substr(reverse({d}), i, 1) AS INTEGER)"
    return f"""COALESCE(regexp_full_match({d}, '[0-9]{{12,19}}') AND (
    list_sum([CASE WHEN (i % 2) = 0 THEN (CASE WHEN {digit} * 2 > 9 THEN {digit} * 2 - 9 ELSE {digit} * 2 END)
                   ELSE {digit} END FOR i IN range(1, length({d}) + 1)]) % 10 = 0), false)"""


ORDER_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log),
ids AS (SELECT value.order_id AS order_id, COUNT(*) AS n FROM d WHERE value IS NOT NULL GROUP BY 1),
x AS (
  SELECT d.*, ids.n AS id_records FROM d LEFT JOIN ids ON ids.order_id = d.value.order_id
),
c AS (
  SELECT 'null_value' AS "check", COUNT(*) FILTER (WHERE value IS NULL) AS records FROM x
  UNION ALL SELECT 'null_key', COUNT(*) FILTER (WHERE key IS NULL) FROM x
  UNION ALL SELECT 'key_differs', COUNT(*) FILTER (WHERE key IS NOT NULL AND value IS NOT NULL
                                                     AND key <> value.order_id) FROM x
  UNION ALL SELECT 'non_positive_quantity', COUNT(*) FILTER (WHERE value IS NOT NULL AND value.quantity <= 0) FROM x
  UNION ALL SELECT 'malformed_book_id', COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT COALESCE(
      regexp_full_match(value.book_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)) FROM x
  UNION ALL SELECT 'unknown_book', COUNT(*) FILTER (WHERE value IS NOT NULL AND value.book_id NOT IN
      (SELECT key FROM book_log WHERE key IS NOT NULL)) FROM x
  UNION ALL SELECT 'card_invalid', COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT """ + card_valid_sql(
    "value.card_number") + """) FROM x
  UNION ALL SELECT 'repeated_order_id', COUNT(*) FILTER (WHERE value IS NOT NULL AND id_records >= 2) FROM x
  UNION ALL SELECT 'duplicate_row', (SELECT COUNT(*) FROM order_log) - (SELECT COUNT(*) FROM d)
)
SELECT "check", CAST(records AS BIGINT) AS records FROM c
"""

REKEY_ORDERS_SQL = """
SELECT value.book_id AS key, key AS source_key, value.order_id AS order_id, value.book_id AS book_id,
       value.quantity AS quantity, value.card_number AS card_number,
       "partition" AS source_partition, "offset" AS source_offset
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log)
"""
