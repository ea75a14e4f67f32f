"""Units sold per book: the order totals, the current book table and their join.

Plan shape at scale (see ``book_totals``):

1. orders: scan four columns, fail on a null value, drop landed copies by a
   shuffle on the record identity (near-unique, so evenly spread), then a
   partial + final hash aggregate per book id. The partial aggregate absorbs
   a hot book before the second, small shuffle.
2. books: ``max`` of an offset-led struct per key, also combined map-side.
3. join: both sides are one row per key and already hash-partitioned on it,
   so the join adds no exchange; AQE turns it into a broadcast only when the
   runtime size of a side is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import in_int32, wrap_int32
from tidemark.operators.changelog import key_states, live_books
from tidemark.operators.records import order_rows, order_rows_lenient
from tidemark.sources import logs

TOTALS_COLUMNS = ["key", "book_id", "book_title", "total"]


def units_per_book(orders: DataFrame) -> DataFrame:
    """Total quantity (64-bit, no wrapping) and record count per exact book id."""
    return orders.groupBy("book_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("total"),
        F.count(F.lit(1)).alias("orders"),
    )


def join_totals(units: DataFrame, books: DataFrame) -> DataFrame:
    """Inner join of per-book totals to the live book of the same key.

    The result keeps the key; id and title come from the book's payload,
    which may name a different id than the key it was published under.
    """
    return books.join(units, books["key"] == units["book_id"], "inner").select(
        books["key"], books["book_id"], books["book_title"], units["total"])


def book_totals_frame(book_log: DataFrame, order_log: DataFrame) -> DataFrame:
    units = units_per_book(order_rows(order_log, ["book_id", "quantity"]))
    return join_totals(units, live_books(book_log))


def units_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity ordered per book id from the orders log alone."""
    return units_per_book(order_rows(logs.order_log(spark, tables_dir), ["book_id", "quantity"]))


def book_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per book under its current title."""
    return book_totals_frame(logs.book_log(spark, tables_dir), logs.order_log(spark, tables_dir))


def write_book_totals(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the totals as a table keyed by ``key`` (hash-partitioned on it)."""
    book_totals(spark, tables_dir).repartition("key").write.mode("overwrite").parquet(out_path)


def book_counts_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals as the published Count record holds them: a wrapping 32-bit int."""
    df = book_totals(spark, tables_dir)
    return df.select("key", "book_id", "book_title", wrap_int32(F.col("total")).alias("total"))


def total_overflow_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book ids whose all-time total leaves the 32-bit range, with the wrapped value."""
    units = units_by_book(spark, tables_dir)
    return units.where(~in_int32(F.col("total"))).select(
        "book_id", "total", wrap_int32(F.col("total")).alias("wrapped_total"))


def hidden_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order book ids without a visible totals row: deleted or never published. Null order values are skipped."""
    units = units_per_book(order_rows_lenient(logs.order_log(spark, tables_dir), ["book_id", "quantity"]))
    states = key_states(logs.book_log(spark, tables_dir)).select("key", "live")
    joined = units.join(states, units["book_id"] == states["key"], "left")
    return joined.where(~F.coalesce(F.col("live"), F.lit(False))).select(
        "book_id",
        F.when(F.col("key").isNull(), "unpublished").otherwise("deleted").alias("status"),
        "total", "orders",
    )


def books_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live books that no order references by exact key."""
    books = live_books(logs.book_log(spark, tables_dir))
    ordered = logs.order_log(spark, tables_dir).where(F.col("value").isNotNull()) \
        .select(F.col("value.book_id").alias("book_id")).distinct()
    return books.join(ordered, books["key"] == ordered["book_id"], "left_anti") \
        .select("key", "book_id", "book_title")


BOOK_TOTALS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (topic, "partition", "offset") value.book_id AS book_id, value.quantity AS quantity
  FROM order_log
), t AS (
  SELECT book_id, CAST(SUM(CAST(quantity AS BIGINT)) AS BIGINT) AS total FROM o GROUP BY book_id
), b AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
)
SELECT b.key, b.value.book_id AS book_id, b.value.book_title AS book_title, t.total
FROM b JOIN t ON t.book_id = b.key
WHERE b.rn = 1 AND b.value IS NOT NULL
"""

UNITS_BY_BOOK_SQL = """
WITH o AS (
  SELECT DISTINCT ON (topic, "partition", "offset") value.book_id AS book_id, value.quantity AS quantity
  FROM order_log
)
SELECT book_id, CAST(SUM(CAST(quantity AS BIGINT)) AS BIGINT) AS total, COUNT(*) AS orders
FROM o GROUP BY book_id
"""

BOOK_COUNTS_AS_PUBLISHED_SQL = """
WITH bt AS (""" + BOOK_TOTALS_SQL + """)
SELECT key, book_id, book_title,
       CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total
FROM bt
"""

TOTAL_OVERFLOW_BOOKS_SQL = """
WITH u AS (""" + UNITS_BY_BOOK_SQL + """)
SELECT book_id, total,
       CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
         AS wrapped_total
FROM u WHERE total < -2147483648 OR total > 2147483647
"""

HIDDEN_TOTALS_SQL = """
WITH o AS (
  SELECT DISTINCT ON (topic, "partition", "offset") value.book_id AS book_id, value.quantity AS quantity
  FROM order_log WHERE value IS NOT NULL
), u AS (
  SELECT book_id, CAST(SUM(CAST(quantity AS BIGINT)) AS BIGINT) AS total, COUNT(*) AS orders FROM o GROUP BY book_id
), b AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
), cur AS (SELECT key, value IS NOT NULL AS live FROM b WHERE rn = 1)
SELECT u.book_id, CASE WHEN cur.key IS NULL THEN 'unpublished' ELSE 'deleted' END AS status, u.total, u.orders
FROM u LEFT JOIN cur ON cur.key = u.book_id
WHERE NOT COALESCE(cur.live, false)
"""

BOOKS_WITHOUT_ORDERS_SQL = """
WITH b AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
  FROM book_log WHERE key IS NOT NULL
)
SELECT key, value.book_id AS book_id, value.book_title AS book_title
FROM b
WHERE rn = 1 AND value IS NOT NULL
  AND key NOT IN (SELECT value.book_id FROM order_log WHERE value IS NOT NULL)
"""


def record_tap(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Run the totals with an observation tap at each stage.

    ``DataFrame.observe`` counts rows and units as they flow, inside the
    same job, without changing the data. The totals are written (to
    ``out_path`` or a scratch folder) and the observed metrics come back as
    one row per stage: stage, records, units.
    """
    from pyspark.sql import Observation

    from tidemark.session import new_run_dir

    taps = {name: Observation(name) for name in ("orders_read", "orders_counted", "books_live", "totals")}
    orders = logs.order_log(spark, tables_dir).observe(
        taps["orders_read"], F.count(F.lit(1)).alias("records"),
        F.sum(F.col("value.quantity").cast("long")).alias("units"))
    counted = order_rows(orders, ["book_id", "quantity"]).observe(
        taps["orders_counted"], F.count(F.lit(1)).alias("records"),
        F.sum(F.col("quantity").cast("long")).alias("units"))
    books = live_books(logs.book_log(spark, tables_dir)).observe(
        taps["books_live"], F.count(F.lit(1)).alias("records"), F.lit(None).cast("long").alias("units"))
    result = join_totals(units_per_book(counted), books).observe(
        taps["totals"], F.count(F.lit(1)).alias("records"), F.sum("total").alias("units"))
    result.write.mode("overwrite").parquet(out_path or new_run_dir(spark, "record_tap") + "/totals")
    rows = [(name, int(t.get.get("records") or 0), t.get.get("units")) for name, t in taps.items()]
    return spark.createDataFrame(rows, "stage STRING, records BIGINT, units BIGINT")
