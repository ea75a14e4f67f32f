"""The shop's charts: which books sell best, and how long they stay there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changelog import live_books
from tidemark.operators.records import order_rows
from tidemark.operators.scan import Running, running_aggregates
from tidemark.sources import logs

PLACES = 10


def week_start(time: Column) -> Column:
    """The Monday (UTC) of a timestamp's week, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    return F.date_add(F.lit("1970-01-01").cast("date"), (days - F.pmod(days + 3, F.lit(7))).cast("int"))


def weekly_ranks(book_log: DataFrame, order_log: DataFrame) -> DataFrame:
    """Every live book's place in each week in which it was ordered: by units, then by key.

    Units are added up per book and week before anything is ordered. Places are running counts over ranges
    of week and units, so a week with very many books is not one task.
    """
    sold = order_rows(order_log, ["timestamp", "book_id", "quantity"]).groupBy(
        week_start(F.col("timestamp")).alias("week_start"), F.col("book_id").alias("key")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"))
    ranked = sold.join(live_books(book_log).select("key", "book_title"), "key").withColumn("falling", F.bitwise_not("units"))
    return running_aggregates(ranked, ["week_start"], ["falling", "key"], [Running("rank", "count", F.lit(1))]).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "key", "book_title", "units")


def weekly_bestsellers(spark: SparkSession, tables_dir: str, places: int = PLACES) -> DataFrame:
    """The first ``places`` live books of each week, with their place the week before and their weeks in the chart.

    ``previous_rank`` may lie beyond the chart, and is null for a book without an order in that week.
    """
    ranks = weekly_ranks(logs.book_log(spark, tables_dir), logs.order_log(spark, tables_dir))
    before = ranks.select(F.date_add("week_start", 7).alias("week_start"), "key", F.col("rank").alias("previous_rank"))
    weeks = F.count("*").over(Window.partitionBy("key").orderBy("week_start")).cast("int")
    chart = ranks.where(F.col("rank") <= places).withColumn("weeks_in_chart", weeks)
    return chart.join(before, ["week_start", "key"], "left").select(
        "week_start", "rank", "key", "book_title", "units", "previous_rank", "weeks_in_chart")


WEEKLY_BESTSELLERS_SQL = """
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log),
b AS (
  SELECT key, value.book_title AS book_title FROM (
    SELECT DISTINCT ON (key) key, value FROM book_log WHERE key IS NOT NULL ORDER BY key, "offset" DESC)
  WHERE value IS NOT NULL
), s AS (
  SELECT CAST(date_trunc('week', o."timestamp") AS DATE) AS week_start, b.key, b.book_title,
    CAST(SUM(o.value.quantity) AS BIGINT) AS units
  FROM o JOIN b ON b.key = o.value.book_id GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY units DESC, key) AS INTEGER) AS rank FROM s
)
SELECT r.week_start, r.rank, r.key, r.book_title, r.units, p.rank AS previous_rank,
  CAST(COUNT(*) OVER (PARTITION BY r.key ORDER BY r.week_start) AS INTEGER) AS weeks_in_chart
FROM r LEFT JOIN r p ON p.key = r.key AND p.week_start = r.week_start - 7
WHERE r.rank <= 10
"""
