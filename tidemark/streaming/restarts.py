"""Running the totals stream in stages, to see that stopping and resuming it changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.totals import TOTALS_COLUMNS, book_totals_frame
from tidemark.sources import logs
from tidemark.streaming import jobs

# Files that each landing of a log has at least, if it has as many rows, and batches in which the stream reads them.
LANDED_FILES, BATCHES = 4, 2


def _land(rows: DataFrame, path: str, log: str) -> int:
    """Add ``rows`` to a landed log without moving them between tasks. Returns how many of the new files make a batch."""
    def files() -> int:
        return len(logs.read_table(rows.sparkSession, path, log).inputFiles())

    table = logs.table_path(path, log)
    folder = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(table)
    exists = folder.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).exists(folder)
    before = files() if exists else 0
    rows.write.mode("append").option("maxRecordsPerFile", max(1, -(-rows.count() // LANDED_FILES))).parquet(table)
    return max(1, -(-(files() - before) // BATCHES))


def _same_rows(found: DataFrame, expected: DataFrame) -> DataFrame:
    """The keys whose rows differ, or that only one side has."""
    f, e = found.alias("f"), expected.alias("e")
    same = F.col("f.key").isNotNull() & F.col("e.key").isNotNull()
    for name in TOTALS_COLUMNS[1:]:
        same = same & F.col(f"f.{name}").eqNullSafe(F.col(f"e.{name}"))
    return f.join(e, F.col("f.key") == F.col("e.key"), "full").where(~same).select(F.coalesce("f.key", "e.key").alias("key"))


def resumed_totals(spark: SparkSession, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame],
                   path: str) -> DataFrame:
    """Stream the book and order logs ``before``, stop, let those of ``after`` land and resume from the saved state.

    Works in the new folder ``path``. Returns per key its total at the stop and its row at the end. Rows may be
    in both parts, and come in any order. Of the orders, only what the totals read is landed. An error names a key
    whose final row is not that of the batch totals.
    """
    tables = []
    for name, (books, orders) in (("stop", before), ("end", after)):
        units = F.when(F.col("value").isNotNull(), F.struct("value.book_id", "value.quantity")).alias("value")
        landed = {"book_log": books, "order_log": orders.select(units, *logs.IDENTITY)}
        streams = [logs.read_table_stream(spark, f"{path}/landed", log, _land(rows, f"{path}/landed", log))
                   for log, rows in landed.items()]
        jobs.start_book_totals(*streams, f"{path}/state", f"{path}/changes",
                               partitions=spark.sparkContext.defaultParallelism).awaitTermination()
        # A copy of the table as it is now; the stream goes on to change it.
        jobs.read_or_empty(spark, f"{path}/changes", ["key"], jobs.TOTALS_SCHEMA).write.parquet(f"{path}/{name}")
        tables.append(spark.read.schema(jobs.TOTALS_SCHEMA).parquet(f"{path}/{name}"))
    stop, end = tables
    batch = book_totals_frame(logs.book_log(spark, f"{path}/landed"), logs.order_log(spark, f"{path}/landed"))
    wrong = _same_rows(end, batch).first()
    if wrong:
        raise RuntimeError(f"the resumed stream and the batch totals differ for key {wrong.key!r}")
    return stop.select("key", F.col("total").alias("total_at_stop")).join(end, "key", "full")
