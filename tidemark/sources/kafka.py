"""Kafka topics as envelope DataFrames, and count records back to a topic.

The Kafka source yields exactly the envelope columns the wire jobs take
(``key, value, topic, partition, offset, timestamp``, key and value binary),
so ``streaming.jobs.start_wire_totals`` and the decode jobs run on it
unchanged. It needs the ``spark-sql-kafka`` package on the classpath, which
this repository's test environment does not have: these functions are not
exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _options(bootstrap: str, extra: dict | None) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap}
    opts.update(extra or {})
    return opts


def read_topics_stream(spark: SparkSession, bootstrap: str, topics: list[str],
                       starting_offsets: str = "earliest", extra: dict | None = None) -> DataFrame:
    """Envelopes streamed from ``topics``. ``starting_offsets`` applies to a new
    checkpoint only; a restarted query resumes from its checkpoint. ``extra``
    carries security settings such as ``kafka.security.protocol``."""
    return (spark.readStream.format("kafka").options(**_options(bootstrap, extra))
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
            .load().select(*ENVELOPE_COLUMNS))


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], starting_offsets: str = "earliest",
                ending_offsets: str = "latest", extra: dict | None = None) -> DataFrame:
    """Envelopes of ``topics`` between two offset positions, as a batch."""
    return (spark.read.format("kafka").options(**_options(bootstrap, extra))
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets).load().select(*ENVELOPE_COLUMNS))


def write_records(df: DataFrame, bootstrap: str, topic: str, extra: dict | None = None) -> None:
    """Append keyed records (binary ``key`` and ``value``; a null value is a
    tombstone) to ``topic``."""
    (df.select(F.col("key"), F.col("value")).write.format("kafka").options(**_options(bootstrap, extra))
     .option("topic", topic).save())
