"""Counting records of a stream once, with state that does not grow with them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from tidemark.session import new_run_dir
from tidemark.streaming.deliveries import BLOCK, first_deliveries, keep_new
from tidemark.streaming.sinks import start_append_query

SCHEMA = "topic string, partition int, offset long, units int, note string, body binary, timestamp timestamp"


class State:
    """Holds what a state store would hold for one block."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def kept(state, *batches):
    frames = [pd.DataFrame({"offset": np.array(b, np.int64), "_block": 0}) for b in batches]
    return [list(f["offset"]) for f in keep_new(("t", 0, 0), iter(frames), state)]


def test_copies_within_and_across_batches():
    state = State()
    assert kept(state, [3, 1, 3], [1, 2]) == [[3, 1], [2]]
    assert kept(state, [0, 1, 2, 3, BLOCK - 1]) == [[0, BLOCK - 1]]


def test_state_grows_with_gaps_only():
    state = State()
    kept(state, range(BLOCK))
    assert len(state.get[0]) < 50
    state = State()
    kept(state, [i for i in range(BLOCK) if i % 5000])
    assert len(state.get[0]) < 200


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_stream_over_restarts(spark, zone):
    """Every landing brings new records, copies of earlier ones and null columns; each run resumes the last."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        run = new_run_dir(spark, "test-deliveries")
        ids = spark.range(0, 3 * BLOCK, 37)
        records = ids.select(
            F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
            F.when(F.col("id") % 2 == 0, F.col("id")).cast("int").alias("units"),
            F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("note"),
            F.when(F.col("id") % 5 > 0, F.encode(F.col("id").cast("string"), "utf-8")).alias("body"),
            # The hour in which clocks in Berlin are put back.
            F.timestamp_micros(F.lit(1761436800_000001) + F.col("id") * 30_000).alias("timestamp"))
        for low, high in ((BLOCK, 2 * BLOCK), (0, BLOCK + 500), (0, 3 * BLOCK)):
            part = records.where(F.col("offset").between(low, high))
            part.union(part.where("offset % 11 = 0")).write.mode("append").parquet(f"{run}/in")
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{run}/in")
            start_append_query(first_deliveries(stream), f"{run}/state", f"{run}/out", partitions=4).awaitTermination()
        assert rows_of(spark.read.parquet(f"{run}/out")) == rows_of(records)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
