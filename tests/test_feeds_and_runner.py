"""The wall-clock feed publishes decodable records on schedule; the runner writes job output."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import functions as F

from tidemark import run
from tidemark.operators import wire
from tidemark.session import scratch_root
from tidemark.sources import logs
from tidemark.streaming.feeds import start_live_feeds


def test_live_feed_publishes_decodable_records(spark, small):
    base = f"{scratch_root(spark)}/test-feed-{uuid.uuid4().hex[:8]}"
    q = start_live_feeds(spark, small, f"{base}/out", f"{base}/ck", trigger="1 second")
    try:
        # the rate source never runs dry: let it tick for a while, then stop
        deadline = time.time() + 120
        while time.time() < deadline and sum(p["numInputRows"] for p in q.recentProgress) < 20:
            time.sleep(1)
    finally:
        q.stop()
    orders = spark.read.parquet(f"{base}/out/{logs.ORDERS_TOPIC}")
    assert orders.count() >= 1
    reg = wire.load_registry(logs.registry_schemas(spark, small))
    env = orders.withColumn("partition", F.lit(0)).withColumn("offset", F.col("seq_no"))
    decoded = wire.decode_topic(env, reg, logs.ORDERS_TOPIC, allow_tombstones=False).collect()
    assert all(1 <= r.quantity <= 10 for r in decoded)


def test_runner_writes_job_output(spark, small):
    out = f"{scratch_root(spark)}/test-run-{uuid.uuid4().hex[:8]}"
    run.main(["book_totals", small, out])
    assert spark.read.parquet(out).count() > 0
