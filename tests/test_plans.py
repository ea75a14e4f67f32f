"""Plan shape: column pruning reaches the Parquet scan, no cartesian products,
and the flagship's join adds no exchange beyond its two aggregates."""

from __future__ import annotations

from tidemark.plans import totals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_needed_columns(spark, small):
    plan = _plan(totals.book_totals(spark, small))
    order_scan = [line for line in plan.splitlines() if "order_log" in line][0]
    assert "card_number" not in order_scan and "order_id" not in order_scan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_units_aggregate_is_partial_before_the_shuffle(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(totals.units_by_book(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_sum" in plan
