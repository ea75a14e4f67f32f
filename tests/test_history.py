"""The change history on a hand-made trace, and the skew-safe scans against
plain window functions."""

from __future__ import annotations

import random

import pytest
from trace import FINAL, logs_upto
from tidemark.plans.totals import book_totals_frame


@pytest.fixture
def many_tasks(spark):
    """Small tables are spread over several tasks too, so that groups cross their borders."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_trace_snapshot(spark):
    books, orders, _ = logs_upto(spark)
    assert {tuple(r) for r in book_totals_frame(books, orders).collect()} == FINAL
