"""Approximate queries within their stated error, and the order checks against
a record-by-record Python evaluation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from trace import logs_upto

from tidemark.operators.records import KEY_PARTS, deal_per_key, join_per_key
from tidemark.plans import diagnostics
from tidemark.sources import logs


@pytest.fixture
def traced(spark, tmp_path) -> str:
    """The logs of the small invented history as landed tables."""
    for name, rows in zip(("book_log", "order_log"), logs_upto(spark)):
        rows.write.parquet(logs.table_path(str(tmp_path), name))
    return str(tmp_path)


def _orders(spark, tables_dir):
    rows = logs.order_log(spark, tables_dir).dropDuplicates(["topic", "partition", "offset"]).collect()
    return [r for r in rows if r.value is not None], rows


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_approx_distinct_within_ten_percent(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    live, _ = _orders(spark, tables_dir)
    ids, counts = defaultdict(set), Counter()
    for r in live:
        ids[r.value.book_id].add(r.value.order_id)
        counts[r.value.book_id] += 1
    got = {r.book_id: r for r in diagnostics.approx_distinct_orders_per_book(spark, tables_dir).collect()}
    assert set(got) == set(ids)
    for b, s in ids.items():
        assert got[b].orders == counts[b]
        assert abs(got[b].distinct_orders_est - len(s)) <= 0.1 * len(s)


def test_approx_distinct_holds_small_sketches(spark, traced):
    """Books with few orders have small sketches, which a task can sort when there are too many to hold."""
    plan = diagnostics.approx_distinct_orders_per_book(spark, traced)._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "ObjectHashAggregate" in plan


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_approx_hot_books_thresholds(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    live, _ = _orders(spark, tables_dir)
    counts = Counter(r.value.book_id for r in live)
    n = sum(counts.values())
    got = {r.book_id: r.share_est for r in diagnostics.approx_hot_books(spark, tables_dir).collect()}
    for b, c in counts.items():
        share = c / n
        if share >= 0.01:
            assert b in got
        if share < 0.005:
            assert b not in got
    for b, est in got.items():
        assert abs(est - counts[b] / n) <= 0.1 * counts[b] / n


def _luhn(d: str) -> bool:
    total = 0
    for i, ch in enumerate(reversed(d)):
        x = int(ch)
        if i % 2:
            x = x * 2 - 9 if x * 2 > 9 else x * 2
        total += x
    return total % 10 == 0


def _valid(card: str) -> bool:
    d = card.replace(" ", "").replace("-", "")
    return bool(re.fullmatch(r"[0-9]{12,19}", d)) and _luhn(d)


def test_order_quality_report_by_hand(spark, odd):
    live, distinct = _orders(spark, odd)
    everything = logs.order_log(spark, odd).count()
    keys = {r.key for r in logs.book_log(spark, odd).where("key IS NOT NULL").select("key").collect()}
    ids = Counter(r.value.order_id for r in live)
    uuid = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    expected = Counter()
    for r in distinct:
        v = r.value
        expected["null_value"] += v is None
        expected["null_key"] += r.key is None
        if v is None:
            continue
        expected["key_differs"] += r.key is not None and r.key != v.order_id
        expected["non_positive_quantity"] += v.quantity <= 0
        expected["malformed_book_id"] += not uuid.fullmatch(v.book_id)
        expected["unknown_book"] += v.book_id not in keys
        expected["card_invalid"] += not _valid(v.card_number)
        expected["repeated_order_id"] += ids[v.order_id] >= 2
    expected["duplicate_row"] = everything - len(distinct)
    got = {r.check: r.records for r in diagnostics.order_quality_report(spark, odd).collect()}
    assert got == {k: expected[k] for k in [*diagnostics.ORDER_CHECKS, "duplicate_row"]}


def test_only_frequent_keys_are_dealt(spark):
    """One key with half of the records, thousands with one each, and some without a key."""
    records = spark.range(8_000).selectExpr("id AS offset", "CASE WHEN id % 20 = 7 THEN NULL WHEN id % 2 = 0 THEN 'often' ELSE 'k' || id END AS key")
    table = spark.range(-500, 8_000).selectExpr("'k' || id AS key", "id AS n").unionAll(
        spark.createDataFrame([("often", -1), (None, -2)], "key string, n long"))
    dealt, repeated = deal_per_key(records, table, "key")
    assert repeated.where("key IS NOT NULL").count() == 8_500 + KEY_PARTS
    assert dealt.where("key = 'often'").select("_part").distinct().count() == KEY_PARTS
    for how in ("inner", "left"):
        expected = records.join(table, "key", how).select("offset", "key", "n")
        found = join_per_key(records, table, "key", how).select("offset", "key", "n")
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_early_orders_are_counted_once(spark, traced):
    """Copies are removed from the early orders only, so no task has to hold all orders."""
    plan = diagnostics.orders_before_book(spark, traced)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join Inner" in line)
    assert any("Aggregate" in line and "offset" in line for line in plan[:join])
    assert not any("Aggregate" in line and "offset" in line for line in plan[join:])
