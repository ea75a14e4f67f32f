"""The weekly chart against SQL, and against a few weeks worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows_of, sql_rows

from tidemark.plans.charts import WEEKLY_BESTSELLERS_SQL, weekly_bestsellers
from tidemark.sources.logs import SCHEMAS


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_matches_sql(spark, request, scale):
    tables = request.getfixturevalue(scale)
    assert rows_of(weekly_bestsellers(spark, tables)) == sql_rows(tables, WEEKLY_BESTSELLERS_SQL)


def test_places_across_weeks(spark, tmp_path):
    """Made-up books a to c and their orders: Sunday's last second and Monday's first fall in different weeks."""
    monday = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
    second, week = dt.timedelta(seconds=1), dt.timedelta(days=7)
    books = [(k, (k, f"title {k}")) for k in "abc"] + [("d", ("d", "gone")), ("d", None)]
    sales = [("a", 1, monday - second), ("b", 5, monday - second), ("d", 90, monday), ("a", 3, monday), ("b", 3, monday),
             ("c", 4, monday), ("a", 1, monday + 2 * week)]
    logs = {"book_log": [(k, v, "shop.books", 0, n, monday) for n, (k, v) in enumerate(books)],
            "order_log": [(f"{n}", (f"{n}", k, units, ""), "shop.orders", 0, n, at) for n, (k, units, at) in enumerate(sales)] * 2}
    for name, rows in logs.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [(str(r.week_start), r.rank, r.key, r.units, r.previous_rank, r.weeks_in_chart)
             for r in weekly_bestsellers(spark, str(tmp_path), places=2).orderBy("week_start", "rank").collect()]
    assert found == [("2024-01-01", 1, "b", 5, None, 1), ("2024-01-01", 2, "a", 1, None, 1),
                     ("2024-01-08", 1, "c", 4, None, 1), ("2024-01-08", 2, "a", 3, 2, 2), ("2024-01-22", 1, "a", 1, None, 3)]
