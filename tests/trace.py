"""A small hand-made book and order history (invented for the tests) with the
change every record should cause."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.logs import BOOK_LOG, ORDER_LOG

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# seq, kind, key, book_id, title or quantity (None book payload = tombstone)
EVENTS = [
    (1, "order", "o1", "A", 3),
    (2, "book", "A", "A", "Alpha"),
    (3, "order", "o2", "A", 4),
    (4, "book", "B", "B", "Beta"),
    (5, "book", "A", "A", "Alpha"),
    (6, "book", "A", "A", "Alpha 2e"),
    (7, "order", "o2", "A", 4),
    (8, "book", "A", None, None),
    (9, "order", "o3", "A", 1),
    (10, "book", "A", "A", "Alpha 3e"),
    (11, "order", "o4", "C", 5),
    (12, "book", "B", None, None),
    (13, "order", "o5", "A", -12),
    (14, "book", "C", "X", "Gamma"),
    (15, "book", None, "A", "Ignored"),
    (16, "order", None, "C", 2),
]

# seq -> expected change (op, book_id, title, total); absent = no change
CHANGES = {
    2: ("upsert", "A", "Alpha", 3), 3: ("upsert", "A", "Alpha", 7), 5: ("upsert", "A", "Alpha", 7),
    6: ("upsert", "A", "Alpha 2e", 7), 7: ("upsert", "A", "Alpha 2e", 11), 8: ("delete", None, None, None),
    10: ("upsert", "A", "Alpha 3e", 12), 13: ("upsert", "A", "Alpha 3e", 0), 14: ("upsert", "X", "Gamma", 5),
    16: ("upsert", "X", "Gamma", 7),
}

FINAL = {("A", "A", "Alpha 3e", 0), ("C", "X", "Gamma", 7)}


def logs_upto(spark: SparkSession, last_seq: int = 99, first_seq: int = 1) -> tuple[DataFrame, DataFrame, dict]:
    """Book and order logs of the events in [first_seq, last_seq], with the
    (topic, offset) of every seq. Each topic has one partition; offsets count
    the records of that topic in seq order."""
    books, orders, where = [], [], {}
    nb = no = 0
    for seq, kind, key, bid, x in EVENTS:
        ts = T0 + dt.timedelta(seconds=seq)
        if kind == "book":
            if first_seq <= seq <= last_seq:
                books.append((key, None if bid is None else (bid, x), "shop.books", 0, nb, ts))
            where[seq] = ("shop.books", nb)
            nb += 1
        else:
            if first_seq <= seq <= last_seq:
                orders.append((key, (f"{key}", bid, x, "0"), "shop.orders", 0, no, ts))
            where[seq] = ("shop.orders", no)
            no += 1
    return spark.createDataFrame(books, BOOK_LOG), spark.createDataFrame(orders, ORDER_LOG), where
