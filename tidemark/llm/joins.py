"""Joining rows to what was worked out once per distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A value counts as frequent when more than one row in this many has it, so fewer values than this can.
SHARE = 1_000


def join_distinct(rows: DataFrame, distinct: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` to ``distinct``, which has one row per ``key`` and its number of ``copies`` in ``rows``.

    A value that very many rows have would gather them in one task. Such values are at most
    ``SHARE``, so theirs is a broadcast join that leaves the rows where they are. ``distinct`` is read
    several times and should be a stored table.
    """
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    often = F.col("copies") * SHARE > total
    frequent = F.broadcast(distinct.where(often))
    rest = rows.join(frequent.select(key), key, "left_anti").join(distinct.where(~often), key)
    return rows.join(frequent, key).unionByName(rest)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``table`` has no such column."""
    while name.lower() in map(str.lower, table.columns):
        name += "_"
    return name
