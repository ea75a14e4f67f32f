"""Each query against a DuckDB statement of what it returns, at two scales and
on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tidemark.plans import  wire


# the odd orders topic carries a tombstone, which decoding orders must reject
ODD_FAILS = {"decode_order_records", "book_totals_from_wire"}


def test_order_tombstone_fails_decoding(spark, odd):
    with pytest.raises(Exception, match="tombstone"):
        wire.decode_order_records(spark, odd).collect()
