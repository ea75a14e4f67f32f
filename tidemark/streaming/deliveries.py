"""Counting each record of a stream once, however often and however late its copies arrive.

A state row per record would grow for ever. Offsets in a topic partition are nearly gapless, though, so
the state here is one bitmap per block of offsets, kept compressed: a block that has arrived in full takes some
30 bytes, and only gaps take more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from tidemark.session import ship_package
from tidemark.sources.logs import IDENTITY

# Offsets per bitmap. A block's new rows pass through one task, so this also bounds how many meet there.
BLOCK = 1 << 16


def keep_new(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one block whose offsets the state has not seen yet."""
    seen = np.zeros(BLOCK, np.uint8)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8))
    for rows in frames:
        place = rows["offset"].to_numpy() % BLOCK
        new = (seen[place] == 0) & ~rows["offset"].duplicated().to_numpy()
        seen[place] = 1
        yield rows[new].drop(columns="_block")
    state.update((zlib.compress(np.packbits(seen).tobytes()),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) over the whole life of the stream.

    ``records`` has those three columns, never null, and flat columns besides. It may be followed by an
    aggregate. Copies of a record are equal, so it does not matter which one is kept.
    """
    ship_package(records.sparkSession)
    times = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    # Timestamps travel as numbers: pandas would turn them into local times, which repeat when clocks go back.
    flat = records.withColumns({c: F.unix_micros(c) for c in times})
    new = (flat.withColumn("_block", F.floor(F.col("offset") / BLOCK)).groupBy(*IDENTITY[:2], "_block")
           .applyInPandasWithState(keep_new, flat.schema, "seen binary", "append", "NoTimeout"))
    return new.withColumns({c: F.timestamp_micros(c) for c in times})
