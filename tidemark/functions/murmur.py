"""The hash by which message producers choose a partition for a key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

SEED, FACTOR = 0x9747B28C, np.uint32(0x5BD1E995)


def murmur2(keys: pd.Series) -> pd.Series:
    """32-bit MurmurHash2 of each key's bytes, as signed numbers; null counts as no bytes."""
    keys = [key or b"" for key in keys]
    lengths = np.array([len(key) for key in keys], np.int64)
    starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(keys) + b"\0", np.uint8).astype(np.uint32)
    found = lengths.astype(np.uint32) ^ np.uint32(SEED)
    for block in range(int(lengths.max(initial=0)) // 4):
        active = np.flatnonzero(lengths >= 4 * block + 4)
        at = starts[active] + 4 * block
        word = (data[at] | data[at + 1] << 8 | data[at + 2] << 16 | data[at + 3] << 24) * FACTOR
        found[active] = found[active] * FACTOR ^ (word ^ word >> 24) * FACTOR
    for left in (3, 2, 1):  # bytes beyond the last whole block
        active = np.flatnonzero(lengths % 4 >= left)
        found[active] ^= data[starts[active] + lengths[active] // 4 * 4 + left - 1] << np.uint32(8 * (left - 1))
    rest = lengths % 4 > 0
    found[rest] *= FACTOR
    found = (found ^ found >> 13) * FACTOR
    return pd.Series((found ^ found >> 15).view(np.int32))


#: The same as a column function.
murmur2_column = pandas_udf(murmur2, IntegerType())
