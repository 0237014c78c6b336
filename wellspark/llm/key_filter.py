"""A set of 64-bit keys as one bit each, small enough to send to every task.

The bits have a fixed size, whatever the number of keys.  A key that was put in is always found; another one is
found by chance, the more often the fuller the bits are.  So they only ever spare work: what they let through
is counted exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27  #: 16 MB


def key_bits(keys: DataFrame, key: Column) -> bytes:
    """The bits of all ``key`` values of ``keys``: at most 4096 rows of 4 kB reach the driver."""
    place = key.bitwiseAND(F.lit(BITS - 1)) + 1
    rows = keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    bits = np.zeros(BITS // 8, np.uint8)
    for bucket, part in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect():
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits.tobytes()


def in_bits(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (unsigned 64-bit) may be in the set."""
    place = keys & np.uint64(BITS - 1)
    return (np.frombuffer(bits, np.uint8)[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
