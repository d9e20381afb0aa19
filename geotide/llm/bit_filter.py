"""A broadcast filter of fixed size that tells which 64-bit hashes can be among those of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter: 2 MB, whatever the table.  A fuller filter lets more through but never loses a hash.
FILTER_BITS = 1 << 24
_BUCKET_BITS = 32768  # of one value of bitmap_construct_agg


class BitFilter:
    """Membership test for numpy arrays of hashes, to be used inside tasks."""

    def __init__(self, hashes: DataFrame, column: str):
        bit = F.pmod(F.col(column), F.lit(FILTER_BITS))
        maps = hashes.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()  # at most 513 rows of 4 kB
        bits = np.zeros(FILTER_BITS + 2 * _BUCKET_BITS, bool)
        for bucket, packed in maps:
            start = (bucket - 1) * _BUCKET_BITS + 1 if bucket else 0
            bits[start:start + _BUCKET_BITS] |= np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool)
        self._packed = hashes.sparkSession.sparkContext.broadcast(np.packbits(bits[:FILTER_BITS]))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash (unsigned 64 bits) whether the table can hold it."""
        at = hashes & np.uint64(FILTER_BITS - 1)
        return self._packed.value[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1 == 1
