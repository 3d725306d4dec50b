"""Bit maps of fixed size that tell tasks which hashes are worth keeping.

A map never misses a hash that was put in. What it lets through by chance is
sorted out by the join that follows, so its size bounds the broadcast and not
the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAP_BITS = 1 << 26
BUCKET_BITS = 32768  # per value of bitmap_construct_agg


def share_bitmap(hashes: DataFrame):
    """Broadcast the map of a one-column table of 64-bit hashes (8 MB, whatever their number)."""
    value = F.col(hashes.columns[0])
    places = F.array(F.pmod(value, F.lit(MAP_BITS)),
                     F.pmod(F.shiftrightunsigned(value, 32), F.lit(MAP_BITS)))
    buckets = (hashes.select(F.explode(places).alias("p"))
               .groupBy((F.col("p") / BUCKET_BITS).cast("int").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.col("p") % BUCKET_BITS).alias("bits")).collect())
    size, bits = BUCKET_BITS // 8, bytearray(MAP_BITS // 8)
    for row in buckets:
        bits[row["bucket"] * size:(row["bucket"] + 1) * size] = row["bits"]
    return hashes.sparkSession.sparkContext.broadcast(bytes(bits))


def in_bitmap(bitmap, hashes: np.ndarray) -> np.ndarray:
    """Indexes of the hashes that may be in the map."""
    bits = np.frombuffer(bitmap.value, np.uint8)

    def present(place: np.ndarray) -> np.ndarray:
        place = (place & np.uint64(MAP_BITS - 1)).astype(np.int64)
        return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0

    found = np.flatnonzero(present(hashes))
    return found[present(hashes[found] >> np.uint64(32))]
