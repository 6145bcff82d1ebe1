"""Bitmaps of fixed size that Spark builds and every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.shipping import ship_by_value

ship_by_value(__name__)

BUCKET_BITS = 32768


def bitmap_of(slots: DataFrame, bits: int) -> np.ndarray:
    """``bits`` / 8 bytes with a one for each value, 0 to ``bits`` - 1, of the only column of ``slots``."""
    slot = F.col(slots.columns[0]).cast("long")
    parts = slots.groupBy((slot / BUCKET_BITS).cast("int").alias("bucket")).agg(
        F.bitmap_construct_agg(slot % BUCKET_BITS).alias("bits")).collect()
    out = np.zeros(bits // 8, dtype=np.uint8)
    for r in parts:
        at = r.bucket * BUCKET_BITS // 8
        out[at:at + len(r.bits)] = np.frombuffer(r.bits, dtype=np.uint8)
    return out


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each hash (modulo the number of bits) has a one."""
    slot = hashes % np.uint64(len(bitmap) * 8)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
