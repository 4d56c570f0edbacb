"""MinHash signatures, and bitmaps that tell tasks which keys another table holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key bitmap: 8 MB, whatever the size of the tables. A full one lets more rows through, never fewer.
BITMAP_BITS = 26
_BUCKET = 32768


class MinHash:
    """Minimum hashes of shingle sets under ``size`` random one-to-one maps of 32-bit numbers."""

    def __init__(self, size: int, seed: int):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 2**32, size, dtype=np.uint32) | np.uint32(1)
        self.terms = random.integers(0, 2**32, size, dtype=np.uint32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of one set, given the 64-bit hashes of its shingles (at least one)."""
        high = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        least = None
        for k in range(0, len(high), 256):  # parts that stay in the processor's cache
            part = (high[k:k + 256] * self.factors + self.terms).min(axis=0)
            least = part if least is None else np.minimum(least, part)
        return least

    def of_runs(self, shingles: np.ndarray, run: int) -> np.ndarray:
        """A signature for each run of ``run`` shingles in order; the last run may be shorter."""
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        parts = []
        step = run * max(1, 256 // run)
        for k in range(0, len(high), step):
            values = high[k:k + step, None] * self.factors + self.terms
            parts.append(np.minimum.reduceat(values, np.arange(0, len(values), run), axis=0))
        return np.concatenate(parts)


def slot(key: Column) -> Column:
    """The place of a hashed key in a bitmap."""
    return F.pmod(key, F.lit(1 << BITMAP_BITS))


def slots(keys: np.ndarray) -> np.ndarray:
    """As ``slot``, for unsigned numpy keys."""
    return (keys & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)


def bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of the hashed keys in column ``key``, as bytes. Spark sets the bits; the driver gets at most 8 MB."""
    at = slot(F.col(key)) + 1
    rows = (
        keys.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(at).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        .collect()
    )
    found = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for bucket, bits in rows:
        start = (bucket - 1) * (_BUCKET // 8)
        found[start:start + _BUCKET // 8] = np.frombuffer(bytes(bits), np.uint8)
    return found


def marked(found: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit at each place is set."""
    return (found[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
