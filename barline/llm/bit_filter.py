"""A set of 64-bit hashes as a bitmap of fixed size: it may seem to hold more than was put in, never less."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 27  # as a power of two: 16 MB
_BITMAP = 1 << 15  # bits in one value of Spark's bitmap functions


def bits_for(count: int) -> int:
    """The size of a bitmap for so many hashes, as a power of two: sixteen bits for each, up to the largest size."""
    return min(max((16 * count).bit_length(), 16), LARGEST)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit at each place is set; the lowest bit of a byte comes first."""
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & np.uint8(1) == 1


def bit_filter(df: DataFrame, hashes: str, size: int) -> np.ndarray:
    """The bitmap, of 2^``size`` bits, of a column of hashes; no more than that reaches the driver, however many rows there are."""
    place = F.shiftrightunsigned(hashes, 64 - size)
    found = df.select(place.alias("place")).groupBy((F.col("place") / _BITMAP).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits")).toArrow()
    bits = np.zeros(((1 << size) // _BITMAP, _BITMAP // 8), np.uint8)
    for row, packed in zip(found.column("row").to_pylist(), found.column("bits")):
        bits[row] = np.frombuffer(packed.as_buffer(), np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    return is_set(bits, hashes.view(np.uint64) >> np.uint64(65 - (8 * len(bits)).bit_length()))
