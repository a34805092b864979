"""Helpers shared by the text operators: bounded slices of Arrow batches, word positions and hashes.

Words are maximal runs of bytes other than space and the controls 0x09-0x0D. All arrays cover one
slice of a few megabytes, so a task's memory follows its longest document, not its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.session import new_work_dir

SLICE_BYTES = 2 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several documents: byte positions in ``data`` and, per document, its range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    doc_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        n = len(self.data) + 1
        power, inverse = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 2**64))
        total = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * power[: n - 1], out=total[1:])
        return mixed((total[self.end] - total[self.start]) * inverse[self.start])

    def docs(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def prefix_hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each byte, a hash of those before it in its segment; the segments lie side by side and cover ``data``."""
    n = len(data)
    value = _BYTE_VALUE[data] * _powers(n, _BASE)[:n]
    total = np.cumsum(value, dtype=np.uint64) - value
    return mixed((total - np.repeat(total[start], size)) * np.repeat(_powers(n, pow(_BASE, -1, 2**64))[start], size))


_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[base]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text; a longer document stands alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, each followed by a newline, and where each begins."""
    ended = pc.binary_join_element_wise(pc.fill_null(column, ""), "", "\n")
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    wide = pa.types.is_large_string(ended.type)
    _, offsets, data = ended.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[ended.offset:][: len(ended) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def find_words(column: pa.Array, fold: np.ndarray | None = LOWER) -> Words:
    """Locate every word of every text, its bytes replaced by the table ``fold``; a null text has none."""
    data, doc_bounds = joined(column)
    if fold is not None:
        data = fold[data]
    edges = np.flatnonzero(np.diff(WHITE[data], prepend=True))
    start, end = edges[::2], edges[1::2]
    return Words(data, start, end, np.searchsorted(start, doc_bounds), doc_bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds, zero where a range is empty."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the different keys in ascending order: where each stands, and how often. Between them, the number of every key in that order."""
    order = np.argsort(keys)
    ordered = keys[order]
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    count, which = np.diff(at, append=len(keys)), np.empty(len(keys), np.int64)
    which[order] = np.repeat(np.arange(len(at)), count)
    return order[at], which, count


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    path = new_work_dir(df.sparkSession, name) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable split into folds; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))
