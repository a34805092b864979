"""Byte-level BPE encoding and decoding by replaying merges over many distinct pieces at once.

The pieces of a slice of documents form one array of tokens. An inverted index leads from each merged
token to the positions where it can arise. Merges apply in rank order to all pieces together, and only
the pairs beside a merge are looked up again.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.pieces import PieceTable, runs
from barline.llm.text import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 4 << 20
BAND = 128  # ranks whose places are looked up together


class Merges:
    """The merge table of a rank file: any adjacent pair whose joined bytes are a token can merge."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        pairs = sorted((rank[t[:i]] << 32 | rank[t[i:]], r) for r, t in enumerate(tokens)
                       for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank)
        self.pair, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.cumsum([0, *map(len, tokens)])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.merged[at], -1)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, concatenated, and their number per piece.

        The index holds the places of possible merges by rank, in bands of ``BAND`` ranks that are applied in order. A
        step applies the lowest rank of every piece, and of overlapping pairs every other one from the left, so
        within a piece the order is that of encoding it alone.
        """
        raw = [p.encode() for p in pieces]
        size = np.array([len(p) for p in raw], np.int64)
        token = np.append(self.byte[np.frombuffer(b"".join(raw), np.uint8)], 0).astype(np.int32)
        n = len(token) - 1
        piece = np.append(np.repeat(np.arange(len(raw), dtype=np.int32), size), np.int32(-1))  # a place beyond the end belongs to no piece
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        merge = np.full(n + 1, -1, np.int32)
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        merge[inner] = self.join(token[inner], token[inner + 1])
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)

        def remember(places: np.ndarray) -> None:
            band = merge[places] // BAND
            order = np.argsort(band, kind="stable")
            bands, first = np.unique(band[order], return_index=True)
            for b, group in zip(bands.tolist(), np.split(places[order], first[1:])):
                index[b].append(group)

        remember(np.flatnonzero(merge >= 0).astype(np.int32))
        for band in range(len(self.bounds) // BAND + 1):
            at, limit = np.concatenate([np.zeros(0, np.int32), *index.pop(band, [])]), (band + 1) * BAND
            while len(at := np.sort(at[(merge[at] >= 0) & (merge[at] < limit)])):
                at = at[np.diff(at, prepend=-1) > 0]
                rank, first = merge[at], np.flatnonzero(np.diff(piece[at], prepend=-1))
                least = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(at)))
                now = at[rank == least]
                begin = np.flatnonzero(np.append(True, after[now[:-1]] != now[1:]))
                now = now[(np.arange(len(now)) - np.repeat(begin, np.diff(begin, append=len(now)))) % 2 == 0]
                gone = after[now]
                beyond = after[gone]
                token[now], token[gone], merge[gone] = merge[now], -1, -1
                after[now], before[beyond] = beyond, now
                left, right = np.concatenate([now, before[now]]), np.concatenate([beyond, now])
                merge[left] = new = np.where(piece[left] == piece[right], self.join(token[left], token[right]), -1)
                remember(left[new >= limit])
                at = np.concatenate([at, left[(new >= 0) & (new < limit)]])
        alive = token[:-1] >= 0
        return token[:-1][alive], np.bincount(piece[:-1][alive], minlength=len(raw))


def read_tokens(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, space, rank on each line) in rank order."""
    with open(path, "rb") as lines:
        rows = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [r for r, _ in rows] != list(range(len(rows))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [t for _, t in rows]


@cache
def _merges(tokens: tuple[bytes, ...]) -> tuple[Merges, PieceTable]:
    merges = Merges(list(tokens))
    return merges, PieceTable(merges.encode)


def encode_batches(batches: Iterable[pa.RecordBatch], tokens: tuple[bytes, ...], text_col: str = "text",
                   pattern: str = SPLIT) -> Iterator[pa.RecordBatch]:
    """Replace the texts of Arrow batches by their ``token_ids``, a few megabytes at a time."""
    table, find = _merges(tokens)[1], regex.compile(pattern).findall
    for batch in slices(batches, text_col, SLICE):
        ids, at = table.encode_texts(find(t.as_py() or "") for t in batch.column(text_col))
        lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
        kept = [c for c in batch.schema.names if c not in (text_col, "token_ids")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], [*kept, "token_ids"])


def decode_batches(batches: Iterable[pa.RecordBatch], tokens: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    """Add to Arrow batches the bytes that their ``token_ids`` stand for, as ``decoded``."""
    merges = _merges(tokens)[0]
    for batch in batches:
        ids = batch.column("token_ids")
        bounds = np.append(0, np.cumsum([len(x or ()) for x in ids])) if ids.null_count else ids.offsets.to_numpy()
        data, at = runs(merges.bytes, merges.bounds, ids.flatten().to_numpy().astype(np.int64))
        data, at = data.tobytes(), at[bounds - bounds[0]].tolist()
        kept = [c for c in batch.schema.names if c != "decoded"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array([data[a:b] for a, b in zip(at, at[1:])], pa.binary())], [*kept, "decoded"])


def encode(docs: DataFrame, tokens: list[bytes], text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Replace ``text_col`` by ``token_ids`` (array of int), encoding each match of ``pattern`` by itself.

    Every row stays, other columns too. Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    kept = [c for c in docs.columns if c not in (text_col, "token_ids")]
    return docs.select(*kept, text_col).mapInArrow(
        lambda batches: encode_batches(batches, shared.value, text_col, pattern), docs.select(*kept, F.array(F.lit(0)).alias("token_ids")).schema)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ``token_ids`` stand for; empty for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(tokens))
    kept = [c for c in encoded.columns if c != "decoded"]
    return encoded.select(*kept).mapInArrow(
        lambda batches: decode_batches(batches, shared.value), encoded.select(*kept, F.lit(b"").alias("decoded")).schema)
