"""Removal of passages that an earlier document already holds, found through windows of consecutive words.

Each task compares the windows of some megabytes of text with each other first. Of equal ones only those of the smallest id
go on, so a passage that stands everywhere sends no more than one document's windows from each such part. The others are sorted by
their hashes and packed into a row for each range of hashes. All windows of one range then meet in one place. Work and shuffled
bytes grow with the text, whatever its size, and nothing but a filter of bounded size is held for the whole of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.bit_filter import bit_filter, bits_for, may_hold
from barline.llm.text import find_words, mixed, saved, slices

WINDOW = 13
SLICE_BYTES = 1 << 18
AT_ONCE = 1 << 20  # windows compared within a task before the rest is sent on
RANGE_BYTES = 8 << 20  # text for each range of hashes, which makes about a million windows
LEAST_RANGE_BITS = 7  # small inputs have so many ranges too, as a power of two, to share among tasks


def windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` words: its document, the place of its first word there, and two independent hashes."""
    words = find_words(texts, fold=None)
    hashes, docs = words.hashes(), words.docs()
    count = max(len(hashes) - size + 1, 0)
    first, second = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for i in range(size):
        first = first * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + count]
        second = second * np.uint64(0xA0761D6478BD642F) + hashes[i:i + count]
    whole = np.flatnonzero(docs[:count] == docs[size - 1:size - 1 + count])
    at = whole - words.bounds[docs[whole]]
    return docs[whole], at, mixed(first[whole]), (mixed(second[whole]) >> np.uint64(48)).astype(np.uint16)


def ranks(ids: pa.Array) -> np.ndarray:
    """Numbers in the order of the ids; equal ids share one, and null has the largest."""
    return pc.rank(ids, "ascending", null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)


def compare(hashes: np.ndarray, check: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the hashes, and for each window whether an equal one has a smaller rank."""
    order, later = np.argsort(hashes), np.zeros(len(hashes), bool)
    same = np.diff(hashes[order]) == 0
    some = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    if len(some):
        some = some[np.lexsort((rank[some], check[some], hashes[some]))]
        new = np.append(True, (np.diff(hashes[some]) != 0) | (np.diff(check[some]) != 0))
        later[some] = rank[some] > rank[some][new][np.cumsum(new) - 1]
    return order, later


def pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers, each as the first bytes of all its numbers, then the second ones, and so on, compressed."""
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), 1)


def unpack(data: bytes, kinds: tuple[str, ...]) -> list[np.ndarray]:
    data, at, found = np.frombuffer(zstandard.decompress(data), np.uint8), 0, []
    width = [np.dtype(k).itemsize for k in kinds]
    n = len(data) // sum(width)
    for kind, w in zip(kinds, width):
        found.append(data[at: at + n * w].reshape(w, n).T.copy().view(kind).ravel())
        at += n * w
    return found


PLACES = ("<i4", "<i4")  # the document's place in the row's list, and the first word's place in the document
HASHED = ("<u8", "<u2", *PLACES)  # steps between sorted hashes, and second hashes


def by_document(ids: pa.Array, keys: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """A row per document with the places of its windows."""
    order = np.argsort(doc, kind="stable")
    cuts = np.flatnonzero(np.diff(doc[order], prepend=-1))
    of = doc[order][cuts]
    starts = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(order)), pa.int32()), pa.array(at[order], pa.int32()))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(of)), pa.array(keys[of]), starts], ["id", "text_key", "starts"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW,
                             cell_bits: int | None = None, common: int | None = None, at_once: int = AT_ONCE, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also stands in a document with a smaller id.

    Returns (id, n_words, n_removed, kept), a row per input row; ``kept`` joins the words left by one space. Windows are judged on the
    input, and letter case counts. A null text has no words. A null id is larger than any other, and rows with
    equal ids remove nothing from each other. Other columns are ignored; an empty table gives an empty one.
    ``at_once`` and ``range_bytes`` bound a task's memory and change no result. ``cell_bits`` and ``common`` are accepted for
    older callers and have no effect.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    range_bits = max(((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes).bit_length(), LEAST_RANGE_BITS)

    def ranges(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        """A row per range of hashes with the windows that need comparing, and one with those known to be repeated."""
        ids, keys = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held])
        before = np.cumsum([0, *(len(h[1]) for h in held)])
        doc = np.concatenate([h[2] + n for h, n in zip(held, before)]).astype("<i4")
        at, hashes, check = (np.concatenate([h[i] for h in held]) for i in (3, 4, 5))
        at = at.astype("<i4")
        held.clear()
        order, later = compare(hashes, check, ranks(ids)[doc])
        rest = order[~later[order]]
        of_range = (hashes[rest] >> np.uint64(64 - range_bits)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(of_range, prepend=-1))
        rows = [(int(of_range[a]), False, rest[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(rest)))]
        if later.any():
            rows.append((int(hashes[0] & np.uint64((1 << range_bits) - 1)), True, np.flatnonzero(later)))  # any range will do
        for number, known, found in rows:
            used, place = np.unique(doc[found], return_inverse=True)
            places = place.astype("<i4"), at[found]
            packed = pack(*places) if known else pack(np.diff(hashes[found], prepend=np.uint64(0)), check[found], *places)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([known]), pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), ids.take(pa.array(used))),
                 pa.array([keys[used].tobytes()]), pa.array([packed])], ["range", "known", "ids", "keys", "windows"])

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in slices(batches, limit=SLICE_BYTES):
            found = windows(part.column("text"), size)
            every = pa.array(np.arange(part.num_rows))
            held.append((part.column("id").take(every), part.column("text_key").to_numpy().copy(), *found))  # copies, to let go of the texts
            n += len(found[0])
            if n >= at_once:
                yield from ranges(held)
                n = 0
        if n:
            yield from ranges(held)
        pa.default_memory_pool().release_unused()  # workers are reused, and would keep the buffers of this scan

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated windows of each range, whose rows come one after the other."""
        held, last = [], None

        def repeated() -> pa.RecordBatch:
            ids, keys = pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held])
            before = np.cumsum([0, *(len(h[1]) for h in held)])
            hashes, check, doc, at = (np.concatenate(c) for c in zip(*((np.cumsum(h[2], dtype=np.uint64), h[3], h[4] + n, h[5]) for h, n in zip(held, before))))
            held.clear()
            later = compare(hashes, check, ranks(ids)[doc])[1]
            return by_document(ids, keys, doc[later], at[later])

        for batch in batches:
            for number, known, ids, keys, packed in zip(*(batch.column(c) for c in ("range", "known", "ids", "keys", "windows"))):
                ids, keys = pa.concat_arrays([ids.values.take(pa.array(np.arange(len(ids))))]), np.frombuffer(keys.as_py(), np.int64)
                if known.as_py():
                    yield by_document(ids, keys, *unpack(packed.as_buffer(), PLACES))
                    continue
                if held and number.as_py() != last:
                    yield repeated()
                last = number.as_py()
                held.append((ids, keys, *unpack(packed.as_buffer(), HASHED)))
        if held:
            yield repeated()
        pa.default_memory_pool().release_unused()

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, removed, kept = [], [], []
            for text, starts in zip(part.column("text"), part.column("starts")):
                words = text.as_py().encode().split()
                sizes.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    first = starts.values.to_numpy()
                    edges[first] += 1
                    edges[first + size] -= 1
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    found = texts.mapInArrow(spread, f"range int, known boolean, ids array<{kind}>, keys binary, windows binary").repartition(
        "range").sortWithinPartitions("range").mapInArrow(settle, f"id {kind}, text_key long, starts array<int>")
    # Equal rows have equal passages, so one set of places serves them all.
    starts = saved(found.groupBy("id", "text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("starts")))).alias("starts")), "repeated-passages")
    touched = docs.sparkSession.sparkContext.broadcast(bit_filter(starts, "text_key", bits_for(starts.count())))

    def pick(batches: Iterable[pa.RecordBatch], inside: bool) -> Iterator[pa.RecordBatch]:
        """The texts that may have something to remove, or the others, which then need no shuffle."""
        for batch in batches:
            yield batch.filter(pa.array(may_hold(touched.value, batch.column("text_key").to_numpy()) == inside))
        pa.default_memory_pool().release_unused()

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return remove(b.append_column("starts", pa.nulls(b.num_rows, pa.list_(pa.int32()))) for b in pick(batches, False))

    cut = texts.mapInArrow(lambda b: pick(b, True), texts.schema).alias("t").join(
        starts.alias("s"), F.expr("t.id <=> s.id and t.text_key = s.text_key"), "left").select("t.id", "text", "starts")
    out = f"id {kind}, n_words long, n_removed long, kept string"
    return cut.mapInArrow(remove, out).unionByName(texts.mapInArrow(keep, out)).withColumnRenamed("id", id_col)
