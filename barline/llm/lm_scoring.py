"""Language-model scores of documents: context mixing over whole texts together with word counts of the whole corpus.

The text is a sequence of words and one end. Context mixing gives each word a probability after the text before it.
A word's share of the training words, discounted, gives another, and what the discounts free goes to the first. Groups of
training documents, such as languages, have word shares of their own that fall back on the common ones. A document is
scored by the average over the groups' models, weighted by the group's share of documents, and over a few weights of context
mixing against shares. Word counts are never gathered in one place: each chunk of documents asks for the words it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.llm.context_mixing import (
    GATES, PREDICTORS, Mixer, count_bits, count_outcomes, huffman_tree, learn_weights, log_chance, log_odds, refine, untrained)
from barline.llm.text import Words, distinct, find_words, saved, slices, sums

CHUNK_BYTES = 32 << 20
END = b"\n"  # stands for a document's end; every word is stored with it as its last byte
FITTED = 8  # one training document in eight sets the mixer's weights before it is counted
BLOCK = 1 << 16  # counts that tasks report in one row
MIXED = (0.1, 0.5, 0.9)  # weights of context mixing against word shares
RANGE_BITS = 10  # of a word's hash; the counts of each of 1,024 ranges are added up together
GROUPS = 6  # the five most frequent groups, and all others together
ZSTD = pa.Codec("zstd", compression_level=1)
CHUNK = pa.schema([("chunk", pa.int64()), ("range", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("spelt", pa.binary()),
                   ("id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("size", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64()))])
CHUNK_DDL = ("chunk long, range int, words binary, counts binary, spelt binary, "
             "id array<long>, held_out array<boolean>, size array<long>, n_tokens array<long>")


def _zip(data: np.ndarray) -> bytes:
    return len(data).to_bytes(8, "little") + ZSTD.compress(data, asbytes=True)


def _unzip(data: bytes) -> bytes:
    return ZSTD.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _pack(values: np.ndarray, kind: str = "<i4") -> bytes:
    """The first bytes of all numbers, then the second ones, and so on, so that like bytes lie together, compressed."""
    values = np.ascontiguousarray(values, kind).ravel()
    return _zip(values.view(np.uint8).reshape(-1, values.itemsize).T.ravel())


def _unpack(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(_unzip(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _rounded(values: np.ndarray) -> np.ndarray:
    """32-bit floats to five digits: their last byte is zero and compresses away."""
    return ((values.astype("<f4").view("<u4") + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view("<f4")


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _listed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words between ``start`` and ``end``, each followed by a newline."""
    size = end - start + 1
    offsets = np.append(0, np.cumsum(size))
    text = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    text[offsets[1:] - 1] = END[0]
    return _binary(text, offsets)


def _rows(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, CHUNK)


def _chunk_rows(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents with its words' places in the chunk's list, then one per range of listed words.

    The latter has the words, and for each its place and its training counts. Frequent words come first, so most places are small.
    """
    key = uuid.uuid4().int >> 65
    known, first = np.unique(np.concatenate([p[0] for p in parts]), return_index=True)
    places = [np.searchsorted(known, p[0]) for p in parts]
    order = np.argsort(-sum(np.bincount(at, np.bincount(p[2]), len(known)) for at, p in zip(places, parts)), kind="stable")
    rank = np.empty(len(known), np.int32)
    rank[order] = np.arange(len(known))
    count = np.zeros((len(known), GROUPS), np.int32)
    for at, (_, _, inverse, group, row) in zip(places, parts):
        place, group = at[inverse], np.repeat(group, row["n_tokens"])
        trained = group >= 0
        count += np.bincount(place[trained] * GROUPS + group[trained], minlength=count.size).reshape(count.shape).astype(np.int32)
        yield _rows([row | {"chunk": key, "words": _pack(rank[place])}])
    text = pa.concat_arrays([p[1] for p in parts]).take(pa.array(first))
    offsets, data = (np.frombuffer(buffer, kind) for buffer, kind in zip(text.buffers()[1:], (np.int64, np.uint8)))
    count = np.column_stack([rank, count])
    cuts = np.searchsorted(known >> np.uint64(64 - RANGE_BITS), np.arange((1 << RANGE_BITS) + 1))
    yield _rows([{"chunk": key, "range": i, "words": _zip(data[offsets[a]: offsets[b]]), "counts": _pack(count[a:b])}
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def _read(batches: Iterable[pa.RecordBatch], mixer: Mixer) -> Iterator[pa.RecordBatch]:
    parts, held_bytes = [], 0
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        ends = words.bounds[1:]
        hashes = np.insert(words.hashes(), ends, 0)  # zero for a document's end
        start, end = np.insert(words.start, ends, 0), np.insert(words.end, ends, 0)
        first, inverse, _ = distinct(hashes)
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        row = {"id": batch.column("id").to_pylist(), "held_out": held, "size": np.diff(words.doc_bounds), "n_tokens": np.diff(words.bounds) + 1,
               "spelt": _pack(_rounded(log_chance(mixer, words)), "<f4")}
        parts.append((hashes[first], _listed(words.data, start[first], end[first]), inverse.astype(np.int32),
                      np.where(held, -1, batch.column("group").to_numpy()).astype(np.int8), row))
        held_bytes += len(words.data)
        if held_bytes >= CHUNK_BYTES:
            yield from _chunk_rows(parts)
            parts, held_bytes = [], 0
    if parts:
        yield from _chunk_rows(parts)


def add_words(table: pa.Table) -> pa.Table:
    """Add up the counts of equal words over all chunks, and answer each chunk with those of the words it listed.

    ``totals`` has, for all groups together and for each: occurrences, distinct words, those seen once and twice, and documents.
    """
    listed = [_unpack(c).reshape(-1, 1 + GROUPS) for c in table["counts"].to_pylist()]
    data = np.frombuffer(b"".join(map(_unzip, table["words"].to_pylist())), np.uint8)
    words = _binary(data, np.append(0, np.flatnonzero(data == END[0]) + 1)).dictionary_encode()
    which, own = words.indices.to_numpy(), np.concatenate(listed)
    total = np.stack([np.bincount(which, own[:, 1 + i]) for i in range(GROUPS)], 1).astype(np.int64)
    each = np.column_stack([total.sum(1), total])
    end = words.dictionary.index(pa.scalar(END, pa.large_binary())).as_py()
    totals = np.stack([each.sum(0), (each > 0).sum(0), (each == 1).sum(0), (each == 2).sum(0), each[end] if end >= 0 else 0 * each[0]])
    answers, bounds = np.column_stack([own[:, 0], total[which]]), np.append(0, np.cumsum([len(x) for x in listed]))
    return pa.table({"of_chunk": table["chunk"], "counts": pa.array([_pack(answers[a:b], "<i8") for a, b in zip(bounds, bounds[1:])], pa.binary()),
                     "totals": pa.array([totals.astype("<i8").tobytes()] + [None] * (len(listed) - 1), pa.binary())})


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    return (find_words(batch.column("text")) for batch in slices(batches))


def add_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """The sum of equal blocks as 32-bit floats, which hold counts of any size to seven digits."""
    total = np.zeros(BLOCK, np.int64)
    for c in table["counts"]:
        found = _unpack(c.as_py())
        total[: len(found)] += found
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "counts": [_pack(total[: len(found)], "<f4")]})


def _summed(docs: DataFrame, count, size: int) -> np.ndarray:
    """Add up over all partitions what ``count(total, words)`` adds to an array of ``size`` counts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, np.int32), 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for at in range(0, size, BLOCK):
                if total[at: at + BLOCK].any():
                    yield pa.RecordBatch.from_arrays([pa.array([at // BLOCK], pa.int32()), pa.array([_pack(total[at: at + BLOCK])])], ["block", "counts"])

        for words in _texts(batches):
            # A byte or an end takes fewer than 32 decisions, so it adds less to one count.
            if n and n + 32 * len(words.data) >= 2**31:
                yield from blocks()
                total[:], n = 0, 0
            count(total, words)
            n += 32 * len(words.data)
        yield from blocks()

    total = np.zeros(size, np.float32)
    found = docs.select("text").mapInArrow(run, "block int, counts binary").groupBy("block").applyInArrow(
        add_blocks, "block int, counts binary").toArrow()
    for block, counts in zip(found["block"].to_pylist(), found["counts"]):
        total[block * BLOCK: (block + 1) * BLOCK] = _unpack(counts.as_py(), "<f4")
    return total


def learn_mixer(docs: DataFrame) -> Mixer:
    """Fit the context mixer to all texts of (id, text). Its size is fixed: about 25 MB.

    The weights are set on texts that the tables don't hold yet; then these are counted too.
    """
    fitted = F.pmod(F.xxhash64("id", "text"), F.lit(FITTED)) == 0

    def count_bytes(total: np.ndarray, words: Words) -> None:
        total += np.bincount(words.data, minlength=len(total)).astype(np.int32)

    tree = huffman_tree(_summed(docs, count_bytes, 256))

    def decided(total: np.ndarray, words: Words) -> None:
        count_bits(total, words, tree)

    mixer, context = untrained(tree), docs.sparkSession.sparkContext
    counts = _summed(docs.filter(~fitted), decided, 2 * len(mixer.odds))
    mixer = mixer._replace(odds=log_odds(counts))
    shared = context.broadcast(mixer)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = shared.value, 0
        for words in _texts(batches):
            mixer, n = mixer._replace(weights=learn_weights(mixer, words)), n + len(words.data)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([mixer.weights.astype(float).tobytes()])], ["n", "weights"])

    found = docs.filter(fitted).select("text").mapInArrow(fit, "n long, weights binary").toArrow().to_pylist()
    if found:
        weights = np.average([np.frombuffer(r["weights"]).reshape(PREDICTORS, GATES) for r in found], axis=0, weights=[r["n"] for r in found])
        weights = weights.astype(np.float32)

        def outcomes(total: np.ndarray, words: Words) -> None:
            total += count_outcomes(shared.value._replace(weights=weights), words).astype(np.int32)

        mixer = mixer._replace(weights=weights, refined=refine(_summed(docs.filter(fitted), outcomes, 2 * len(mixer.refined))))
        counts += _summed(docs.filter(fitted), decided, len(counts))
    shared.destroy()
    return mixer._replace(odds=log_odds(counts))


def _discount(once: int, twice: int) -> float:
    """What to take off each count, from how many words were seen once and twice."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _log_sum(values: np.ndarray) -> np.ndarray:
    most = values.max(1)
    return most + np.log(np.exp(values - most[:, None]).sum(1))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Score every document by a model of the others, those for which ``held_out`` is false.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte), a row per input row. ``score``
    is the log10 probability of the document's words and end, ASCII letters lower-cased. ``base_score`` is that of
    plain smoothed word shares. Null and empty texts have an end only. With no training document all bits
    are equally likely. ``group_col`` is read for training documents only; null is a group like any other.
    """
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_col).alias("text"), F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("name"))
    sizes = [(r.name, r["count"]) for r in named.filter("not held_out").groupBy("name").count().orderBy(F.desc("count"), "name").limit(GROUPS - 1).collect()]
    group = F.lit(GROUPS - 1)
    for i, (name, _) in enumerate(sizes):
        group = F.when(F.col("name") == name, i).otherwise(group)
    mixer = docs.sparkSession.sparkContext.broadcast(learn_mixer(named.filter("not held_out").select("id", "text")))
    chunks = saved(named.select("id", "held_out", "text", group.alias("group")).mapInArrow(lambda batches: _read(batches, mixer.value), CHUNK_DDL), "lm-chunks")
    answers = saved(chunks.filter("range is not null").select("chunk", "range", "words", "counts").groupBy("range").applyInArrow(
        add_words, "of_chunk long, counts binary, totals binary"), "lm-words")
    found = [np.frombuffer(t.as_py(), "<i8") for t in answers.filter("totals is not null").select("totals").toArrow()["totals"]]
    totals = sum(found, np.zeros(5 * (1 + GROUPS), np.int64)).reshape(5, -1)
    total, distinct, once, twice = totals[:4, 0].tolist()
    group_total, group_distinct, group_once, group_twice, group_docs = totals[:, 1:]
    discount = _discount(once, twice)
    group_discount = [_discount(a, b) for a, b in zip(group_once, group_twice)]
    freed = discount * distinct / total if total else 1.0

    def add_up(documents: pa.Table, words: pa.Table) -> pa.Table:
        listed = np.concatenate([_unpack(c, "<i8").reshape(-1, 1 + GROUPS) for c in words["counts"].to_pylist()])
        by_group = np.empty((GROUPS, len(listed)), np.int64)
        by_group[:, listed[:, 0]] = listed[:, 1:].T
        n = by_group.sum(0)
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        common = np.maximum(n - discount, 0) / max(1, total)
        models = [(docs_in / group_docs.sum(), np.maximum(c - less, 0) / size, less * types / size)
                  for c, size, types, less, docs_in in zip(by_group, group_total, group_distinct, group_discount, group_docs) if docs_in]
        found = []
        for part in documents.to_pylist():
            place, bounds = _unpack(part["words"]), np.append(0, np.cumsum(part["n_tokens"]))
            spelt = np.maximum(np.exp(_unpack(part["spelt"], "<f4").astype(float)), 1e-300)
            shared = common[place] + freed * spelt
            scores = []
            for prior, share, rest in models:
                counted = share[place] + rest * shared
                scores += [np.log(prior / len(MIXED)) + sums(np.log((1 - weight) * counted + weight * spelt), bounds) for weight in MIXED]
            scores = scores or [sums(np.log(spelt), bounds)]
            score = _log_sum(np.stack(scores, 1)) / np.log(10)
            found.append(pa.RecordBatch.from_arrays(
                [pa.array(part["id"], pa.int64()), pa.array(part["held_out"]), pa.array(np.diff(bounds)), pa.array(sums(n[place] > 0, bounds)),
                 pa.array(np.full(len(score), total)), pa.array(sums(base[place], bounds)), pa.array(score),
                 pa.array(-score * np.log2(10) / np.array(part["size"]))],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]))
        return pa.Table.from_batches(found)

    documents = chunks.filter("range is null").select("chunk", "id", "held_out", "size", "n_tokens", "words", "spelt")
    return documents.groupBy("chunk").cogroup(answers.select("of_chunk", "counts").groupBy("of_chunk")).applyInArrow(
        add_up, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    ).withColumnRenamed("id", id_col)
