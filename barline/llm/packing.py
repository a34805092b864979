"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

Documents longer than a sequence fill whole ones first. What remains of each document falls into one of 64
length classes. A linear program over patterns (how many documents of each class share a sequence) is
solved by column generation: a knapsack dynamic program prices new patterns. Rounded-down
pattern counts are then dealt to the ranked documents of each class. The documents left over are cut to
fill every gap exactly, so no sequence needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barline.llm.pieces import PieceTable
from barline.llm.text import saved, slices
from barline.llm.totals import running_total

CLASSES = 64
SLICE = 4 << 20
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LATIN = regex.compile(r"[!-~\u00a1-\u024f]+")  # no white space, no mark that joins a letter
BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")
_TABLES: dict[str, PieceTable] = {}


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)}


class WordEncoder:
    """Ids of single words by a ``tokenizers`` tokenizer.

    Where the tokenizer lower-cases and cuts words as ``PIECE`` does, as its answers to a few probes show, words in
    Latin letters go to its merge model piece by piece, which saves most of the time of a full call.
    """

    PROBES = ["Don't", "x2,000.", "\u00c9t\u00e9,", "\u00d1###", "a-b'll", "\u0130z\u00df", "&&&it's"]

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer_json), _byte_letters()
        self.by_piece = all(self._pieces(w, {}) == self._whole(w) for w in self.PROBES)

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _pieces(self, word: str, known: dict[str, list[int]]) -> list[int]:
        ids: list[int] = []
        for piece in PIECE.findall(word.lower()):
            found = known.get(piece)
            if found is None:
                letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
                found = known[piece] = [t.id for t in self.tokenizer.model.tokenize(letters)]
            ids += found
        return ids

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, size, known = array("i"), array("q"), {}
        for word in words:
            found = self._pieces(word, known) if self.by_piece and LATIN.fullmatch(word) else self._whole(word)
            ids.extend(found)
            size.append(len(found))
        return np.array(ids, np.int32), np.array(size, np.int64)


def _word_table(tokenizer_json: str) -> PieceTable:
    if tokenizer_json not in _TABLES:
        _TABLES.clear()
        _TABLES[tokenizer_json] = PieceTable(WordEncoder(tokenizer_json))
    return _TABLES[tokenizer_json]


def _split(text: str) -> list[str]:
    """Cut at spaces and line ends. Latin text is lower-cased, as the tokenizer would do, to share more words."""
    return (text if BEYOND_LATIN.search(text) else text.lower()).replace("\n", " ").split(" ")


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Tokenise every text and append ``end_id``: (row, id, ids array<int>, n), a row per document.

    For a tokenizer that lower-cases, drops white space and never joins words across it, each distinct
    word is encoded once. Null text counts as empty. ``row`` numbers the rows; write the table before using it
    twice, since the numbers can change when it is computed anew.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(shared.value)
        for batch in slices(batches, "text", SLICE):
            ids, at = table.encode_texts(_split(t.as_py() or "") for t in batch.column("text"))
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                 pa.array(np.diff(at), pa.int64())], ["row", "id", "ids", "n"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"row long, id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, n long")


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """The most valuable multiset of sizes within ``room``, as counts, by dynamic programming."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fits = sizes <= w
        gain = np.where(fits, worth + value[np.where(fits, w - sizes, 0)], -1)
        i = int(gain.argmax())
        value[w], last[w] = (gain[i], i) if gain[i] > value[w - 1] + 1e-12 else (value[w - 1], -1)
    counts, w = np.zeros(len(sizes), np.int64), room
    while w > 0:
        if last[w] < 0:
            w -= 1
        else:
            counts[last[w]] += 1
            w -= sizes[last[w]]
    return counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns of counts per size) and how often each is used to cover ``demand`` with fewest sequences.

    The linear program starts from patterns of one size each; a pattern enters while its
    documents are worth more than one sequence at the current prices.
    """
    basis = np.diag(room // sizes).astype(float)
    use = np.linalg.solve(basis, demand)
    for _ in range(50 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = _best_pattern(sizes, worth, room)
        if worth @ column <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, column)
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, ratio.argmin()] = column
        use = np.maximum(np.linalg.solve(basis, demand), 0)
    return np.rint(basis).astype(np.int64), use


def _plan(classes: list, length: int) -> tuple[list[tuple], int]:
    """Deal sequences to patterns: (class, first rank, last rank, per sequence, first sequence), and their number."""
    if not classes:
        return [], 0
    sizes, demand, tokens = (np.array([r[i] for r in classes], np.int64) for i in range(3))
    patterns, use = cutting_patterns(sizes, demand.astype(float), CLASSES)
    # No more sequences than the tokens can fill, so that the documents left over suffice to close all gaps.
    times = np.floor(use * min(1, (tokens.sum() // length) / max(use.sum(), 1e-9)) + 1e-9).astype(np.int64)
    times -= np.array([max(0, times.sum() - tokens.sum() // length) if i == times.argmax() else 0 for i in range(len(times))])
    deals, dealt, first = [], dict.fromkeys(sizes.tolist(), 0), 0
    for column, count in zip(patterns.T, times.tolist()):
        for size, per in zip(sizes.tolist(), column.tolist()):
            if per and count:
                deals.append((size, dealt[size], dealt[size] + per * count, per, first))
                dealt[size] += per * count
        first += count
    return deals, first


def _overlaps(items: DataFrame, gaps: DataFrame, width: int) -> DataFrame:
    """Join two sets of intervals that each tile one line, where they overlap; one row per overlap."""
    def tiles(df: DataFrame, lo: str, hi: str) -> DataFrame:
        return df.withColumn("tile", F.explode(F.expr(f"sequence({lo} div {width}, ({hi} - 1) div {width})")))

    return tiles(items, "lo", "hi").join(tiles(gaps, "gap_lo", "gap_hi"), "tile").withColumns(
        {"at": F.greatest("lo", "gap_lo"), "to": F.least("hi", "gap_hi")}).filter(f"at < to and at div {width} = tile")


def pack(tokenized: DataFrame, length: int = 4096) -> DataFrame:
    """Place documents in sequences of ``length`` tokens: pieces (id, ids, start, length, doc_tokens, sequence_id, offset).

    ``tokenized`` is a written table as ``tokenize`` makes it. Every token lies in exactly one piece, and a
    sequence's pieces follow each other without gaps. All sequences are full, but for at most 12 at the end,
    whose lengths are powers of two. Only class totals (64 rows) reach the driver; ranks and cuts are
    running totals over hash buckets. Repeated rows and null ids are packed like others; an empty table gives none.
    """
    spark, unit = tokenized.sparkSession, length // CLASSES
    rest = tokenized.select("row", "n", (F.col("n") % length).alias("r")).filter("r > 0").withColumn(
        "class", F.ceil(F.col("r") / unit).cast("int"))
    classes = rest.groupBy("class").agg(F.count("*"), F.sum("r")).orderBy("class").collect()
    rows, total = sum(c[1] for c in classes), sum(c[2] for c in classes)
    deals, patterned = _plan(classes, length)

    deal = spark.createDataFrame(deals, "class int, first_rank long, last_rank long, per long, first_sequence long")
    ranked = running_total(rest, F.lit(1), "row", "class", rows)
    dealt = saved(ranked.join(F.broadcast(deal), (ranked["class"] == deal["class"]) & F.expr("before >= first_rank and before < last_rank"), "left")
                  .select("row", "n", "r", F.expr("first_sequence + (before - first_rank) div per").alias("sequence_id")), "packing-ranks")
    start = F.expr("n - r").alias("start")
    inside = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.filter("sequence_id is not null").select(
        "row", start, F.col("r").alias("length"), "sequence_id", F.coalesce(F.sum("r").over(inside), F.lit(0)).alias("offset"))

    gaps = dealt.filter("sequence_id is not null").groupBy("sequence_id").agg(F.sum("r").alias("offset")).filter(
        F.col("offset") < length).withColumn("gap", length - F.col("offset"))
    more, tail = divmod(total - patterned * length, length)
    powers = [1 << b for b in reversed(range(length.bit_length())) if tail >> b & 1]
    gaps = gaps.unionByName(spark.range(more).select((F.col("id") + patterned).alias("sequence_id"), F.lit(0).alias("offset"), F.lit(length).alias("gap")))
    gaps = gaps.unionByName(spark.createDataFrame(
        [(patterned + more + i, 0, p) for i, p in enumerate(powers)], "sequence_id long, offset long, gap long"))
    gaps = running_total(gaps.withColumn("line", F.lit(0)), F.col("gap"), "sequence_id", "line", patterned + more + len(powers)).select(
        "sequence_id", "offset", F.col("before").alias("gap_lo"), F.expr("before + gap").alias("gap_hi"))
    fill = running_total(dealt.filter("sequence_id is null").drop("sequence_id").withColumn("line", F.lit(0)), F.col("r"), "row", "line", rows).select(
        "row", start, F.col("before").alias("lo"), F.expr("before + r").alias("hi"))
    cut = _overlaps(fill, gaps, 4 * length).selectExpr(
        "row", "start + at - lo start", "to - at length", "sequence_id", "offset + at - gap_lo offset")

    long = tokenized.select("row", F.expr(f"n div {length}").alias("full")).filter("full > 0").withColumn("line", F.lit(0))
    full = running_total(long, F.col("full"), "row", "line", rows).withColumn("k", F.explode(F.expr("sequence(0L, full - 1)"))).select(
        "row", (F.col("k") * length).alias("start"), F.lit(length).cast("long").alias("length"),
        (F.col("before") + F.col("k") + patterned + more + len(powers)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    pieces = whole.unionByName(cut).unionByName(full).groupBy("row").agg(
        F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    return tokenized.join(pieces, "row").select("id", "ids", "n", F.explode("pieces").alias("p")).select(
        "id", F.expr("slice(ids, cast(p.start as int) + 1, cast(p.length as int))").alias("ids"),
        "p.start", "p.length", F.col("n").alias("doc_tokens"), "p.sequence_id", "p.offset")
