"""The strongest phrases of each language, mined best first.

A phrase scores by how much oftener its words stand together than chance would have it, at its weakest cut. No phrase that begins with
a word seen f times among n can score above 1000 n / f: cut after that word, and the rest is at least as frequent as the whole.
So rare words are expanded first, word by word through frequent prefixes. Once a language has enough phrases, only first
words whose bound reaches the last of their scores are expanded too; no other phrase can enter the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.bit_filter import bit_filter, bits_for, may_hold
from barline.llm.text import LOWER, Words, joined, mixed, saved, slices

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
FIRST_SHARE = 10_000  # the first expansion takes words rarer than one in so many
UNKNOWN = "und"
SLICE_BYTES = 4 << 20

GAP = np.zeros(256, np.uint8)  # 1 between words, 2 where a piece ends
GAP[[0x20, 0x09]] = 1
GAP[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Pieces(NamedTuple):
    """Words of several texts, the number of each word's piece, and a hash of each word in its language."""

    words: Words
    piece: np.ndarray
    hashes: np.ndarray

    def longer(self, shorter: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``length`` words from those a word shorter, and whether each lies in one piece."""
        count = max(len(self.piece) - length + 1, 0)
        last = slice(length - 1, length - 1 + count)
        return mixed(shorter[:count] * np.uint64(0xA0761D6478BD642F) + self.hashes[last]), self.piece[:count] == self.piece[last]


def find_pieces(texts: pa.Array, langs: pa.Array) -> Pieces:
    """Locate the words and pieces of lower-cased texts."""
    data, doc_bounds = joined(texts)
    data = LOWER[data]
    gap = GAP[data]
    edges = np.flatnonzero(np.diff(gap > 0, prepend=True))
    start, end = edges[::2], edges[1::2]
    words = Words(data, start, end, np.searchsorted(start, doc_bounds), doc_bounds)
    salt = {lang: xxhash.xxh64_intdigest(lang) for lang in langs.unique().to_pylist()}
    of_doc = np.array([salt[lang] for lang in langs.to_pylist()], np.uint64)
    return Pieces(words, np.cumsum(gap == 2)[start], mixed(words.hashes() + of_doc[words.docs()]))


def _texts(pieces: Pieces, at: np.ndarray, length: int) -> pa.Array:
    """The phrases that begin at the given words, joined by single spaces."""
    words, data = pieces.words, pieces.words.data.tobytes()
    starts = [words.start[at + i].tolist() for i in range(length)]
    ends = [words.end[at + i].tolist() for i in range(length)]
    return pa.array([b" ".join(data[a:b] for a, b in zip(s, e)) for s, e in zip(zip(*starts), zip(*ends))], pa.binary()).cast(pa.string())


def _grouped(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in order of their hash, where each distinct hash begins there, and how often it occurs."""
    order = places[np.argsort(hashes[places], kind="stable")]
    cuts = np.flatnonzero(np.concatenate([np.ones(min(len(order), 1), bool), np.diff(hashes[order]) != 0]))
    return order, cuts, np.diff(cuts, append=len(order))


def count_words(texts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) for words seen ``least`` times or more; the row with an empty phrase counts all words of the language."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            pieces, langs = find_pieces(part.column("text"), part.column("lang")), part.column("lang")
            order, cuts, count = _grouped(pieces.hashes, np.arange(len(pieces.hashes)))
            first = order[cuts]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(pieces.words.docs()[first])), _texts(pieces, first, 1), pa.array(count)], ["lang", "phrase", "n"])
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array([""] * len(langs)), pa.array(np.diff(pieces.words.bounds))], ["lang", "phrase", "n"])

    counted = texts.mapInArrow(scan, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return saved(counted.filter((F.col("n") >= least) | (F.col("phrase") == "")), "word-counts")


def hash_phrases(phrases: DataFrame) -> DataFrame:
    """The ``hash`` of each (lang, phrase), as the scans compute it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = find_pieces(batch.column("phrase"), batch.column("lang"))
            first, size = pieces.words.bounds[:-1], np.diff(pieces.words.bounds)
            hashes, found = pieces.hashes, np.zeros(len(size), np.uint64)
            for length in range(1, size.max(initial=0) + 1):
                hashes = hashes if length == 1 else pieces.longer(hashes, length)[0]
                found[size == length] = hashes[first[size == length]]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return phrases.select("lang", "phrase").mapInArrow(run, "hash long")


def grow(texts: DataFrame, first_words: np.ndarray, frequent: np.ndarray, longest: int, least: int) -> np.ndarray:
    """Expand phrases from ``first_words`` word by word, as long as they stay frequent; a bitmap of all that are."""
    share = texts.sparkSession.sparkContext.broadcast
    starts, known, found = share(first_words), share(frequent), np.zeros_like(frequent)
    prefixes = starts
    for length in range(2, longest + 1):
        def scan(batches: Iterable[pa.RecordBatch], length: int = length, prefixes=prefixes) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, limit=SLICE_BYTES):
                pieces = find_pieces(part.column("text"), part.column("lang"))
                hashes = pieces.hashes
                for size in range(2, length):
                    hashes = pieces.longer(hashes, size)[0]
                whole, in_piece = pieces.longer(hashes, length)
                word = may_hold(known.value, pieces.hashes)
                going = in_piece & may_hold(prefixes.value, hashes)[:len(whole)] & word[length - 1:][:len(whole)]
                order, cuts, count = _grouped(whole, np.flatnonzero(going))
                yield pa.RecordBatch.from_arrays([pa.array(whole[order[cuts]].view(np.int64)), pa.array(count)], ["hash", "n"])

        counted = texts.mapInArrow(scan, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        bits = bit_filter(counted, "hash", (8 * len(frequent)).bit_length() - 1)
        if not bits.any():
            break
        found |= bits
        prefixes = share(bits)
    return found


def count_phrases(texts: DataFrame, wanted: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, n, inside) for the phrases of two words or more in the bitmap ``wanted``, and perhaps some others.

    ``inside`` tells that the same word always stands before the phrase, or always after it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            pieces, langs = find_pieces(part.column("text"), part.column("lang")), part.column("lang")
            piece, hashes, total = pieces.piece, pieces.hashes, len(pieces.piece)
            docs = pieces.words.docs()
            # Zero stands for the edge of a piece.
            before = np.where(np.diff(piece, prepend=-1) == 0, np.roll(pieces.hashes, 1), 0).view(np.int64)
            after = np.where(np.diff(piece, append=-1) == 0, np.roll(pieces.hashes, -1), 0).view(np.int64)
            for length in range(2, min(longest, total) + 1):
                hashes, in_piece = pieces.longer(hashes, length)
                order, cuts, count = _grouped(hashes, np.flatnonzero(in_piece & may_hold(shared.value, hashes)))
                if len(cuts):
                    ends = [f.reduceat(side, cuts) for side in (before[order], after[order + length - 1]) for f in (np.minimum, np.maximum)]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(docs[order[cuts]])), _texts(pieces, order[cuts], length), *map(pa.array, [count, *ends])],
                        ["lang", "phrase", "n", "b0", "b1", "a0", "a1"])

    counted = texts.mapInArrow(scan, "lang string, phrase string, n long, b0 long, b1 long, a0 long, a1 long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n"), F.min("b0").alias("b0"), F.max("b1").alias("b1"), F.min("a0").alias("a0"), F.max("a1").alias("a1"))
    return counted.select("lang", "phrase", "n", F.expr("b0 = b1 and b0 <> 0 or a0 = a1 and a0 <> 0").alias("inside"))


def _cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase once per place where it can be cut: ``k``, and the parts ``head`` and ``rest``."""
    words = F.split("phrase", " ")
    return phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).withColumns({
        "head": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ")})


def score_phrases(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """Score all phrases whose parts are counted at every cut, except those that only occur inside a longer one."""
    counts = words.select("lang", "phrase", "n").unionByName(phrases.select("lang", "phrase", "n"))
    size = F.size(F.split("phrase", " "))
    whole = phrases.filter(~F.col("inside") | (size == longest)).join(words.select("lang", "total").distinct(), "lang")
    parts = _cuts(whole).join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("cast(1000 * n as decimal(20, 0)) * cast(total as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = parts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("n").alias("a"), F.col("total").alias("n"))).alias("best"),
                                               F.count("*").alias("cuts"))
    return best.filter(F.col("cuts") == size - 1).select("lang", "phrase", "best.a", "best.l", "best.r", "best.n", "best.score")


def first_phrases(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP, least: int = LEAST_COUNT,
                 longest: int = LONGEST, first_share: int = FIRST_SHARE) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and counted with overlaps. ``a`` counts the phrase, ``l``
    and ``r`` its parts at the cut with the lowest score, floor(1000 a n / (l r)), the first such; ``n`` counts all words. Phrases seen
    less than ``least`` times do not count, nor do those that only ever occur inside one longer phrase of up to ``longest`` words. Ties go to
    the larger ``a``, then to the phrase that sorts first. A null text has no words, a null language is ``und``, other columns are
    ignored, and an empty table gives an empty one.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"))
    counted = count_words(texts, least)
    words = saved(counted.filter("phrase <> ''").join(
        counted.filter("phrase = ''").select("lang", F.col("n").alias("total")), "lang"), "words")
    total = words.groupBy("lang").agg(F.any_value("total").alias("n")).agg(F.sum("n")).first()[0] or 0
    size = bits_for(longest * total // least)  # each length has this many frequent phrases at most
    frequent = bit_filter(hash_phrases(words), "hash", size)

    def expand(first_words: DataFrame, phrases: DataFrame | None) -> DataFrame:
        """Add the frequent phrases that begin with ``first_words``, and all that they can end with."""
        def add(wanted: np.ndarray) -> DataFrame:
            found = count_phrases(texts, wanted, longest).filter(F.col("n") >= least)
            return saved((phrases.unionByName(found) if phrases else found).dropDuplicates(["lang", "phrase"]), "phrases")

        phrases = add(grow(texts, bit_filter(hash_phrases(first_words), "hash", size), frequent, longest, least))
        rests = _cuts(phrases).filter(F.contains("rest", F.lit(" "))).select("lang", F.col("rest").alias("phrase")).distinct()
        rests = bit_filter(hash_phrases(rests.join(phrases, ["lang", "phrase"], "left_anti")), "hash", size)
        return add(rests) if rests.any() else phrases

    rare = F.col("n") * first_share < F.col("total")
    phrases = expand(words.filter(rare), None)
    last = first_phrases(score_phrases(phrases, words, longest), top).filter(F.col("rank") == top).select("lang", "score")
    # A language without a full list has no score to reach yet, so all its words are expanded.
    others = saved(words.filter(~rare).join(last, "lang", "left").filter("score is null or 1000 * total div n >= score").select("lang", "phrase"), "words")
    if not others.isEmpty():
        phrases = expand(others, phrases)
    return first_phrases(score_phrases(phrases, words, longest), top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
