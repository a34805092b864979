"""Document quality rules: repetition and length, then perplexity bands for each language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.llm.ngram_model import BITS, ORDER, fit, grams, probabilities
from barline.llm.text import WHITE, find_words, mixed, saved, slices, sums

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
CONTINUES = (np.arange(256) & 0xC0) == 0x80
BAND = 6.0  # half the width of a language's band, in its median deviations for texts of the same length
LEAST_BAND = 0.03  # and this many nats per character besides
SLICE_BYTES = 1 << 18  # of text at a time, since a slice's arrays take many times its size

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, nats double"


def repeated_windows(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document, the words that lie in a window of eight words found at least twice in it."""
    covered = np.zeros(len(hashes), np.int64)
    n = len(hashes) - WINDOW + 1
    if n > 0:
        doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
        window = doc[:n] * np.uint64(0xA24BAED4963EE407)
        for i in range(WINDOW):
            window = window * np.uint64(0x9FB21C651E98DF25) + hashes[i: i + n]
        window = mixed(window)
        inside = doc[:n] == doc[WINDOW - 1:]
        ordered = np.sort(window[inside])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
            first = np.flatnonzero((twice[at] == window) & inside)
            edge = np.zeros(len(hashes) + 1, np.int64)
            edge[first] += 1
            edge[first + WINDOW] -= 1
            covered = (np.cumsum(edge[:-1]) > 0).astype(np.int64)
    return sums(covered, bounds)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def count_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of all character n-grams of ``text``; at most 2^24 distinct ones exist, a few hundred thousand in one alphabet."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS * ORDER, np.int64)  # only the pages in use take memory
        for batch in slices(batches, limit=SLICE_BYTES):
            words = find_words(batch.column("text"), fold=None)
            seen, n = np.unique(grams(words.data, words.doc_bounds)[0], return_counts=True)
            total[seen] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["gram", "n"])

    table = docs.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return table["gram"].to_numpy(), table["n"].to_numpy()


def measure(docs: DataFrame, model: Broadcast) -> DataFrame:
    """Add to (id, lang, text) counts of words, symbols and repeats, the mean surprise in nats per character, and ``base_failed``.

    ``text`` gives way to ``copy``, a hash that equal texts share.
    """
    keys = docs.select("id", "lang", F.xxhash64("text").alias("copy"), "text")
    schema = T.StructType([*keys.drop("text").schema.fields, *T.StructType.fromDDL(MEASURES).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surprise = np.zeros(1 << BITS * ORDER, np.float32)  # filled as n-grams turn up
        for batch in slices(batches, limit=SLICE_BYTES):
            words = find_words(batch.column("text"), fold=None)
            data, at = words.data, words.doc_bounds
            code, chars = grams(data, at)
            fresh = np.unique(code[surprise[code] == 0])
            surprise[fresh] = -np.log(probabilities(model.value, fresh))
            found = [np.diff(words.bounds), sums(~WHITE[data] & ~CONTINUES[data], at), sums(SYMBOLS[data], at),
                     np.array([_repeated_lines(t.as_py() or "") for t in batch.column("text")], np.int64),
                     repeated_windows(words.hashes(), words.bounds), sums(surprise[code].astype(float), chars) / np.diff(chars)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "lang", "copy")), *map(pa.array, found)], schema.names)
        pa.default_memory_pool().release_unused()  # workers are reused, and would keep the buffers of this scan

    return keys.mapInArrow(run, schema).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))


def learn_bands(measured: DataFrame) -> DataFrame:
    """The ``middle`` and ``spread`` of surprise in each language, a row per language. Each distinct text counts once."""
    # A mean over n characters strays from the language's own by a multiple of 1 / sqrt(n).
    distinct = measured.filter("not base_failed").groupBy("lang", "copy").agg(F.first("nats").alias("nats"), F.first("word_chars").alias("n"))
    middle = distinct.groupBy("lang").agg(F.percentile_approx("nats", 0.5, 1000).alias("middle"))
    return distinct.join(F.broadcast(middle), "lang").groupBy("lang", "middle").agg(
        F.percentile_approx(F.expr("abs(nats - middle) * sqrt(n)"), 0.5, 1000).alias("spread"))


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``kept``: not ``base_failed``, and a surprise within the language's band, if it has one."""
    inside = F.expr(f"abs(nats - middle) <= {LEAST_BAND} + {BAND} * spread / sqrt(word_chars)")
    return measured.join(F.broadcast(bands), "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))


def _named(docs: DataFrame, row: Column, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(row.alias("id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every document: its measures, ``base_failed`` and ``kept``, a row per input row.

    A document fails at once with fewer than 20 words, or if over 30 % of its words lie in repeated
    windows of eight words. Any other is kept if its surprise lies within its language's band, which is wider for
    short texts. The band is set from distinct texts, so that copies, however many, count once. Null text counts as
    empty; documents without a language share a band. Other columns are not read.
    """
    named = _named(docs, F.col(id_col), text_col, lang_col)
    measured = saved(measure(named, docs.sparkSession.sparkContext.broadcast(fit(*count_grams(named)))), "quality-measures")
    return judge(measured, learn_bands(measured)).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.exp("nats").alias("perplexity"))


def good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that ``quality_rules`` keeps, with all their columns.

    Documents are measured once for the bands and again to be judged, so they need no key and are not shuffled.
    """
    named = _named(docs, F.struct("*"), text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast(fit(*count_grams(named)))
    bands = learn_bands(saved(measure(_named(docs, F.lit(0), text_col, lang_col), model), "quality-measures"))
    return judge(measure(named, model), bands).filter("kept").select("id.*")
