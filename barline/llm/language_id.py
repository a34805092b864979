"""Language identification by compression: the language whose dictionary shortens a text most."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
LEVEL = 3
LEAST_SCORE = 0.6  # below this the margin is too narrow to accept, and so it is
LEAST_MARGIN = 0.015  # if the next best language needs less than this share of bytes more
_PLAIN = bytes(c if chr(c).isalpha() or c > 127 else 0x20 for c in range(256))
_SYMBOLS = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in "'-")


def plain(text: str) -> bytes:
    """Lower-cased letters, with symbols removed and other characters as spaces."""
    return text.lower().encode().translate(_PLAIN, _SYMBOLS)


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       documents: int = 384, span: int = 512) -> dict[str, bytes]:
    """Raw-content dictionaries of about 190 kB per language, from a bounded sample of ``labelled`` rows.

    ``documents`` bounds the sample: a row enters by a hash of its id and text, at a rate that gives each language so many on
    average, and equal rows enter once. ``span`` characters of each, from a place that the hash decides, reach the
    dictionary. Rows without text or language are ignored. The most frequent language comes first.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("h")).filter(
        "lang is not null and text is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    spans = rows.join(F.broadcast(counts), "lang").filter(f"pmod(h, 1000003) * n < {documents} * 1000003L").select(
        "lang", "h", F.expr(f"substr(text, cast(1 + pmod(shiftright(h, 20), greatest(1, length(text) - {span})) as int), {span})").alias("span")).dropDuplicates(["lang", "h"])
    found: dict[str, list[bytes]] = {r.lang: [] for r in sorted(counts.collect(), key=lambda r: (-r.n, r.lang))}
    for row in sorted(spans.collect()):
        found[row.lang].append(plain(row.span))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every document's language: (id, lang_pred, score, accepted).

    ``score`` is the best language's share when each further byte that a language needs halves its weight, so
    two equal sizes give one half. ``accepted`` is false if the next language comes close, in bytes or in proportion to the text, as
    for mixed texts and languages not learnt. A text that is null or has
    no letter is ``und`` with score 0. Equal sizes go to the language that ``dictionaries`` names first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(dictionaries.items()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in shared.value]
        sizes_by = [_compressor(content).compress for _, content in shared.value]
        for batch in batches:
            langs, scores, clear = [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                if not text or not names or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    clear.append(False)
                    continue
                letters = plain(text)
                size = np.array([len(compress(letters)) for compress in sizes_by])
                best = int(size.argmin())
                langs.append(names[best])
                scores.append(float(1 / np.exp2(np.maximum(size[best] - size, -1000.0)).sum()))
                clear.append(scores[-1] >= LEAST_SCORE and (len(size) == 1 or np.partition(size, 1)[1] >= (1 + LEAST_MARGIN) * size[best]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(clear, pa.bool_())],
                                             schema.names)

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([named.schema["id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return named.mapInArrow(run, schema).withColumnRenamed("id", id_col)
