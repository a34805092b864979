"""SimHash near-duplicate groups, found through Golay codewords near parts of the fingerprints.

A fingerprint is cut into three parts. Two fingerprints that differ in at most two bits agree fully in
one part, and differ in at most two bits in the next. The binary Golay code of length 23 gives each part
one to six nearby codewords such that parts within two bits of each other share one. An exact part and a
codeword of the next part together form a key, so every close pair meets under some key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.components import components
from barline.llm.text import saved

PARTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each part
GENERATOR = 0b110001110101  # of the cyclic Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
MAX_BITS = 2
CROWDED = 64  # keys with more fingerprints than this are linked through common neighbours


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def codeword_offsets() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and per syndrome the differences from a word to its near codewords.

    A word within two bits of a codeword has that one alone, repeated; any other has one at three
    bits and five at four bits.
    """
    single = [_syndrome(1 << i) for i in range(23)]
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for i in bits:
                s ^= single[i]
            if not near[s] or weight == 4 and near[s][0].bit_count() == 3:
                near[s].append(sum(1 << i for i in bits))
    return np.array(single, np.int64), np.array([(x * 6)[:6] for x in near], np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Six codeword indices of 12 bits for each 23-bit word, with repeats."""
    single, near = codeword_offsets()
    s = np.zeros(len(words), np.int64)
    for i in range(23):
        s ^= (words >> i & 1) * single[i]
    return (words[:, None] ^ near[s]) >> 11


def fingerprint(text: str | None, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) > words_per_shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fp = batch.column("fp").to_numpy().view(np.uint64)
        parts = [((fp >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in PARTS]
        for i in range(3):
            code = np.sort(near_codewords(parts[(i + 1) % 3]), axis=1)
            new = np.ones(code.shape, bool)
            new[:, 1:] = code[:, 1:] != code[:, :-1]
            key = (parts[i][:, None] << 12 | code) | i << 40
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[new]), pa.array(np.broadcast_to(fp.view(np.int64)[:, None], code.shape)[new])], ["key", "fp"])


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` differing in at most two bits.

    Under an ordinary key the fingerprints are joined and their differing bits counted. Under a
    crowded key that would make the square of its size, so there each fingerprint names itself and its 64
    one-bit neighbours, and all that name the same value (hence within two bits of each other)
    are linked to the smallest. The edges are fewer, the groups they connect the same.
    """
    keys = saved(fingerprints.select("fp").mapInArrow(_keys, "key long, fp long"), "fingerprint-keys")
    sizes = keys.groupBy("key").count().filter("count > 1")
    shared = saved(keys.join(sizes, "key"), "fingerprint-keys")
    few = shared.filter(F.col("count") <= CROWDED)
    pairs = few.alias("x").join(few.alias("y"), F.expr(
        f"x.key = y.key and x.fp < y.fp and bit_count(x.fp ^ y.fp) <= {MAX_BITS}")).selectExpr("x.fp a", "y.fp b")
    crowd = shared.filter(F.col("count") > CROWDED).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    named = crowd.select("fp", F.explode(flips).alias("flip")).select("fp", F.expr("fp ^ flip").alias("near"))
    least = named.groupBy("near").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).filter("a < top")
    return pairs.unionByName(named.join(least, "near").select("a", F.col("fp").alias("b")).filter("a < b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most two bits.

    Returns (id, fingerprint as 16 hex digits, component_id), a row per input row; component_id is the
    smallest non-null id reachable. ASCII letters are lower-cased. Null and empty texts have fingerprint
    zero and are linked like any other; a text of fewer words than a shingle is one shingle. An empty
    table gives an empty one.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = [_signed(fingerprint(t.as_py(), words_per_shingle)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fp, pa.int64())], ["id", "fp"])

    marked = saved(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "id long, fp long"), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprints")
    roots = components(close_links(distinct))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
