"""The training-data operators applied to whole tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

Jobs that learn keep a fold of documents, chosen by the crc32 of their ids, out of training and mark it as ``held_out``.
Tokenizer files come from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import (
    byte_bpe, chat_format, collocations, language_id, license_scan, lm_scoring, packing, quality_classifier, quality_rules, simhash, substring_dedup, top_k)
from barline.llm.text import remainder, saved
from barline.sources.tables import table_path

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _id_bytes(ids: pa.ListArray) -> Iterator[memoryview]:
    """Each row's token ids as little-endian unsigned 32-bit numbers."""
    at = ids.offsets.to_numpy().astype(np.int64) * 4
    data, at = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes()), (at - at[0]).tolist()
    return (data[a:b] for a, b in zip(at, at[1:]))


def _checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by the crc32 of its bytes."""
    kept = [c for c in pieces.columns if c != "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x) for x in _id_bytes(batch.column("ids"))], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sums], [*kept, "ids_crc32"])

    return pieces.mapInArrow(run, pieces.select(*kept, F.lit(0).cast("long").alias("ids_crc32")).schema)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; a row per piece, with a checksum of its ids."""
    with open(_tokenizer(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = saved(packing.tokenize(_table(spark, data_dir, "documents"), file.read(), END_OF_DOCUMENT), "tokens")
    pieces = _checksums(packing.pack(tokens))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from labels outside the held-out third."""
    docs, held = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 3) == 1
    labelled = docs.filter(~held).join(_table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality_classifier.score(docs, quality_classifier.learn_weights(labelled))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of four fifths of them."""
    return lm_scoring.score_documents(_table(spark, data_dir, "documents"), remainder("doc_id", 5) == 1)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from those outside the held-out quarter."""
    docs, held = _table(spark, data_dir, "documents"), remainder("doc_id", 4) == 2
    found = language_id.identify(docs, language_id.learn_dictionaries(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.quality_rules(_table(spark, data_dir, "documents"))


def repair_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with legal roles, rendered for training."""
    return chat_format.format_conversations(_table(spark, data_dir, "conversations"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again; digests of the ids and of the decoded bytes.

    Both steps run on the same Arrow batches, so token ids never leave the task.
    """
    tokens = tuple(byte_bpe.read_tokens(_tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken")))
    shared = spark.sparkContext.broadcast(tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.decode_batches(byte_bpe.encode_batches(batches, shared.value), shared.value):
            ids = batch.column("token_ids")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ids.offsets.to_numpy()), pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in _id_bytes(ids)], pa.string()),
                 pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the words left."""
    found = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license statement in the documents, with its place and how much of the template it matches."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of 1/256 steps, for every fiftieth vector."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    # A value that is not finite has no whole number of steps; null marks its vector as unusable.
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.when(finite, steps).alias("embedding"))
    found = top_k.top_k(vectors, vectors.filter("vec_id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
