"""Prepare a corpus for training: quality rules, language identification, near-duplicate removal, packing.

``run(spark, data_dir)`` applies the stages to the ``documents`` table. Each stage works on all that the one before
kept, written as Parquet and read again, so a stopped run loses one stage at most. All columns of the documents, whatever their
names, go through all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.llm import language_id, packing, quality_rules, simhash
from barline.llm.text import saved
from barline.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; the others take the language found as ``lang``."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    found = language_id.identify(whole, language_id.learn_dictionaries(docs), "doc").filter("accepted")
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, null ids last."""
    # Ids may be null or repeated, so each row gets a key, written so that it stays the same.
    keyed = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed-documents")
    named = keyed.select("row", F.col("doc.doc_id").alias("doc_id"), F.col("doc.text").alias("text"))
    groups = simhash.near_duplicates(named, "row").join(named.select("row", "doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"))
    return keyed.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096: a row per piece, with its token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokens = saved(packing.tokenize(docs, file.read(), end_id=2), "tokens")
    return packing.pack(tokens).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
