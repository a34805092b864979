"""The contract catalog: JSON documents ``{exchange: {contract name: code}}`` flattened to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.schema import CATALOG_BODY_TYPE


def _parsed(docs: DataFrame) -> DataFrame:
    # Read as the only element of an array, a body followed by other text or values is malformed.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(CATALOG_BODY_TYPE),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    body = docs.withColumn("_list", parsed).withColumn("_body", F.when(F.size("_list") == 1, F.col("_list")[0]))
    # An object or array in place of a code parses to its JSON text.
    nested = F.exists(F.map_values("_body"), lambda contracts: F.exists(
        F.map_values(contracts), lambda code: F.coalesce(code.rlike(r"^[\[{]"), F.lit(False))))
    return body.withColumn("_body", F.when(~F.coalesce(nested, F.lit(False)), F.col("_body"))).drop("_list")


def catalog_entries(docs: DataFrame) -> DataFrame:
    """Every (document, exchange, name, code) entry, with no winner chosen.

    A body that is not an object of objects parses to null and contributes
    nothing; an empty exchange object contributes nothing.
    """
    exchanges = _parsed(docs).select(
        "doc_id", "published_at", F.explode("_body").alias("exchange", "_contracts"))
    entries = exchanges.select(
        "doc_id", "published_at", "exchange",
        F.explode("_contracts").alias("name", "symbol"))
    # A JSON null in place of a code names no instrument.
    return entries.filter(F.col("symbol").isNotNull())


def malformed_catalog_docs(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a JSON object of objects; they are skipped."""
    return _parsed(docs).filter(F.col("_body").isNull()).select("doc_id", "published_at", "body")


def flatten_catalog(docs: DataFrame) -> DataFrame:
    """One row per instrument code: its exchange label, contract name and winning document.

    The document with the latest ``published_at`` wins, ties going to the
    larger ``doc_id``, so an older document repeating a code changes nothing.
    The result is one row per code, a dimension that grows with instruments.
    """
    order = F.struct("published_at", "doc_id")
    best = catalog_entries(docs).groupBy("symbol").agg(
        F.max_by(F.struct("exchange", "name", "doc_id"), order).alias("_e"))
    return best.select("symbol", "_e.exchange", "_e.name", "_e.doc_id")


def catalog_renames(docs: DataFrame) -> DataFrame:
    """Codes listed with more than one (exchange, name) pair across documents."""
    order = F.struct("published_at", "doc_id")
    per_doc = catalog_entries(docs).groupBy("symbol", "doc_id").agg(
        F.any_value("published_at").alias("published_at"),
        F.min(F.struct("exchange", "name")).alias("_pair"))
    agg = per_doc.groupBy("symbol").agg(
        F.count_distinct("_pair").alias("_pairs"),
        F.min_by("_pair", order).alias("_first"),
        F.max_by("_pair", order).alias("_last"),
        F.count(F.lit(1)).alias("documents"))
    return agg.filter(F.col("_pairs") > 1).select(
        "symbol", F.col("_first.name").alias("first_name"), F.col("_last.name").alias("last_name"),
        F.col("_first.exchange").alias("first_exchange"), F.col("_last.exchange").alias("last_exchange"),
        "documents")


def label_contracts(df: DataFrame, catalog: DataFrame, how: str = "left") -> DataFrame:
    """Add ``exchange`` and ``name`` by exact code; an unknown code gets nulls (``left``)
    or is dropped (``inner``). The catalog has one row per code, so rows never multiply."""
    labels = catalog.select("symbol", "exchange", "name")
    return df.drop("exchange", "name").join(labels, "symbol", how)


def known_contracts(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose code is in the catalog (exact, case-sensitive)."""
    return df.join(catalog.select("symbol"), "symbol", "left_semi")
