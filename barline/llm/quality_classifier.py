"""Document quality by logistic regression on hashed word n-grams, trained with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.llm.text import Words, find_words, mixed, saved, slices, sums

SLOTS = 1 << 18
MAX_DOCUMENTS = 20_000  # training rows, on average; more labelled rows are sampled by a hash of their id
SHARDS = 4
PASSES = 3
SCALE = 20.0
RATE, SMOOTH, L1, L2 = 0.3, 1.0, 0.02, 0.5


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each word and of each pair of neighbouring words, document after document, and their bounds.

    A word followed by itself is the same pair whatever the word.
    """
    one = words.hashes()
    two = mixed(np.append(one[:-1] * np.uint64(0x9FB21C651E98DF25) + one[1:], one[-1:]))
    two[:-1][one[:-1] == one[1:]] = 1
    slot = np.stack([one, two], 1).astype(np.int64) & (SLOTS - 1)
    last = words.bounds[1:][np.diff(words.bounds) > 0] - 1  # a document's last word begins no pair
    slot[last, 1] = slot[last, 0]
    return slot.ravel(), words.bounds * 2


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after ``PASSES`` passes of per-document FTRL updates; the last one is the intercept."""
    documents = []
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        slot, at = features(find_words(batch.column("text"), fold=None))
        for a, b in zip(at, at[1:]):
            index, count = np.unique(slot[a:b], return_counts=True)
            documents.append((np.append(index, SLOTS), np.append(count * (SCALE / max(1, b - a)), 1.0)))
    z, n, w = (np.zeros(SLOTS + 1) for _ in range(3))
    for _ in range(PASSES):
        for (i, x), y in zip(documents, labels):
            zi, ni = z[i], n[i]
            wi = -np.sign(zi) * np.maximum(np.abs(zi) - L1, 0) / ((SMOOTH + np.sqrt(ni)) / RATE + L2)
            g = (1 / (1 + np.exp(-np.clip(wi @ x, -35, 35))) - y) * x
            z[i] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / RATE * wi
            n[i] = ni + g * g
    w = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((SMOOTH + np.sqrt(n)) / RATE + L2)
    return w


def calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn ``z`` into log-odds of ``y``, by Newton's method with a weak pull to 1 and 0."""
    x, prior, pull = np.stack([z, np.ones(len(z))], 1), np.array([1.0, 0.0]), np.array([1.0, 0.01])
    fitted = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -35, 35)))
        slope = x.T @ (p - y) + pull * (fitted - prior)
        fitted -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope), -2, 2)
    return float(fitted[0]), float(fitted[1])


def learn_weights(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_documents: int = MAX_DOCUMENTS) -> np.ndarray:
    """Fit shards of a sample of ``labelled`` rows side by side, average their weights, and set slope and intercept anew.

    ``max_documents`` bounds the sample, on average. Rows with a null label are ignored; null text counts as empty. Without rows all weights are 0.
    """
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.xxhash64(id_col, text_col).alias("h"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    sample = saved(rows.filter(f"pmod(h, 1000003) * {rows.count()}L < {max_documents} * 1000003L"), "labelled-sample").withColumn(
        "shard", F.expr(f"pmod(shiftright(h, 20), {SHARDS})"))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("h", "ascending"), ("label", "ascending")]).combine_chunks()
        w = train(table["text"].chunk(0), table["label"].to_numpy())
        used = np.flatnonzero(w)
        return pa.table({"slot": pa.array(used.astype(np.int32)), "w": w[used]})

    found = sample.groupBy("shard").applyInArrow(fit, "slot int, w double").toArrow()
    weights = np.bincount(found["slot"].to_numpy(), found["w"].to_numpy(), SLOTS + 1) / SHARDS
    judged = _log_odds(sample.select(F.col("label").alias("id"), "text"), weights, "int").toArrow()
    if judged.num_rows:
        slope, intercept = calibrate(judged["z"].to_numpy() - weights[SLOTS], judged["id"].to_numpy())
        weights *= slope
        weights[SLOTS] = intercept
    return weights


def _log_odds(docs: DataFrame, weights: np.ndarray, kind: str) -> DataFrame:
    """The weighted sum ``z`` of each text's features, for (id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in slices(batches):
            slot, at = features(find_words(batch.column("text"), fold=None))
            z = sums(w[slot], at) * SCALE / np.maximum(np.diff(at), 1) + w[SLOTS]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(z)], ["id", "z"])

    return docs.mapInArrow(run, f"id {kind}, z double")


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each document's label is 1: (id, score), a row per input row; null text counts as empty."""
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _log_odds(named, weights, docs.schema[id_col].dataType.simpleString()).select(
        F.col("id").alias(id_col), (1 / (1 + F.exp(-F.col("z")))).alias("score"))
