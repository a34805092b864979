"""Exact top-k inner products with block-at-a-time pruning.

Vectors are packed into blocks of alike documents that carry the largest and smallest value of each
dimension. For a query, those bound the best score a block can hold. Blocks are scored from the
highest bound down, until a bound falls below the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.llm.text import saved, sums

BLOCK = 128
QUERIES_PER_GROUP = 2048
PACKED = "dims int, ids binary, vectors binary"


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of the vectors without nulls or non-finite values, one pair per length."""
    vectors, ids = batch.column("vec"), batch.column("id")
    keep = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False))
    vectors, ids = vectors.take(pa.array(keep)), ids.to_numpy(zero_copy_only=False)[keep].astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    bounds = vectors.offsets.to_numpy().astype(np.int64)
    bounds, size = bounds - bounds[0], np.diff(bounds)
    good = sums((~np.isfinite(flat)).astype(np.int64), bounds) == 0
    for n in np.unique(size[good & (size > 0)]):
        rows = np.flatnonzero(good & (size == n))
        yield ids[rows], flat[bounds[rows][:, None] + np.arange(n)]


def _packed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for ids, vectors in usable(batch):
        strongest = np.abs(vectors).argmax(1)
        order = np.lexsort((ids, strongest * 2 + (vectors[np.arange(len(ids)), strongest] < 0)))
        yield pa.RecordBatch.from_pydict(
            {"dims": pa.array([vectors.shape[1]], pa.int32()), "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()]})


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the k best vectors of each query, its own id aside; missing ones score -inf."""
    starts = np.arange(0, len(ids), BLOCK)
    bound = (np.maximum(queries, 0) @ np.maximum.reduceat(vectors, starts).T
             + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, starts).T)
    order = np.argsort(-bound, axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(starts)):
        block = order[:, step]
        open_ = np.flatnonzero(bound[np.arange(len(queries)), block] >= best[:, -1])
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            rows, at = open_[block[open_] == b], slice(starts[b], starts[b] + BLOCK)
            score = queries[rows] @ vectors[at].T
            score[query_ids[rows][:, None] == ids[at]] = -np.inf
            better = (score >= best[rows, -1:]).any(1)
            rows, score = rows[better], np.concatenate([score[better], best[rows[better]]], axis=1)
            named = np.concatenate([np.broadcast_to(ids[at], (len(rows), len(ids[at]))), best_ids[rows]], axis=1)
            top = np.lexsort((named, -score), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(score, top, 1), np.take_along_axis(named, top, 1)
    return best, best_ids


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    Exact while products stay below 2^53 for whole-number vectors. Equal scores rank the smaller id first;
    a query never finds its own id. A query delivered several times counts once, with its least vector if they differ; every row
    of ``vectors`` stays a candidate. Vectors that are null, empty or hold a null or non-finite value take no
    part, and only vectors of a query's length are compared. Queries form groups of about two thousand;
    each group meets every pack of vectors once.
    """
    named = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec")]
    queries = queries.select(*named).filter("id is not null").groupBy("id").agg(F.min("vec").alias("vec"))
    groups = max(1, -(-queries.count() // QUERIES_PER_GROUP))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _packed(batch)

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        found = [b.append_column("part", pa.array([key[0].as_py()], pa.int32()))
                 for batch in table.combine_chunks().to_batches() for b in _packed(batch)]
        schema = pa.schema([("dims", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("part", pa.int32())])
        return pa.Table.from_batches(found, schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q, v = (np.frombuffer(row[c], np.float64).reshape(-1, row["dims"]) for c in ("query_vectors", "vectors"))
                q_ids, v_ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
                best, ids = search(q_ids, q, v_ids, v, k)
                found = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(q_ids[:, None], best.shape)[found]), pa.array(ids[found]), pa.array(best[found])],
                    ["query_id", "vec_id", "score"])

    asked = saved(queries.select("id", "vec", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
                  .groupBy("part").applyInArrow(pack_group, PACKED + ", part int"), "query-groups")
    asked = asked.select("part", "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    packs = vectors.select(*named).mapInArrow(pack, PACKED).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    found = packs.join(asked, ["part", "dims"]).mapInArrow(score, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
