"""Micro-batch sinks that land raw rows and recompute the instruments they touch.

A bar's crossing depends on rows that may arrive in
later micro-batches, so the sink appends each micro-batch to a landing table
(keyed by batch id) and recomputes, with the batch operators, only the
instruments present in that micro-batch. One instrument's history is
bounded by the fixed time span, so each recomputation stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def land(batch: DataFrame, batch_id: int, landing_path: str) -> None:
    """Write a micro-batch's raw rows under its batch id (a re-run replaces them),
    partitioned by symbol so later reads of a few instruments prune by path."""
    batch.write.mode("overwrite").partitionBy("symbol").parquet(f"{landing_path}/batch_id={batch_id}")


def landed_for(spark: SparkSession, landing_path: str, symbols: DataFrame, upto_batch: int, schema: T.StructType) -> DataFrame:
    """Every landed row, up to ``upto_batch``, of the given instruments.

    The batch id filter prunes folders; the semi-join on the symbol partition
    column lets dynamic partition pruning skip other instruments' folders,
    and the symbol list stays distributed.
    """
    declared = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    landed = spark.read.schema(declared).parquet(landing_path)
    landed = landed.filter(F.col("batch_id") <= upto_batch)
    return landed.join(symbols, "symbol", "left_semi").drop("batch_id")


def recompute_versions(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                       recompute: Callable[[DataFrame], DataFrame]) -> None:
    """Land ``batch`` and store ``recompute(landed rows of its symbols)`` under its batch id,
    with the list of recomputed symbols, so a symbol's result may also become empty."""
    land(batch, batch_id, f"{state_dir}/landing")
    symbols_df = batch.select("symbol").distinct()
    (symbols_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{state_dir}/recomputed/batch_id={batch_id}"))
    symbols = spark.read.parquet(f"{state_dir}/recomputed/batch_id={batch_id}").select("symbol")
    result = recompute(landed_for(spark, f"{state_dir}/landing", symbols, batch_id, batch.schema))
    (result.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").parquet(f"{state_dir}/results/batch_id={batch_id}"))


def current_results(spark: SparkSession, state_dir: str, schema_ddl: str) -> DataFrame:
    """Each symbol's rows from the latest micro-batch that recomputed it."""
    recomputed = spark.read.parquet(f"{state_dir}/recomputed")
    latest = recomputed.groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    results = spark.read.schema(f"{schema_ddl}, batch_id long").parquet(f"{state_dir}/results")
    columns = [c for c in results.columns if c != "batch_id"]
    return results.join(latest, ["symbol", "batch_id"], "left_semi").select(*columns)
