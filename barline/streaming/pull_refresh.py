"""Vendor pulls merged into a stored table as they land.

Each micro-batch lands its raw rows, then merges the instruments that it touched, from its first date on, with the same
merge as the batch replay: the latest pull by (fetched_at, pull_id) wins each trading day whatever the arrival order. The table is
a versioned store, so readers see whole micro-batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.store import replay_pulls
from barline.plans.feed import catalog as read_catalog
from barline.plans.store import REPLAY_COLUMNS, first_days, history as store_history, merge_pulls, replayed_store
from barline.schema import PULLS_SCHEMA
from barline.session import new_work_dir
from barline.sources.versions import newest
from barline.streaming.sources import read_table_stream, run_until_caught_up

LANDED_SCHEMA = T.StructType([*PULLS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def merge_batch(spark: SparkSession, rows: DataFrame, batch_id: int, state_dir: str, history: DataFrame, catalog: DataFrame) -> None:
    """Land a micro-batch and merge it into the store. Running it again replaces its own rows and gives the same store."""
    rows.write.mode("overwrite").partitionBy("pull_id").parquet(f"{state_dir}/pulls/batch_id={batch_id}")
    landed = spark.read.schema(LANDED_SCHEMA).parquet(f"{state_dir}/pulls").filter(F.col("batch_id") <= batch_id)
    fresh = landed.filter(F.col("batch_id") == batch_id).select("pull_id", "symbol").distinct()
    merge_pulls(spark, f"{state_dir}/store", history, landed.drop("batch_id"), first_days(landed, fresh), catalog)


def run_pull_refresh(spark: SparkSession, source_folder: str, state_dir: str, history: DataFrame,
                     catalog: DataFrame, file_glob: str = "kline_pulls*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = read_table_stream(spark, source_folder, file_glob, PULLS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda rows, batch_id: merge_batch(spark, rows, batch_id, state_dir, history, catalog))
    return run_until_caught_up(writer, f"{state_dir}/checkpoint", available_now)


def current_store(spark: SparkSession, state_dir: str, history: DataFrame) -> DataFrame:
    """The stored table; before the first micro-batch, the history."""
    if newest(spark, f"{state_dir}/store"):
        return replayed_store(spark, f"{state_dir}/store")
    none = history.limit(0).selectExpr("*", "0L as pull_id", "timestamp '2000-01-01' as fetched_at")
    return replay_pulls(history, none).select(*REPLAY_COLUMNS)


def stream_refresh_from_pulls(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the pull stream over the landed pulls and return the resulting store."""
    state = state_dir or new_work_dir(spark, "pull-stream")
    hist = store_history(spark, data_dir)
    run_pull_refresh(spark, data_dir, state, hist, read_catalog(spark, data_dir), file_glob="kline_pulls.parquet")
    return current_store(spark, state, hist)
