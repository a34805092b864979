"""Daily bars maintained continuously from the tick feed.

Each micro-batch writes what its ticks add to their bars, and the bars are these parts merged: a few rows per instrument and
day. So a tick is aggregated once, however many micro-batches a day has. A tick counts however late it lands, and once only: the ids
of landed ticks are kept by ranges, and a micro-batch reads the ranges that its own ids fall in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators.ticks import daily_bars_from_ticks, merge_partial_bars, partial_daily_bars
from barline.schema import TICKS_SCHEMA
from barline.session import new_work_dir
from barline.sources.store_io import path_exists
from barline.sources.tables import read_ticks, table_path
from barline.streaming.sources import read_table_stream, run_until_caught_up

IDS_PER_RANGE = 1_000_000
LANDED_SCHEMA = "tick_id long, batch string, id_range long"
PART_SCHEMA = ("symbol string, trade_date date, first struct<datetime: long, tick_id: long, last_price: double>, "
               "last struct<datetime: long, tick_id: long, last_price: double>, high double, low double, qty long, ticks long")


def landed_ids(spark: SparkSession, state_dir: str, ids: DataFrame, batch: str) -> DataFrame:
    """Ids that other micro-batches landed, from the ranges of ``ids(id_range)`` only."""
    if not path_exists(spark, f"{state_dir}/ids"):
        return spark.createDataFrame([], LANDED_SCHEMA)
    ranges = [r.id_range for r in ids.select("id_range").distinct().collect()]
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{state_dir}/ids").filter(F.col("id_range").isin(ranges) & (F.col("batch") != batch))


def add_ticks(spark: SparkSession, ticks: DataFrame, state_dir: str, batch: str | None = None) -> None:
    """Add a micro-batch's ticks to the bars. Under the same name it replaces what it wrote before; known ticks add nothing."""
    name = batch or uuid.uuid4().hex
    priced = ticks.filter(F.col("last_price").isNotNull()).dropDuplicates(["tick_id"]).withColumn(
        "id_range", F.expr(f"tick_id div {IDS_PER_RANGE}"))
    fresh = priced.join(landed_ids(spark, state_dir, priced, name).select("tick_id"), "tick_id", "left_anti")
    partial_daily_bars(fresh).write.mode("overwrite").parquet(f"{state_dir}/parts/batch={name}")
    priced.select("tick_id", "id_range").repartition("id_range", F.pmod("tick_id", F.lit(8))).write.mode("overwrite").partitionBy(
        "id_range").parquet(f"{state_dir}/ids/batch={name}")


def current_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained bars."""
    return merge_partial_bars(spark.read.schema(PART_SCHEMA).parquet(f"{state_dir}/parts"))


def run_tick_bars(spark: SparkSession, source_folder: str, state_dir: str, file_glob: str = "ticks*.parquet",
                  max_files_per_trigger: int | None = None, available_now: bool = True, feed: str = ""):
    """Start (or resume) the tick-to-bar stream; progress and output live under ``state_dir``.

    Feeds of different names share the bars, and each keeps its own progress.
    """
    stream = read_table_stream(spark, source_folder, file_glob, TICKS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda ticks, number: add_ticks(spark, ticks, state_dir, f"{feed}{number}"))
    return run_until_caught_up(writer, f"{state_dir}/{feed}checkpoint", available_now)


def stream_ticks_to_daily_bars(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the tick stream over the landed tick table and return the maintained bars."""
    state = state_dir or new_work_dir(spark, "tick-stream")
    run_tick_bars(spark, data_dir, state, file_glob="ticks.parquet")
    return current_bars(spark, state)


def stream_late_ticks(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed and ``late_ticks`` into one bar table, and report the bars that the late ticks add or revise."""
    state = state_dir or new_work_dir(spark, "late-ticks")
    # One after the other, so a tick in both tables keeps its values from the feed, whatever the files' dates.
    run_tick_bars(spark, data_dir, state, file_glob="ticks.parquet")
    run_tick_bars(spark, data_dir, state, file_glob="late_ticks.parquet", feed="late-")
    values = ["open", "high", "low", "close", "volume", "ticks"]
    before = daily_bars_from_ticks(read_ticks(spark, table_path(data_dir, "ticks"))).select(
        "symbol", "trade_date", F.struct(*values).alias("old"))
    both = current_bars(spark, state).join(before, ["symbol", "trade_date"], "left")
    return both.filter(~F.struct(*values).eqNullSafe(F.col("old"))).select(
        "symbol", "trade_date", F.when(F.col("old").isNull(), "added").otherwise("revised").alias("change"), *values,
        F.col("old.close").alias("old_close"), F.col("old.volume").alias("old_volume"))
