"""Bars built from raw trade ticks, tick deduplication and tick quality counts.

Ticks are aggregated in two steps: first per (symbol, bucket, tick_id), which
collapses re-delivered copies and spreads a hot instrument over many tasks by
``tick_id``; then per (symbol, bucket), where map-side partial aggregation
leaves one row per bucket per task before the second, small, shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.functions.time import epoch_ns_to_local_bucket, epoch_ns_to_trade_date


def _bars(ticks: DataFrame, bucket: Column, bucket_col: str) -> DataFrame:
    priced = ticks.filter(F.col("last_price").isNotNull()).withColumn(bucket_col, bucket)
    once = priced.groupBy("symbol", bucket_col, "tick_id").agg(
        F.any_value("datetime").alias("datetime"), F.any_value("last_price").alias("price"),
        F.any_value("qty").alias("qty"))
    # One number that orders by datetime, then tick_id; unlike a struct it allows a hash aggregate.
    order = F.col("datetime").cast("decimal(19,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("tick_id")
    return once.groupBy("symbol", bucket_col).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").cast("double").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Open-high-low-close-volume per (symbol, local trading date).

    Open and close are the prices of the first and last tick by (datetime,
    tick_id); zero-quantity ticks count for prices; unpriced ticks are ignored;
    late ticks count, since arrival time plays no part.
    """
    return _bars(ticks, epoch_ns_to_trade_date("datetime"), "trade_date")


def interval_bars_from_ticks(ticks: DataFrame, seconds: int) -> DataFrame:
    """As the daily bars, per local ``seconds``-long bucket starting at ``bar_start``."""
    return _bars(ticks, epoch_ns_to_local_bucket("datetime", seconds), "bar_start")


def partial_daily_bars(ticks: DataFrame) -> DataFrame:
    """What a part of the feed adds to each daily bar; ``ticks`` holds one row per tick, priced ones only."""
    at = F.struct("datetime", "tick_id", "last_price")
    return ticks.groupBy("symbol", epoch_ns_to_trade_date("datetime").alias("trade_date")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("last_price").alias("high"), F.min("last_price").alias("low"),
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("ticks"))


def merge_partial_bars(parts: DataFrame) -> DataFrame:
    """Daily bars from the parts of disjoint sets of ticks."""
    return parts.groupBy("symbol", "trade_date").agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"),
        F.sum("qty").cast("double").alias("volume"), F.sum("ticks").alias("ticks")).select(
        "symbol", "trade_date", F.col("first.last_price").alias("open"), "high", "low", F.col("last.last_price").alias("close"), "volume", "ticks")


def dedup_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(priced ticks, unpriced ticks), one row per ``tick_id`` each.

    Re-delivered copies are identical, so any copy serves.
    """
    priced = F.col("last_price").isNotNull()
    return ticks.filter(priced).dropDuplicates(["tick_id"]), ticks.filter(~priced).dropDuplicates(["tick_id"])


def tick_quality(ticks: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per (symbol, trading date): rows, distinct ticks, repeats, unpriced, zero-quantity and late ticks."""
    delay_ns = F.unix_micros("recv_time") * 1000 - F.col("datetime")
    staged = ticks.withColumns({"trade_date": epoch_ns_to_trade_date("datetime"), "_delay_ns": delay_ns})
    per_tick = staged.groupBy("symbol", "trade_date", "tick_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.bool_or(F.col("last_price").isNull()).alias("_unpriced"),
        F.bool_or(F.col("qty") == 0).alias("_zero"),
        F.max("_delay_ns").alias("_delay_ns"))
    agg = per_tick.groupBy("symbol", "trade_date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("ticks"),
        F.count_if("_unpriced").alias("null_price"),
        F.count_if("_zero").alias("zero_qty"),
        F.count_if(F.col("_delay_ns") > late_after_seconds * 1_000_000_000).alias("late"),
        F.max("_delay_ns").alias("_max_delay_ns"))
    return agg.select("symbol", "trade_date", "rows", "ticks", (F.col("rows") - F.col("ticks")).alias("repeated"),
                      "null_price", "zero_qty", "late",
                      (F.col("_max_delay_ns") / 1e9).alias("max_delay_seconds"))
