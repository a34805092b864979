"""Tick jobs: daily and minute bars, deduplication with a quarantine, quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators.ticks import daily_bars_from_ticks as _daily
from barline.operators.ticks import dedup_ticks as _dedup
from barline.operators.ticks import interval_bars_from_ticks, tick_quality
from barline.session import new_work_dir
from barline.sources.store_io import write_table
from barline.sources.tables import read_ticks, table_path


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, table_path(data_dir, "ticks"))


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open-high-low-close-volume bars per instrument from raw ticks."""
    return _daily(ticks(spark, data_dir)).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "ticks")


def minute_bars_from_ticks(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Bars of ``seconds`` (one minute by default) per instrument from raw ticks."""
    return interval_bars_from_ticks(ticks(spark, data_dir), seconds).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "ticks")


def dedup_ticks(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """One copy of every priced tick; unpriced ticks go to a quarantine table."""
    priced, unpriced = _dedup(ticks(spark, data_dir))
    write_table(unpriced, quarantine_path or f"{new_work_dir(spark, 'tick-quarantine')}/unpriced_ticks")
    return priced


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, unpriced, zero-quantity and late ticks per instrument and day."""
    return tick_quality(ticks(spark, data_dir))
