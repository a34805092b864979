"""Crossover alerts maintained as stored bars arrive, possibly out of date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barline.operators.bars import dedup_bars
from barline.plans.backtest import cross_dates
from barline.schema import BAR_STORE_SCHEMA
from barline.streaming.recompute import current_results, recompute_versions
from barline.streaming.sources import read_table_stream, run_until_caught_up
from barline.sources.tables import nan_to_null

ALERT_DDL = "symbol string, trade_date date, direction int, close double, ma60 double"


def alerts_for(landed_bars: DataFrame) -> DataFrame:
    """Crossings of the 60-bar average over the landed bars of some instruments."""
    return cross_dates(dedup_bars(nan_to_null(landed_bars)))


def run_cross_alerts(spark: SparkSession, source_folder: str, state_dir: str, file_glob: str = "bar_store*.parquet",
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = read_table_stream(spark, source_folder, file_glob, BAR_STORE_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: recompute_versions(spark, df, bid, state_dir, alerts_for))
    return run_until_caught_up(writer, f"{state_dir}/checkpoint", available_now)


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return current_results(spark, state_dir, ALERT_DDL)


def stream_cross_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the alert stream over the landed store table and return the current alerts."""
    from barline.session import new_work_dir
    state = state_dir or new_work_dir(spark, "alert-stream")
    run_cross_alerts(spark, data_dir, state, file_glob="bar_store.parquet")
    return current_alerts(spark, state)
