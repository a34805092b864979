"""Jobs on whole stores: merging an older one, finding gaps, and backtesting what a refresh wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.bars import dedup_bars, sort_bars
from barline.operators.indicators import indicators
from barline.operators.ledger import equity_ledger
from barline.operators.metrics import drawdown_series, performance_report
from barline.operators.positions import positions_next
from barline.operators.store import merge_latest
from barline.plans.backtest import REPORT_COLUMNS, signal_rows, store_bars
from barline.plans.store import refresh_bar_store
from barline.schema import BAR_COLUMNS, DEFAULT_TERMS
from barline.session import new_work_dir
from barline.sources.store_io import read_bars, write_partitioned
from barline.sources.tables import read_any_store, read_bar_store, table_path


def merge_old_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Fill the days and instruments that the current store lacks from an older one, under either column naming.

    The merged store is written to ``store_path``, partitioned by symbol, each instrument's bars in date order and one dateless
    row at most after them. The result leaves dateless rows out and marks those from the older store.
    """
    path = store_path or f"{new_work_dir(spark, 'merged-store')}/latest"
    old = read_any_store(spark, table_path(data_dir, "old_store")).select(*BAR_COLUMNS, F.lit(True).alias("from_old"))
    current = read_bar_store(spark, table_path(data_dir, "bar_store")).select(*BAR_COLUMNS, F.lit(False).alias("from_old"))
    merged = merge_latest(old.unionByName(current), ~F.col("from_old"), [*BAR_COLUMNS, "from_old"], by_symbol=True)
    write_partitioned(sort_bars(merged), path, dynamic=False, cluster=False)
    return read_bars(spark, path, {"from_old": T.BooleanType()}).filter("trade_date is not null").select(*BAR_COLUMNS, "from_old")


def store_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of sessions that an instrument misses between its first and last bar.

    Sessions are the dates on which any instrument has a bar: a few thousand rows, numbered in one window.
    """
    bars = store_bars(spark, data_dir).select("symbol", "trade_date")
    sessions = bars.select("trade_date").distinct().withColumn("session", F.row_number().over(Window.orderBy("trade_date")))
    before = F.lag("session").over(Window.partitionBy("symbol").orderBy("session"))
    gaps = bars.join(sessions, "trade_date").withColumn("before", before).filter("session - before > 1").select(
        "symbol", (F.col("before") + 1).alias("first"), (F.col("session") - 1).alias("last"))
    starts = sessions.select(F.col("session").alias("first"), F.col("trade_date").alias("gap_start"))
    ends = sessions.select(F.col("session").alias("last"), F.col("trade_date").alias("gap_end"))
    return gaps.join(starts, "first").join(ends, "last").select(
        "symbol", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).cast("long").alias("sessions"))


def refresh_and_backtest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the store with the newest pull, backtest it as written, and say which side to hold next."""
    bars = dedup_bars(refresh_bar_store(spark, data_dir, work_dir))
    ledger = equity_ledger(positions_next(signal_rows(indicators(bars), date_end=None)), DEFAULT_TERMS)
    report = performance_report(drawdown_series(ledger), extra_aggs=[
        F.max("trade_date").alias("last_date"), F.max_by("side", "trade_date").alias("last_side"),
        F.max_by("held", "trade_date").alias("next_side")])
    return report.select("symbol", "last_date", *REPORT_COLUMNS, F.col("last_side").alias("side"), "next_side")
