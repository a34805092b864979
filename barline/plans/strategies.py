"""Backtests beyond the default one: chosen instruments, other strategies, a portfolio and a walk-forward test."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.functions.text import format_dates
from barline.operators.bars import dedup_bars
from barline.operators.indicators import in_date_range, indicators
from barline.operators.ledger import equity_ledger
from barline.operators.metrics import drawdown_series, drawdown_stats, performance_report
from barline.operators.positions import apply_strategy, positions_next
from barline.operators.signals import crossover
from barline.plans.backtest import REPORT_COLUMNS, default_ledger, indicator_rows, length_ledger, signal_rows, store_bars
from barline.plans.runs import backtest_runs_sweep
from barline.schema import DEFAULT_DATE_END, DEFAULT_DATE_START, DEFAULT_TERMS, BacktestTerms
from barline.session import new_work_dir
from barline.sources.catalog import flatten_catalog
from barline.sources.store_io import write_table
from barline.sources.tables import read_any_store, read_backtest_runs, read_bar_store, read_catalog_docs, table_path

COMPARED_DECIMALS = 10


def _trades() -> Column:
    return F.count_if("is_entry").alias("trades")


def bias_band_strategy(df: DataFrame, n: int = 60, threshold: float = 0.05) -> DataFrame:
    """Short while the close is far above its average, long while far below; no signal in between."""
    bias = F.round(f"bias{n}", COMPARED_DECIMALS)
    signal = F.when(bias >= threshold, -1).when(bias <= -threshold, 1).cast("int")
    return df.select("symbol", "trade_date", "open", "high", "low", "close", f"bias{n}", signal.alias("signal"))


def strategy_positions(spark: SparkSession, data_dir: str, strategy: Callable[..., DataFrame], **params) -> DataFrame:
    """Positions of any strategy on the in-range bars of every instrument, its output columns checked."""
    rows = in_date_range(indicator_rows(spark, data_dir), DEFAULT_DATE_START, DEFAULT_DATE_END)
    return positions_next(apply_strategy(rows, strategy, **params), signal="signal")


def bias_band_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals and positions of the bias band strategy."""
    return strategy_positions(spark, data_dir, bias_band_strategy).select(
        "symbol", "trade_date", "close", "bias60", F.col("signal").alias("t_signal"), "held", "side")


def backtest_custom_strategy(spark: SparkSession, data_dir: str, strategy: Callable[..., DataFrame] = bias_band_strategy,
                             terms: BacktestTerms = DEFAULT_TERMS, **params) -> DataFrame:
    """The six metrics and the number of trades per instrument for any strategy."""
    if terms.trade_mode != "NEXT":
        raise ValueError(f"only trade mode NEXT has a ledger, not {terms.trade_mode!r}")
    ledger = equity_ledger(strategy_positions(spark, data_dir, strategy, **params), terms)
    return performance_report(drawdown_series(ledger), extra_aggs=[_trades()]).select("symbol", *REPORT_COLUMNS, "trades")


def backtest_one_instrument(spark: SparkSession, data_dir: str, name: str = "螺钒合金主连", date_start: str | None = "2018-01-01",
                            date_end: str | None = "2022-12-31", n: int = 20, terms: BacktestTerms = DEFAULT_TERMS,
                            stats_path: str | None = None) -> DataFrame:
    """Backtest the instruments that carry a contract name, over a chosen range and average length.

    Only their bars are read. The drawdown statistics of the run go to ``stats_path``.
    """
    stored = read_bar_store(spark, table_path(data_dir, "bar_store"))
    # A contract name belongs to one code, or a few after a relisting.
    symbols = [r.symbol for r in stored.filter(F.col("name") == name).select("symbol").distinct().collect()]
    signals = signal_rows(indicators(store_bars(spark, data_dir, symbols)), f"ma{n}", date_start, date_end)
    drawdowns = drawdown_series(equity_ledger(positions_next(signals), terms))
    write_table(drawdown_stats(drawdowns), stats_path or f"{new_work_dir(spark, 'one-instrument')}/drawdown_stats")
    return performance_report(drawdowns, extra_aggs=[F.count(F.lit(1)).alias("bars"), _trades()]).select(
        "symbol", *REPORT_COLUMNS, "bars", "trades")


def ledger_printout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default backtest's ledger with numbered rows and every date as plain text."""
    row = F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")).cast("long") - 1
    ledger = default_ledger(spark, data_dir).select(
        "symbol", row.alias("row_index"), F.col("trade_date").alias("trade_time"),
        F.when(F.col("side") != 0, F.col("trade_start")).alias("start_time"), "open", "close", "side", "entry_price",
        "exit_price", "net_value", "equity_curve")
    return format_dates(ledger)


def portfolio_backtest(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """All default backtests as one equally weighted portfolio; its six metrics go to ``report_path``.

    Instruments are averaged per date first, so the running product sees one row per trading date.
    """
    before = F.lag("equity_curve").over(Window.partitionBy("symbol").orderBy("trade_date"))
    gain = F.coalesce(F.when(before != 0, F.col("equity_curve") / before - 1), F.lit(0.0))
    daily = default_ledger(spark, data_dir).select("trade_date", gain.alias("gain")).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("gain").alias("portfolio_return")).withColumn("portfolio", F.lit("all"))
    so_far = Window.partitionBy("portfolio").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    curve = drawdown_series(daily.withColumn("equity_curve", F.product(1 + F.col("portfolio_return")).over(so_far)), ("portfolio",))
    write_table(performance_report(curve, ("portfolio",)).select("portfolio", *REPORT_COLUMNS),
                report_path or f"{new_work_dir(spark, 'portfolio')}/report")
    return curve.select("trade_date", "symbols", "portfolio_return", "equity_curve", "drawdown")


def compare_store_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default backtest on an older store, under either column naming, beside that on the current store."""
    def results(bars: DataFrame, which: str) -> DataFrame:
        ledger = equity_ledger(positions_next(signal_rows(indicators(dedup_bars(bars)))), DEFAULT_TERMS)
        report = performance_report(drawdown_series(ledger), extra_aggs=[F.count(F.lit(1)).alias("bars"), _trades()])
        return report.select("symbol", *(F.col(c).alias(f"{c}_{which}") for c in ("bars", "final_equity", "max_drawdown", "trades")))

    old = results(read_any_store(spark, table_path(data_dir, "old_store")), "old")
    current = results(read_bar_store(spark, table_path(data_dir, "bar_store")), "current")
    return old.join(current, "symbol", "full").select(
        "symbol", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("bars_old", "bars_current")),
        "final_equity_old", "final_equity_current", "max_drawdown_old", "max_drawdown_current", "trades_old", "trades_current")


def sweep_by_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter sweep summarised per exchange and average length."""
    lengths = read_backtest_runs(spark, table_path(data_dir, "backtest_runs")).select("run_id", "ma_n")
    exchanges = flatten_catalog(read_catalog_docs(spark, table_path(data_dir, "catalog_docs"))).select("symbol", "exchange")
    runs = backtest_runs_sweep(spark, data_dir).join(lengths, "run_id").join(exchanges, "symbol", "left")
    best = F.struct(F.round("final_equity", COMPARED_DECIMALS), -F.col("run_id"))
    return runs.groupBy("exchange", "ma_n").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("symbol").alias("symbols"), F.avg("final_equity").alias("mean_final_equity"),
        F.avg("annual_return").alias("mean_annual_return"), F.avg("return_drawdown_ratio").alias("mean_return_drawdown_ratio"),
        F.min("max_drawdown").alias("worst_drawdown"), F.max_by("run_id", best).alias("best_run_id"))


def walk_forward_ma_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and year, the average length that did best before the year, and its return within it."""
    years = length_ledger(spark, data_dir).groupBy("symbol", "ma_n", F.year("trade_date").alias("year")).agg(
        F.max_by("equity_curve", "trade_date").alias("end"))
    before = F.lag("end").over(Window.partitionBy("symbol", "ma_n").orderBy("year"))
    returns = years.withColumn("base", before).filter("base is not null").withColumn("gain", F.try_divide("end", "base") - 1)
    order = F.struct(F.round("base", COMPARED_DECIMALS), -F.col("ma_n"))
    best = returns.groupBy("symbol", "year").agg(
        F.max_by(F.struct("ma_n", "gain"), order).alias("best"), F.max(F.when(F.col("ma_n") == 60, F.col("gain"))).alias("default_return"))
    return best.select("symbol", "year", "best.ma_n", F.col("best.gain").alias("year_return"), "default_return")
