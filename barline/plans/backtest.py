"""Moving-average crossover backtests over every stored instrument.

The chain is: store bars -> indicators on the full history -> date range ->
crossover signals -> positions -> margin ledger -> equity curve -> metrics.
It is one lazy plan whose only shuffle is the hash partitioning of the store
bars by symbol: every window and aggregate after it reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.operators import bars as B
from barline.operators.indicators import in_date_range, indicators
from barline.operators.ledger import add_equity_curve, equity_ledger
from barline.operators.metrics import deepest_drawdown
from barline.operators.metrics import (drawdown_quantiles_approx as _dd_quantiles_approx,
                                       drawdown_series as _drawdown_series,
                                       drawdown_stats as _drawdown_stats, max_drawdown as _max_drawdown,
                                       metrics_long as _metrics_long, performance_report, report_text)
from barline.operators.positions import apply_strategy as _apply_strategy
from barline.operators.positions import positions_instant as _positions_instant
from barline.operators.positions import positions_next as _positions_next
from barline.operators.signals import crossover
from barline.operators.trades import liquidation_events as _liquidation_events
from barline.operators.trades import trade_list as _trade_list
from barline.operators.trades import trade_results as _trade_results
from barline.operators.trades import trade_segments
from barline.schema import (DEFAULT_DATE_END, DEFAULT_DATE_START, DEFAULT_MA_N, DEFAULT_TERMS,
                            MA_LENGTHS, BacktestTerms)
from barline.sources.catalog import flatten_catalog
from barline.sources.tables import read_bar_store, read_catalog_docs, table_path

REPORT_COLUMNS = ["final_equity", "annual_return", "max_drawdown", "drawdown_start", "drawdown_end",
                  "return_drawdown_ratio"]
INDICATOR_COLUMNS = ["symbol", "trade_date", "close", "pct_change", *[f"ma{n}" for n in MA_LENGTHS],
                     *[f"bias{n}" for n in MA_LENGTHS]]
STRESS_INVEST_RATIOS = (0.1, 0.3, 0.5, 0.82)


# ---- building blocks -------------------------------------------------------

def store_bars(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Clean store bars: NaN as null, dateless rows dropped, one row per (symbol, date)."""
    return B.dedup_bars(read_bar_store(spark, table_path(data_dir, "bar_store"), symbols))


def indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators(store_bars(spark, data_dir))


def signal_rows(ind: DataFrame, ma_col: str = f"ma{DEFAULT_MA_N}", date_start=DEFAULT_DATE_START,
                date_end=DEFAULT_DATE_END, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Cut to the range after the indicators, then signal on the in-range bars."""
    return crossover(in_date_range(ind, date_start, date_end), ma_col, keys)


def default_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions_next(signal_rows(indicator_rows(spark, data_dir)))


def default_ledger(spark: SparkSession, data_dir: str, terms: BacktestTerms = DEFAULT_TERMS,
                   entry_base: str = "previous") -> DataFrame:
    return equity_ledger(default_positions(spark, data_dir), terms, entry_base=entry_base)


def default_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drawdown_series(default_ledger(spark, data_dir))


def backtest_report(positions: DataFrame, terms: BacktestTerms = DEFAULT_TERMS,
                    keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """The six metrics per series from a positions table."""
    ledger = equity_ledger(positions, terms, keys=keys)
    return performance_report(_drawdown_series(ledger, keys), keys)


# ---- jobs ------------------------------------------------------------------

def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return, seven averages and their biases over each instrument's full history."""
    return indicator_rows(spark, data_dir).select(*INDICATOR_COLUMNS)


def indicators_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table cut to the default backtest range after it is computed."""
    ind = in_date_range(indicator_rows(spark, data_dir), DEFAULT_DATE_START, DEFAULT_DATE_END)
    return ind.select("symbol", "trade_date", "close", "pct_change", "ma60", "bias60")


def ma_cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossings of the 60-bar average within the default range (+1 up, -1 down)."""
    sig = signal_rows(indicator_rows(spark, data_dir))
    return sig.select("symbol", "trade_date", "open", "high", "low", "close", "ma60", "t_signal")


def ma_cross_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crossing of the 60-bar average over each instrument's whole history."""
    return cross_dates(store_bars(spark, data_dir))


def cross_dates(bars: DataFrame, n: int = DEFAULT_MA_N) -> DataFrame:
    """Crossing bars of a deduplicated bar table: symbol, date, direction, close, average."""
    sig = crossover(indicators(bars, [n]), f"ma{n}", out="direction")
    return sig.filter(F.col("direction").isNotNull()).select(
        "symbol", "trade_date", "direction", "close", F.col(f"ma{n}").alias("ma60" if n == 60 else f"ma{n}"))


def positions_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held positions taking effect on the bar after each signal."""
    return default_positions(spark, data_dir).select("symbol", "trade_date", "t_signal", "held", "side")


def positions_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions taking effect on the signal bar itself (no ledger exists for this mode)."""
    pos = _positions_instant(signal_rows(indicator_rows(spark, data_dir)))
    return pos.select("symbol", "trade_date", "t_signal", "side")


def equity_ledger_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-bar margin account of the default backtest."""
    return default_ledger(spark, data_dir).select(
        "symbol", "trade_date", "side", "entry_price", "lots", "exit_price", "net_value",
        "is_liquidated", "equity_curve")


def ma_cross_strategy(df: DataFrame, n: int = DEFAULT_MA_N) -> DataFrame:
    """The crossover strategy written as a pluggable strategy function."""
    sig = crossover(df, f"ma{n}")
    return sig.select("symbol", "trade_date", "open", "high", "low", "close", "t_signal",
                      F.col("t_signal").alias("signal"))


def apply_strategy(spark: SparkSession, data_dir: str, strategy=ma_cross_strategy, **params) -> DataFrame:
    """Run a strategy, by default the 60-bar crossover, with its output checked,
    and turn its signal into next-bar positions."""
    ind = in_date_range(indicator_rows(spark, data_dir), DEFAULT_DATE_START, DEFAULT_DATE_END)
    out = _apply_strategy(ind, strategy, **params)
    # A strategy need not name its signal as an event of its own.
    events = out if "t_signal" in out.columns else out.withColumn("t_signal", F.col("signal"))
    return _positions_next(events, signal="signal").select(
        "symbol", "trade_date", "open", "high", "low", "close", "t_signal", "signal", "side")


def backtest_ma_cross(spark: SparkSession, data_dir: str, terms: BacktestTerms = DEFAULT_TERMS) -> DataFrame:
    """Six performance metrics per instrument for the default 60-bar crossover backtest."""
    report = backtest_report(default_positions(spark, data_dir), terms)
    return report.select("symbol", *REPORT_COLUMNS)


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of the default backtest: side, start, end, bars and whether still open."""
    seg = trade_segments(default_positions(spark, data_dir))
    return _trade_list(seg).select("symbol", "trade_start", "trade_end", "side", "bars", "open_at_end")


def trade_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills, size, value at exit and liquidation of every default-backtest trade."""
    return _trade_results(default_ledger(spark, data_dir)).select(
        "symbol", "trade_start", "side", "entry_price", "lots", "exit_price", "exit_net_value", "liquidated")


def liquidation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquidated trades of the default backtest and when their margin first broke."""
    return _liquidation_events(default_ledger(spark, data_dir)).select(
        "symbol", "trade_start", "side", "liquidation_date", "bars_zeroed")


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown per bar of the default backtest."""
    return default_drawdowns(spark, data_dir).select("symbol", "trade_date", "equity_curve", "peak", "drawdown")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown and the dates of its peak and trough, per instrument."""
    return _max_drawdown(default_drawdowns(spark, data_dir))


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final equity, days, annual return and return-to-drawdown ratio per instrument."""
    report = performance_report(default_drawdowns(spark, data_dir))
    return report.select("symbol", "final_equity", "days", "annual_return", "return_drawdown_ratio")


def drawdown_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of each drawdown series."""
    return _drawdown_stats(default_drawdowns(spark, data_dir))


def drawdown_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate drawdown quartiles per instrument with bounded memory per key."""
    return _dd_quantiles_approx(default_drawdowns(spark, data_dir))


def strategy_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default report rendered as printed text."""
    return report_text(backtest_ma_cross(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default report as one (symbol, metric, value) row per metric."""
    return _metrics_long(backtest_ma_cross(spark, data_dir))


def entry_base_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final equity and deepest drawdown under both entry bases, per instrument.

    Both curves, their drawdowns and both reports come from one ledger pass
    and one aggregation.
    """
    both = add_equity_curve(default_ledger(spark, data_dir), "initial", "equity_initial")
    dd = _drawdown_series(_drawdown_series(both), equity_col="equity_initial", prefix="initial_")
    report = performance_report(dd, extra_aggs=[
        F.max_by("equity_initial", "trade_date").alias("final_initial"), deepest_drawdown(prefix="initial_")])
    return report.select("symbol", F.col("final_equity").alias("final_previous"), "final_initial",
                         F.col("max_drawdown").alias("max_drawdown_previous"),
                         F.col("_initial_dd.value").alias("max_drawdown_initial"))


def liquidation_by_invest_ratio(spark: SparkSession, data_dir: str,
                                ratios: Sequence[float] = STRESS_INVEST_RATIOS) -> DataFrame:
    """Trades, liquidated trades and final equity per instrument at larger margin shares.

    The positions are computed once; each bar is then repeated per ratio with
    ``explode`` (a generator, not a join), and the ledger runs per
    (symbol, invest_ratio) inside the existing symbol partitioning.
    """
    pos = default_positions(spark, data_dir).withColumn(
        "invest_ratio", F.explode(F.array(*[F.lit(float(r)) for r in ratios])))
    keys = ("symbol", "invest_ratio")
    ledger = equity_ledger(pos, DEFAULT_TERMS.with_(invest_ratio=F.col("invest_ratio")), keys=keys)
    marked = ledger.withColumn("_last", F.lead("trade_date").over(
        Window.partitionBy(*keys).orderBy("trade_date")).isNull())
    # One pass: per trade (flat bars form a group of their own), then per series.
    per_trade = marked.groupBy(*keys, "trade_start").agg(
        F.bool_or("is_liquidated").alias("_liq"),
        F.max(F.when(F.col("_last"), F.col("equity_curve"))).alias("_final"))
    held = F.col("trade_start").isNotNull()
    out = per_trade.groupBy(*keys).agg(F.count_if(held).alias("trades"),
                                       F.count_if(held & F.col("_liq")).alias("liquidated_trades"),
                                       F.max("_final").alias("final_equity"))
    return out.filter(F.col("trades") > 0).select("symbol", "invest_ratio", "trades", "liquidated_trades",
                                                  "final_equity")


def length_ledger(spark: SparkSession, data_dir: str, lengths: Sequence[int] = MA_LENGTHS) -> DataFrame:
    """The default backtest's ledger per (symbol, ma_n), with each average length as the crossover average.

    The averages come from one indicator pass; each bar is repeated once per length with ``explode``.
    """
    ind = in_date_range(indicator_rows(spark, data_dir), DEFAULT_DATE_START, DEFAULT_DATE_END)
    per_n = ind.withColumn("_m", F.explode(F.array(*[
        F.struct(F.lit(n).alias("ma_n"), F.col(f"ma{n}").alias("ma")) for n in lengths])))
    per_n = per_n.withColumns({"ma_n": F.col("_m.ma_n"), "ma": F.col("_m.ma")}).drop("_m")
    keys = ("symbol", "ma_n")
    return equity_ledger(_positions_next(crossover(per_n, "ma", keys), keys=keys), DEFAULT_TERMS, keys=keys)


def ma_length_sweep(spark: SparkSession, data_dir: str, lengths: Sequence[int] = MA_LENGTHS) -> DataFrame:
    """The default backtest's results with each average length as the crossover average."""
    keys = ("symbol", "ma_n")
    report = performance_report(_drawdown_series(length_ledger(spark, data_dir, lengths), keys), keys,
                                extra_aggs=[F.count_if("is_entry").alias("trades")])
    return report.select("symbol", "ma_n", "final_equity", "annual_return", "max_drawdown",
                         "return_drawdown_ratio", "trades")


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments held long, short and flat per trading day under the default strategy.

    Dates are bounded by the fixed time span, so the per-date aggregation is
    small after map-side partial aggregation.
    """
    side = F.col("side")
    return default_positions(spark, data_dir).groupBy("trade_date").agg(
        F.count_if(side == 1).alias("long"), F.count_if(side == -1).alias("short"),
        F.count_if(side == 0).alias("flat"), F.count(F.lit(1)).alias("symbols"))


def exchange_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-backtest results summarised per exchange label."""
    report = backtest_ma_cross(spark, data_dir)
    catalog = flatten_catalog(read_catalog_docs(spark, table_path(data_dir, "catalog_docs")))
    joined = report.join(catalog.select("symbol", "exchange"), "symbol", "left")
    fe = F.col("final_equity")
    best = F.min(F.when(fe.isNotNull(), F.struct((-fe).alias("neg"), F.col("symbol").alias("symbol"))))
    return joined.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("symbols"), F.avg(fe).alias("mean_final_equity"),
        F.min(fe).alias("min_final_equity"), F.max(fe).alias("max_final_equity"),
        best.alias("_best")).select("exchange", "symbols", "mean_final_equity", "min_final_equity",
                                    "max_final_equity", F.col("_best.symbol").alias("best_symbol"))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and calendar month of the default backtest: bars, month-end equity and the
    month's return against the previous month end (the curve starts at 1).

    The per-month aggregate and the month-over-month window both run inside
    the symbol partitioning of the ledger, so they add no shuffle.
    """
    ledger = default_ledger(spark, data_dir).withColumn("month", F.trunc("trade_date", "month"))
    months = ledger.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("bars"), F.max_by("equity_curve", "trade_date").alias("month_end_equity"))
    prev = F.lag("month_end_equity", 1, 1.0).over(Window.partitionBy("symbol").orderBy("month"))
    return months.withColumn("month_return", F.try_divide(F.col("month_end_equity"), prev) - 1).select(
        "symbol", "month", "bars", "month_end_equity", "month_return")


def trade_win_rate(spark: SparkSession, data_dir: str, terms: BacktestTerms = DEFAULT_TERMS) -> DataFrame:
    """Per instrument: trades, closed trades, winners (exit value above the capital the trade
    started from), win rate, mean trade return on closed trades and liquidated trades."""
    trades = _trade_results(default_ledger(spark, data_dir, terms))
    exit_value, capital = F.col("exit_net_value"), F.lit(float(terms.initial_cash))
    closed = exit_value.isNotNull()
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(closed).alias("closed_trades"),
        F.count_if(closed & (exit_value > capital)).alias("winners"),
        F.avg(F.when(closed, exit_value / capital - 1)).alias("mean_trade_return"),
        F.count_if("liquidated").alias("liquidated_trades"))
    return agg.select("symbol", "trades", "closed_trades", "winners",
                      F.try_divide(F.col("winners"), F.col("closed_trades")).alias("win_rate"),
                      "mean_trade_return", "liquidated_trades")


def holding_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument of the default backtest: trades and their holding periods in bars
    (mean, exact median, longest) and in calendar days (mean, longest)."""
    trades = _trade_list(trade_segments(default_positions(spark, data_dir)))
    days = F.datediff("trade_end", "trade_start")
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.avg("bars").alias("mean_bars"),
        F.percentile("bars", 0.5).alias("median_bars"), F.max("bars").alias("max_bars"),
        F.avg(days).alias("mean_days"), F.max(days).cast("long").alias("max_days"))
