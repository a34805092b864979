"""Trades: maximal runs of one non-zero position, and their ledger summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, running, series


def trade_segments(positions: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   time_col: str = "trade_date") -> DataFrame:
    """Add ``is_entry``, ``is_exit``, ``trade_start`` and ``is_last_bar`` to a side column.

    An entry bar holds a position different from the previous bar's (or is
    the first bar); an exit bar one different from the next bar's (or is the
    last bar). ``trade_start`` labels each held bar with its entry date.
    Columns already present (as from the ledger) are kept.
    """
    w = series(keys, time_col)
    s = F.col("side")
    out = positions
    if "is_entry" not in out.columns:
        prev_s, next_s = F.lag("side").over(w), F.lead("side").over(w)
        out = out.withColumns({
            "is_entry": (s != 0) & (prev_s.isNull() | (prev_s != s)),
            "is_exit": (s != 0) & (next_s.isNull() | (next_s != s)),
        })
    extra = {"is_last_bar": F.lead(time_col).over(w).isNull()}
    if "trade_start" not in out.columns:
        extra["trade_start"] = F.when(s != 0, F.max(F.when(F.col("is_entry"), F.col(time_col)))
                                      .over(running(keys, time_col)))
    return out.withColumns(extra)


def trade_list(segments: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               time_col: str = "trade_date") -> DataFrame:
    """One row per trade: side, start, end, bars held and whether it is still open."""
    return (segments.filter(F.col("trade_start").isNotNull())
            .groupBy(*keys, "trade_start")
            .agg(F.max(time_col).alias("trade_end"), F.any_value("side").alias("side"),
                 F.count(F.lit(1)).alias("bars"), F.bool_or("is_last_bar").alias("open_at_end")))


def trade_results(ledger: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  time_col: str = "trade_date") -> DataFrame:
    """Fills, size, value at exit and liquidation of every trade."""
    return (ledger.filter(F.col("trade_start").isNotNull())
            .groupBy(*keys, "trade_start")
            .agg(F.any_value("side").alias("side"),
                 F.min_by("entry_price", time_col).alias("entry_price"),
                 F.min_by("lots", time_col).alias("lots"),
                 F.max_by("exit_price", time_col).alias("exit_price"),
                 F.max_by("net_value", time_col).alias("exit_net_value"),
                 F.bool_or("is_liquidated").alias("liquidated")))


def liquidation_events(ledger: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                       time_col: str = "trade_date") -> DataFrame:
    """Liquidated trades with the first flagged bar and the bars zeroed from then on."""
    liq = F.col("is_liquidated")
    return (ledger.filter(F.col("trade_start").isNotNull())
            .groupBy(*keys, "trade_start")
            .agg(F.any_value("side").alias("side"),
                 F.min(F.when(liq, F.col(time_col))).alias("liquidation_date"),
                 F.count_if(liq).alias("bars_zeroed"))
            .filter(F.col("liquidation_date").isNotNull()))
