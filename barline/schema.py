"""Table schemas, column namings and the default backtest terms."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Average lengths, in bars, computed by the indicator table.
MA_LENGTHS = (5, 10, 20, 30, 60, 120, 250)

# Default evaluation range of the backtest, inclusive.
DEFAULT_DATE_START = "2016-02-02"
DEFAULT_DATE_END = "2025-03-24"
DEFAULT_MA_N = 60
# Bars per instrument that one vendor refresh fetches.
DEFAULT_REFRESH_BARS = 20

TRADE_MODES = ("NEXT", "INSTANTLY")


@dataclass(frozen=True)
class BacktestTerms:
    """Account terms of one backtest.

    Each field may be a Python number or a Column, so one plan can run many
    parameter sets when the terms come from a joined parameter table.
    """

    initial_cash: object = 1_000_000.0
    invest_ratio: object = 0.1
    slippage: object = 1.0
    c_rate: object = 0.0001027
    invest_margin_ratio: object = 0.15
    min_margin_ratio: object = 0.18
    volume_per_lot: object = 10.0
    trade_mode: str = "NEXT"

    def with_(self, **changes) -> "BacktestTerms":
        return replace(self, **changes)


DEFAULT_TERMS = BacktestTerms()

BAR_COLUMNS = ["trade_date", "exchange", "name", "symbol", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

BAR_STORE_SCHEMA = T.StructType([
    T.StructField("trade_date", T.DateType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

# Stored column names in Chinese, as older stores wrote them, and ours.
CHINESE_BAR_NAMES = {
    "交易日期": "trade_date",
    "交易所": "exchange",
    "主连名称": "name",
    "合约代码": "symbol",
    "开盘价": "open",
    "最高价": "high",
    "最低价": "low",
    "收盘价": "close",
    "成交量": "volume",
}

PULLS_SCHEMA = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("datetime", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("open_oi", T.DoubleType()),
    T.StructField("close_oi", T.DoubleType()),
    T.StructField("duration", T.LongType()),
])

TICKS_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.LongType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("qty", T.LongType()),
    T.StructField("recv_time", T.TimestampType()),
])

CATALOG_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BACKTEST_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_mode", T.StringType()),
    T.StructField("ma_n", T.IntegerType()),
    T.StructField("initial_cash", T.DoubleType()),
    T.StructField("invest_ratio", T.DoubleType()),
    T.StructField("slippage", T.DoubleType()),
    T.StructField("c_rate", T.DoubleType()),
    T.StructField("invest_margin_ratio", T.DoubleType()),
    T.StructField("min_margin_ratio", T.DoubleType()),
    T.StructField("volume_per_lot", T.DoubleType()),
    T.StructField("date_start", T.StringType()),
    T.StructField("date_end", T.StringType()),
])

# Nested catalog document: exchange label -> contract name -> instrument code.
CATALOG_BODY_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
