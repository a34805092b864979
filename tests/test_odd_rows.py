"""Laws on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from barline.plans import backtest, store, ticks


def test_store_keys_unique_after_dedup_and_refresh(spark, sf_odd):
    for df in (store.dedup_bar_store(spark, sf_odd), store.refreshed_bars(spark, sf_odd)):
        assert df.count() == df.select("symbol", "trade_date").distinct().count()


def test_quality_counts_match_a_brute_force_count(spark, sf_odd):
    raw = store.scan_bars(spark, sf_odd).collect()
    report = {r["symbol"]: r for r in store.store_quality_report(spark, sf_odd).collect()}
    per_symbol = collections.defaultdict(list)
    for r in raw:
        per_symbol[r["symbol"]].append(r)
    for symbol, rows in per_symbol.items():
        got = report[symbol]
        assert got["rows"] == len(rows)
        assert got["null_dates"] == sum(r["trade_date"] is None for r in rows)
        assert got["missing_volume"] == sum(r["volume"] is None for r in rows)
        keys = collections.Counter(r["trade_date"] for r in rows if r["trade_date"] is not None)
        assert got["repeated_keys"] == sum(1 for c in keys.values() if c > 1)


def test_backtest_values_are_finite_or_null(spark, sf_odd):
    for r in backtest.backtest_ma_cross(spark, sf_odd).collect():
        for name in ("final_equity", "annual_return", "max_drawdown", "return_drawdown_ratio"):
            v = r[name]
            assert v is None or math.isfinite(v)


def test_tick_bars_count_each_priced_tick_once(spark, sf_odd):
    t = ticks.ticks(spark, sf_odd)
    priced = t.filter(F.col("last_price").isNotNull()).select("tick_id").distinct().count()
    assert ticks.daily_bars_from_ticks(spark, sf_odd).agg(F.sum("ticks")).first()[0] == priced
