"""Laws of the backtests with chosen parameters and of the jobs on whole stores."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from barline.operators.ticks import daily_bars_from_ticks
from barline.plans import archives, backtest, store, strategies
from barline.schema import BAR_STORE_SCHEMA, DEFAULT_DATE_END, DEFAULT_DATE_START, DEFAULT_TERMS, TICKS_SCHEMA
from barline.sources.tables import read_bar_store, with_chinese_names
from barline.streaming import tick_bars

METRICS = ["symbol", *backtest.REPORT_COLUMNS]


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_the_crossover_as_a_custom_strategy_gives_the_default_report(spark, sf_small):
    found = strategies.backtest_custom_strategy(spark, sf_small, backtest.ma_cross_strategy)
    assert rows(found, *METRICS) == rows(backtest.backtest_ma_cross(spark, sf_small))
    with pytest.raises(ValueError, match="NEXT"):
        strategies.backtest_custom_strategy(spark, sf_small, terms=DEFAULT_TERMS.with_(trade_mode="INSTANTLY"))


def test_one_instrument_reads_only_its_bars_and_matches_the_default_report(spark, sf_small):
    name = read_bar_store(spark, os.path.join(sf_small, "bar_store.parquet")).filter(
        F.col("trade_date").between("2016-06-01", "2020-01-01")).orderBy("symbol").first()["name"]
    found = strategies.backtest_one_instrument(spark, sf_small, name, DEFAULT_DATE_START, DEFAULT_DATE_END, 60)
    assert found.count() >= 1
    assert set(rows(found, *METRICS)) <= set(rows(backtest.backtest_ma_cross(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol" in found._jdf.queryExecution().toString()


def test_bias_band_signals_on_a_worked_example(spark):
    table = spark.createDataFrame([("A", dt.date(2024, 1, i + 1), 1.0, 1.0, 1.0, 1.0, b) for i, b in enumerate([0.05, -0.04, -0.05, None])],
                                  "symbol string, trade_date date, open double, high double, low double, close double, bias60 double")
    assert [r.signal for r in strategies.bias_band_strategy(table).orderBy("trade_date").collect()] == [-1, None, 1, None]


def test_printout_numbers_rows_and_prints_dates(spark, sf_small):
    table = sorted(strategies.ledger_printout(spark, sf_small).collect(), key=lambda r: (r.symbol, r.row_index))
    for _, group in groupby(table, key=lambda r: r.symbol):
        group = list(group)
        assert [r.row_index for r in group] == list(range(len(group)))
        assert [r.trade_time for r in group] == sorted(r.trade_time for r in group)
    assert all((r.start_time is None) == (r.side == 0) and (r.start_time or "") <= r.trade_time for r in table)


def test_portfolio_starts_at_one(spark, sf_small):
    curve = strategies.portfolio_backtest(spark, sf_small).orderBy("trade_date").collect()
    assert (curve[0].portfolio_return, curve[0].equity_curve) == (0, 1) and all(r.drawdown <= 0 for r in curve)
    equity = 1.0
    for r in curve:
        equity *= 1 + r.portfolio_return
        assert r.equity_curve == pytest.approx(equity)


def test_stores_under_both_namings_merge_and_compare_alike(spark, sf_small, tmp_path):
    folder = str(tmp_path / "renamed")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf_small, "bar_store.parquet"), folder)
    old = spark.read.schema(BAR_STORE_SCHEMA).parquet(os.path.join(sf_small, "old_store.parquet"))
    with_chinese_names(old).write.parquet(os.path.join(folder, "old_store.parquet"))
    assert rows(archives.merge_old_store(spark, sf_small)) == rows(archives.merge_old_store(spark, folder))
    both = strategies.compare_store_backtests(spark, folder)
    assert rows(both) == rows(strategies.compare_store_backtests(spark, sf_small))
    assert rows(both.filter("bars_current > 0"), "symbol", "final_equity_current", "max_drawdown_current") == rows(
        backtest.backtest_ma_cross(spark, sf_small), "symbol", "final_equity", "max_drawdown")


def test_gaps_on_a_worked_example(spark, tmp_path):
    days = {"A": [1, 2, 3, 4, 5, 6], "B": [1, 4, 6], "C": [2, 3]}
    table = [(dt.date(2024, 1, d), "X", "n", s, 1.0, 1.0, 1.0, 1.0, 0.0) for s, ds in days.items() for d in ds]
    spark.createDataFrame(table, BAR_STORE_SCHEMA).write.parquet(str(tmp_path / "bar_store.parquet"))
    assert rows(archives.store_gaps(spark, str(tmp_path))) == [
        ("B", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 2), ("B", dt.date(2024, 1, 5), dt.date(2024, 1, 5), 1)]


def test_walk_forward_and_exchange_summary_laws(spark, sf_small):
    forward = strategies.walk_forward_ma_length(spark, sf_small).collect()
    assert forward and all(r.year_return == r.default_return for r in forward if r.ma_n == 60)
    from barline.plans.runs import backtest_runs_sweep
    assert strategies.sweep_by_exchange(spark, sf_small).agg(F.sum("runs")).first()[0] == backtest_runs_sweep(spark, sf_small).count()


def test_late_pulls_and_ticks_end_as_if_on_time(spark, sf_small):
    changes = store.late_pull_corrections(spark, sf_small)
    assert changes.count() == changes.select("symbol", "trade_date").distinct().count() > 0
    changed = {(r.symbol, r.trade_date): r for r in tick_bars.stream_late_ticks(spark, sf_small).collect()}
    feed, late = (spark.read.schema(TICKS_SCHEMA).parquet(os.path.join(sf_small, f"{n}.parquet")) for n in ("ticks", "late_ticks"))
    before, after = ({(r.symbol, r.trade_date): r for r in daily_bars_from_ticks(t).collect()} for t in (feed, feed.union(late)))
    assert set(changed) == {k for k, r in after.items() if r != before.get(k)}
    assert all(changed[k].volume == after[k].volume for k in changed)


def test_refreshed_store_is_backtested_to_its_newest_bar(spark, sf_small):
    found = archives.refresh_and_backtest(spark, sf_small).collect()
    last = {r.symbol: r.d for r in store.refreshed_bars(spark, sf_small).groupBy("symbol").agg(F.max("trade_date").alias("d")).collect()}
    assert found and all(r.last_date == last[r.symbol] and r.side in (-1, 0, 1) and r.next_side in (-1, 0, 1) for r in found)
