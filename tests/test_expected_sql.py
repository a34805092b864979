"""Each job with expected-result SQL returns the same rows as the SQL does on DuckDB."""

from __future__ import annotations

import pytest

from barline.plans import backtest, feed, runs, store, ticks
from barline.streaming import cross_alerts, pull_refresh, tick_bars
from barline.plans.expected_sql import expected_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "indicator_table": (backtest.indicator_table, ["symbol", "trade_date"]),
    "indicators_in_range": (backtest.indicators_in_range, ["symbol", "trade_date"]),
    "ma_cross_signals": (backtest.ma_cross_signals, ["symbol", "trade_date"]),
    "ma_cross_dates": (backtest.ma_cross_dates, ["symbol", "trade_date"]),
    "positions_next": (backtest.positions_next, ["symbol", "trade_date"]),
    "positions_instant": (backtest.positions_instant, ["symbol", "trade_date"]),
    "equity_ledger": (backtest.equity_ledger_default, ["symbol", "trade_date"]),
    "drawdown_series": (backtest.drawdown_series, ["symbol", "trade_date"]),
    "backtest_ma_cross": (backtest.backtest_ma_cross, ["symbol"]),
    "max_drawdown": (backtest.max_drawdown, ["symbol"]),
    "return_summary": (backtest.return_summary, ["symbol"]),
    "drawdown_stats": (backtest.drawdown_stats, ["symbol"]),
    "trade_list": (backtest.trade_list, ["symbol", "trade_start"]),
    "trade_results": (backtest.trade_results, ["symbol", "trade_start"]),
    "liquidation_events": (backtest.liquidation_events, ["symbol", "trade_start"]),
    "market_breadth": (backtest.market_breadth, ["trade_date"]),
    "entry_base_comparison": (backtest.entry_base_comparison, ["symbol"]),
    "ma_length_sweep": (backtest.ma_length_sweep, ["symbol", "ma_n"]),
    "liquidation_by_invest_ratio": (backtest.liquidation_by_invest_ratio, ["symbol", "invest_ratio"]),
    "monthly_returns": (backtest.monthly_returns, ["symbol", "month"]),
    "metrics_long": (backtest.metrics_long, ["symbol", "metric"]),
    "strategy_report_text": (backtest.strategy_report_text, ["symbol"]),
    "exchange_backtest_summary": (backtest.exchange_backtest_summary, ["exchange"]),
    "trade_win_rate": (backtest.trade_win_rate, ["symbol"]),
    "holding_period_stats": (backtest.holding_period_stats, ["symbol"]),
}
OTHER_MODULES = (ticks, feed, runs, store, cross_alerts, pull_refresh, tick_bars)
KEYED = {
    "refresh_bar_store": ["symbol", "trade_date"], "replay_bar_store": ["symbol", "trade_date"],
    "refresh_from_ticks": ["symbol", "trade_date"], "stream_refresh_from_pulls": ["symbol", "trade_date"],
    "flatten_contract_catalog": ["symbol"], "latest_bar_versions": ["symbol", "datetime"],
    "daily_bars_from_ticks": ["symbol", "trade_date"], "tick_quality_report": ["symbol", "trade_date"],
    "store_quality_report": ["symbol"], "backtest_runs_sweep": ["run_id"],
}


def _job(name):
    if name in JOBS:
        return JOBS[name]
    for module in OTHER_MODULES:
        if hasattr(module, name):
            return getattr(module, name), KEYED.get(name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, sf_mid, name):
    fn, keys = _job(name)
    df = fn(spark, sf_mid)
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(sf_mid)
    res = con.execute(expected_sql()[name])
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert expected_cols == columns
    assert_same_rows(got, expected, columns, keys)
