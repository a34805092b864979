"""DuckDB SQL of every job's expected result, by job name, gathered from the modules beside the jobs."""

from __future__ import annotations

from barline.plans.backtest_sql import BACKTEST_SQL
from barline.plans.feed_sql import FEED_SQL

TABLES = ("bar_store", "kline_pulls", "ticks", "catalog_docs", "backtest_runs")


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the tables."""
    out: dict[str, str] = {}
    out.update(BACKTEST_SQL)
    out.update(FEED_SQL)
    # The alert stream ends in the batch crossing dates.
    out["stream_cross_alerts"] = BACKTEST_SQL["ma_cross_dates"]
    return dict(sorted(out.items()))
