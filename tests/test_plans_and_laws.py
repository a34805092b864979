"""Plan shape (no Python UDF, one shuffle from store bars to metrics) and the jobs' laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from barline.operators.metrics import drawdown_quantiles_approx, drawdown_series
from barline.operators.positions import StrategySchemaError, apply_strategy
from barline.plans import backtest, runs, store


def physical(df) -> str:
    """The executed plan after adaptive execution finished (final plan only)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_backtest_has_one_shuffle_and_no_python(spark, sf_small):
    plan = physical(backtest.backtest_ma_cross(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" in plan


def test_symbol_filter_reaches_the_scan(spark, sf_small):
    df = store.scan_bars(spark, sf_small, symbols=["CX.m@HSFX.rq"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(symbol,CX.m@HSFX.rq)" in plan
    assert df.count() == store.scan_bars(spark, sf_small).filter(F.col("symbol") == "CX.m@HSFX.rq").count()


def test_results_ignore_input_order_and_partitioning(spark, sf_small):
    base = sorted(tuple(r) for r in backtest.backtest_ma_cross(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in backtest.backtest_ma_cross(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == base


def test_appending_bars_changes_no_earlier_signal(spark, sf_small):
    full = backtest.store_bars(spark, sf_small)
    cut = full.filter(F.col("trade_date") <= "2020-12-31")
    from barline.operators.indicators import in_date_range, indicators
    from barline.operators.positions import positions_next
    from barline.operators.signals import crossover

    def sides(bars):
        pos = positions_next(crossover(in_date_range(indicators(bars), "2016-02-02", "2025-03-24"), "ma60"))
        return {(r["symbol"], r["trade_date"]): (r["t_signal"], r["side"]) for r in pos.collect()}
    early, late = sides(cut), sides(full)
    assert early and all(late[k] == v for k, v in early.items())


def test_drawdown_is_never_positive_and_peak_never_falls(spark, sf_small):
    dd = backtest.drawdown_series(spark, sf_small)
    assert dd.filter(F.col("drawdown") > 0).count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("symbol").orderBy("trade_date")
    assert dd.withColumn("_prev", F.lag("peak").over(w)).filter(F.col("peak") < F.col("_prev")).count() == 0


def test_approximate_quartiles_within_rank_error(spark, sf_small):
    dd = drawdown_series(backtest.default_ledger(spark, sf_small))
    approx = {r["symbol"]: r for r in drawdown_quantiles_approx(dd).collect()}
    values = {}
    for r in dd.filter(F.col("drawdown").isNotNull()).select("symbol", "drawdown").collect():
        values.setdefault(r["symbol"], []).append(r["drawdown"])
    for symbol, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[symbol]
        assert row["count"] == n and row["p25"] <= row["p50"] <= row["p75"]
        for q, got in ((0.25, row["p25"]), (0.5, row["p50"]), (0.75, row["p75"])):
            assert got in vals
            exact = q * (n - 1)
            positions = [i for i, v in enumerate(vals) if v == got]
            assert min(abs(i - exact) for i in positions) <= max(1, 0.01 * n)


def test_trades_do_not_depend_on_invest_ratio(spark, sf_small):
    rows = backtest.liquidation_by_invest_ratio(spark, sf_small).collect()
    per_symbol = {}
    for r in rows:
        per_symbol.setdefault(r["symbol"], set()).add(r["trades"])
    assert all(len(v) == 1 for v in per_symbol.values())


def test_sweep_default_run_reproduces_the_default_backtest(spark, sf_small):
    sweep = {r["symbol"]: r for r in backtest.ma_length_sweep(spark, sf_small).filter("ma_n = 60").collect()}
    default = {r["symbol"]: r for r in backtest.backtest_ma_cross(spark, sf_small).collect()}
    assert sweep.keys() == default.keys()
    for s, r in default.items():
        assert sweep[s]["final_equity"] == pytest.approx(r["final_equity"])


def test_run_equity_curves_end_at_sweep_final(spark, sf_small):
    curves = runs.run_equity_curves(spark, sf_small)
    last = curves.groupBy("run_id").agg(F.max_by("equity_curve", "trade_date").alias("last"))
    sweep = runs.backtest_runs_sweep(spark, sf_small).select("run_id", "final_equity")
    joined = last.join(sweep, "run_id").collect()
    assert joined and all(r["last"] == pytest.approx(r["final_equity"]) for r in joined)


def test_refresh_counts_laws(spark, sf_small):
    c = store.refresh_counts(spark, sf_small).first()
    assert c["updated"] == c["kept_only_history"] + c["staged"]
    assert c["new_instruments"] <= c["staged"]


def test_strategy_output_is_checked(spark, sf_small):
    ind = backtest.indicator_rows(spark, sf_small)
    with pytest.raises(StrategySchemaError):
        apply_strategy(ind, lambda df: df.select("symbol", "trade_date", "close"))
    with pytest.raises(StrategySchemaError):
        apply_strategy(ind, lambda df: df.withColumn("signal", F.lit("up")))
    bad = apply_strategy(ind, lambda df: df.withColumn("signal", F.lit(2)))
    with pytest.raises(Exception):
        bad.collect()
    ok = apply_strategy(ind, backtest.ma_cross_strategy, n=60)
    assert set(ok.columns) >= {"symbol", "trade_date", "open", "high", "low", "close", "signal"}


def test_rejected_runs_have_one_reason(spark, sf_small):
    checked = runs.checked_runs(spark, sf_small).collect()
    reasons = {r["run_id"]: r["reason"] for r in checked}
    for r in checked:
        if r["trade_mode"] != "NEXT":
            assert reasons[r["run_id"]] == "trade_mode"
    rejected = runs.validate_backtest_runs(spark, sf_small).collect()
    reported = {r["run_id"] for r in runs.backtest_runs_sweep(spark, sf_small).collect()}
    assert not reported & {r["run_id"] for r in rejected}


def test_equity_telescopes_to_net_value_over_first_entry(spark, sf_small):
    from pyspark.sql import Window
    led = backtest.default_ledger(spark, sf_small)
    cum = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    first_entry = F.first(F.when(F.col("is_entry"), F.col("net_value")), ignorenulls=True).over(cum)
    gaps = F.sum(F.when(F.col("side") != 0, (F.col("net_value").isNull() | F.col("is_liquidated")).cast("int"))).over(cum)
    rows = (led.withColumns({"_first": first_entry, "_gaps": F.coalesce(gaps, F.lit(0))})
            .filter(F.col("_first").isNotNull() & (F.col("_gaps") == 0)).collect())
    assert rows
    assert all(r["equity_curve"] == pytest.approx(r["net_value"] / r["_first"], rel=1e-9) for r in rows)


def test_hot_symbol_runs_spread_over_tasks(spark, sf_small, tmp_path):
    # A parameter table made up for the test: one instrument carries most runs.
    import shutil
    from barline.schema import BACKTEST_RUNS_SCHEMA
    data = tmp_path / "data"
    data.mkdir()
    for name in ("bar_store", "catalog_docs", "kline_pulls", "ticks"):
        shutil.copy(f"{sf_small}/{name}.parquet", data / f"{name}.parquet")
    hot, cold = "CX.m@HSFX.rq", "CX.m@HSFX.aaae"
    rows = [(i, hot if i <= 40 else cold, "NEXT", 60, 1e6, 0.1, 1.0, 0.0001027, 0.15, 0.18, 10.0,
             None, None) for i in range(1, 46)]
    spark.createDataFrame(rows, BACKTEST_RUNS_SCHEMA).write.parquet(str(data / "backtest_runs.parquet"))
    ledgers = runs.run_ledgers(spark, str(data), runs_per_bucket=8)
    # Adaptive execution would merge these tiny partitions; at scale they stay apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        per_task = (ledgers.filter(F.col("symbol") == hot).withColumn("_task", F.spark_partition_id())
                    .groupBy("_task").agg(F.count_distinct("run_id").alias("runs")).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    # Buckets are assigned by hash, so the spread is statistical: several tasks, none with most runs.
    assert len(per_task) >= 3
    assert max(r["runs"] for r in per_task) <= 24
    report = runs.backtest_runs_sweep(spark, str(data))
    finals = {r["final_equity"] for r in report.filter(F.col("symbol") == hot).collect()}
    assert report.count() == 45 and len(finals) == 1


def test_tick_copies_collapse_before_the_symbol_day_shuffle(spark, sf_small):
    from barline.plans import ticks
    plan = physical(ticks.daily_bars_from_ticks(spark, sf_small))
    # First shuffle spreads a hot instrument by tick id; the second follows partial aggregation.
    assert re.search(r"hashpartitioning\(symbol#\d+, trade_date#\d+, tick_id#\d+", plan)
    assert re.search(r"hashpartitioning\(symbol#\d+, trade_date#\d+, \d+\)", plan)
    assert "partial_min_by" in plan


def test_report_forms_keep_rows_and_nulls(spark, sf_small):
    report = {r["symbol"]: r for r in backtest.backtest_ma_cross(spark, sf_small).collect()}
    long = backtest.metrics_long(spark, sf_small).collect()
    per_symbol = {}
    for r in long:
        per_symbol.setdefault(r["symbol"], {})[r["metric"]] = r["value"]
    assert set(per_symbol) == set(report) and all(len(v) == 6 for v in per_symbol.values())
    text = {r["symbol"]: r for r in backtest.strategy_report_text(spark, sf_small).collect()}
    for symbol, r in report.items():
        assert (r["return_drawdown_ratio"] is None) == (text[symbol]["return_drawdown_ratio"] is None)
        assert (r["return_drawdown_ratio"] is None) == (per_symbol[symbol]["return_drawdown_ratio"] is None)
        assert text[symbol]["max_drawdown"].endswith("%")
