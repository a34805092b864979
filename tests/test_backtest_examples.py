"""Worked ledgers and edge cases of the backtest operators, on small series built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barline.operators.indicators import in_date_range, indicators
from barline.operators.ledger import add_equity_curve, equity_ledger
from barline.operators.metrics import (drawdown_series, drawdown_stats, max_drawdown, metrics_long,
                                       performance_report, report_text)
from barline.operators.positions import positions, positions_next
from barline.operators.signals import crossover
from barline.operators.trades import trade_list, trade_segments
from barline.schema import DEFAULT_TERMS

BAR_DDL = "symbol string, trade_date date, open double, high double, low double, close double"
TERMS = DEFAULT_TERMS.with_(initial_cash=100000.0, c_rate=0.001, invest_margin_ratio=0.1)

REVERSALS = [(100, 101, 99, 100), (100, 100, 97, 98), (98, 99, 95, 96), (96, 103, 96, 102),
             (103, 106, 102, 105), (105, 107, 103, 104), (104, 104, 98, 99), (98, 99, 94, 95),
             (95, 98, 94, 97), (98, 104, 97, 103), (103, 107, 102, 106)]


def bars(spark, rows, symbol="X"):
    data = [(symbol, dt.date(2024, 1, i + 1), *map(float, r)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, BAR_DDL)


def ledger_of(spark, rows, terms=TERMS, n=3):
    pos = positions_next(crossover(indicators(bars(spark, rows), [n]), f"ma{n}"))
    return add_equity_curve(equity_ledger(pos, terms), "initial", "equity_initial",
                            initial_cash=terms.initial_cash)


def by_day(df):
    return {r["trade_date"].day: r for r in df.collect()}


def test_reversal_ledger_matches_worked_example(spark):
    rows = by_day(ledger_of(spark, REVERSALS))
    assert [rows[d]["t_signal"] for d in range(1, 12)] == [None, None, None, 1, None, None, -1, None, 1, None, None]
    assert [rows[d]["side"] for d in range(1, 12)] == [0, 0, 0, 0, 1, 1, 1, -1, -1, 1, 1]
    assert rows[5]["entry_price"] == 104 and rows[5]["lots"] == 96
    assert rows[7]["exit_price"] == 97 and rows[9]["exit_price"] == 99
    expected_nv = {5: 100860.16, 6: 99900.16, 7: 93087.04, 8: 101960.09, 9: 97738.12, 10: 103940.01}
    for day, nv in expected_nv.items():
        assert rows[day]["net_value"] == pytest.approx(nv, abs=0.01)
    assert rows[11]["net_value"] is None and rows[11]["exit_price"] is None
    assert rows[11]["equity_curve"] == pytest.approx(1.030536, abs=1e-6)
    assert rows[11]["equity_initial"] == pytest.approx(0.945662, abs=1e-6)
    assert rows[8]["equity_curve"] == pytest.approx(1.010905, abs=1e-6)


def test_reversal_report_and_text(spark):
    led = ledger_of(spark, REVERSALS)
    report = performance_report(drawdown_series(led)).first()
    assert report["final_equity"] == pytest.approx(1.030536, abs=1e-6)
    assert report["annual_return"] == pytest.approx(1.9978, abs=1e-4)
    assert report["max_drawdown"] == pytest.approx(-0.077068, abs=1e-6)
    assert report["drawdown_start"] == dt.date(2024, 1, 1)
    assert report["drawdown_end"] == dt.date(2024, 1, 7)
    assert report["return_drawdown_ratio"] == pytest.approx(25.92, abs=0.01)
    text = report_text(performance_report(drawdown_series(led))).first()
    assert (text["final_equity"], text["annual_return"], text["max_drawdown"]) == (1.03, "199.78%", "-7.71%")
    assert text["drawdown_start"] == "2024-01-01 00:00:00"
    assert text["return_drawdown_ratio"] == 25.92
    long = {r["metric"]: r["value"] for r in metrics_long(performance_report(drawdown_series(led))).collect()}
    assert long["final_equity"] == "1.030536" and long["max_drawdown"] == "-0.077068"
    assert long["drawdown_end"] == "2024-01-07"


def test_drawdown_stats_example(spark):
    stats = drawdown_stats(drawdown_series(ledger_of(spark, REVERSALS))).first()
    assert stats["count"] == 11
    assert stats["mean"] == pytest.approx(-0.011636, abs=1e-6)
    assert stats["std"] == pytest.approx(0.025011, abs=1e-6)
    assert stats["min"] == pytest.approx(-0.077068, abs=1e-6)
    assert stats["p25"] == pytest.approx(-0.004759, abs=1e-6)
    assert (stats["p50"], stats["p75"], stats["max"]) == (0.0, 0.0, 0.0)


def test_liquidation_latches_to_trade_end(spark):
    rows = [(99, 100, 98, 99, 0), (99, 101, 99, 101, 1), (101, 101, 97, 100, 1), (100, 103, 100, 102, 1),
            (101, 101, 99, 100, -1), (100, 100, 98, 99, -1)]
    data = [("X", dt.date(2024, 1, i + 1), *map(float, r[:4]), r[4]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, BAR_DDL + ", side int")
    out = by_day(equity_ledger(df, TERMS.with_(invest_ratio=0.5)))
    assert [out[d]["is_liquidated"] for d in range(1, 7)] == [False, False, True, True, False, False]
    assert out[2]["net_value"] == pytest.approx(104500)
    assert out[3]["net_value"] == 0 and out[4]["net_value"] == 0
    assert out[5]["net_value"] == pytest.approx(99500)
    assert out[3]["margin_ratio"] == pytest.approx(0.174227, abs=1e-6)
    assert [out[d]["equity_curve"] for d in range(1, 7)] == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]


def test_touching_the_average_signals_once(spark):
    # 2-bar average: below it, exactly on it, then below again -> one +1 and no -1
    rows = [(10, 10, 10, 10), (6, 6, 6, 6), (6, 6, 6, 6), (4, 4, 4, 4)]
    sig = by_day(crossover(indicators(bars(spark, rows), [2]), "ma2"))
    assert [sig[d]["ma2"] for d in range(1, 5)] == [None, 8.0, 6.0, 5.0]
    assert [sig[d]["t_signal"] for d in range(1, 5)] == [None, None, 1, None]


def test_first_bar_in_range_never_signals(spark):
    rows = [(10, 10, 10, 10), (10, 10, 10, 10), (5, 5, 5, 5), (20, 20, 20, 20)]
    ind = indicators(bars(spark, rows), [2])
    cut = in_date_range(ind, "2024-01-04", None)
    out = crossover(cut, "ma2").first()
    assert out["ma2"] == 12.5 and out["t_signal"] is None


def test_null_close_keeps_average_null_for_n_bars(spark):
    data = [("X", dt.date(2024, 1, d), 1.0, 1.0, 1.0, c) for d, c in
            [(1, 1.0), (2, 2.0), (3, None), (4, 4.0), (5, 5.0), (6, 6.0)]]
    out = by_day(indicators(spark.createDataFrame(data, BAR_DDL), [2]))
    assert [out[d]["ma2"] for d in range(1, 7)] == [None, 1.5, None, None, 4.5, 5.5]
    assert out[3]["pct_change"] == 0.0 and out[4]["pct_change"] == pytest.approx(1.0)


def test_capital_too_small_gives_zero_lots_and_no_liquidation(spark):
    led = by_day(ledger_of(spark, REVERSALS, TERMS.with_(initial_cash=100.0)))
    assert led[5]["lots"] == 0
    assert led[5]["net_value"] == pytest.approx(100.0)
    assert not any(r["is_liquidated"] for r in led.values())


def test_exit_gap_larger_than_account_is_liquidated(spark):
    rows = [(100, 100, 100, 100, 0), (100, 100, 100, 100, 1), (100, 100, 100, 100, 1), (10, 10, 10, 10, -1)]
    data = [("X", dt.date(2024, 1, i + 1), *map(float, r[:4]), r[4]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, BAR_DDL + ", side int")
    out = by_day(equity_ledger(df, TERMS.with_(invest_ratio=0.5, min_margin_ratio=0.0)))
    assert out[3]["is_exit"] and out[3]["is_liquidated"] and out[3]["net_value"] == 0


def test_one_bar_trade_is_entry_and_exit(spark):
    data = [("X", dt.date(2024, 1, d), 10.0, 10.0, 10.0, 10.0, s) for d, s in [(1, 0), (2, 1), (3, 0)]]
    seg = trade_segments(spark.createDataFrame(data, BAR_DDL + ", side int"))
    trades = trade_list(seg).collect()
    assert len(trades) == 1 and trades[0]["bars"] == 1 and not trades[0]["open_at_end"]


def test_no_signal_gives_flat_equity_and_null_ratio(spark):
    rows = [(10, 10, 10, 10)] * 6
    led = ledger_of(spark, rows)
    report = performance_report(drawdown_series(led)).first()
    assert report["final_equity"] == 1.0 and report["max_drawdown"] == 0.0
    assert report["return_drawdown_ratio"] is None
    assert report["drawdown_start"] == report["drawdown_end"] == dt.date(2024, 1, 1)
    assert max_drawdown(drawdown_series(led)).count() == 1


def test_instant_mode_has_no_ledger(spark):
    pos = positions(crossover(indicators(bars(spark, REVERSALS), [3]), "ma3"), "INSTANTLY")
    assert [r["side"] for r in pos.orderBy("trade_date").collect()][3] == 1
    with pytest.raises(ValueError, match="NEXT"):
        equity_ledger(pos, TERMS.with_(trade_mode="INSTANTLY"))


def test_symbols_are_independent(spark):
    one = ledger_of(spark, REVERSALS).select("trade_date", "equity_curve").orderBy("trade_date").collect()
    both = bars(spark, REVERSALS).unionByName(bars(spark, [(50, 60, 40, 55)] * 11, symbol="Y"))
    pos = positions_next(crossover(indicators(both, [3]), "ma3"))
    mixed = equity_ledger(pos, TERMS).filter(F.col("symbol") == "X").select(
        "trade_date", "equity_curve").orderBy("trade_date").collect()
    assert one == mixed


def test_nan_close_counts_as_missing_in_averages(spark):
    data = [("X", dt.date(2024, 1, d), 1.0, 1.0, 1.0, c) for d, c in [(1, 1.0), (2, float("nan")), (3, 3.0)]]
    out = by_day(indicators(spark.createDataFrame(data, BAR_DDL), [2]))
    assert out[2]["ma2"] is None and out[3]["ma2"] is None


def test_auto_entry_base_follows_the_first_bar(spark):
    flat_first = ledger_of(spark, REVERSALS)
    auto = equity_ledger(positions_next(crossover(indicators(bars(spark, REVERSALS), [3]), "ma3")), TERMS,
                         entry_base="auto")
    assert [r["equity_curve"] for r in auto.orderBy("trade_date").collect()] == \
        [r["equity_curve"] for r in flat_first.orderBy("trade_date").collect()]
    sides = [1, 1, -1, -1, 1]
    data = [("X", dt.date(2024, 1, i + 1), 100.0 + i, 101.0 + i, 99.0 + i, 100.5 + i, s) for i, s in enumerate(sides)]
    held = spark.createDataFrame(data, BAR_DDL + ", side int")
    initial = equity_ledger(held, TERMS, entry_base="initial").orderBy("trade_date").collect()
    auto_held = equity_ledger(held, TERMS, entry_base="auto").orderBy("trade_date").collect()
    previous = equity_ledger(held, TERMS, entry_base="previous").orderBy("trade_date").collect()
    assert [r["equity_curve"] for r in auto_held] == [r["equity_curve"] for r in initial]
    assert initial[0]["equity_curve"] != 1.0 and previous[0]["equity_curve"] == 1.0


def test_unknown_trade_mode_is_rejected(spark):
    sig = crossover(indicators(bars(spark, REVERSALS), [3]), "ma3")
    with pytest.raises(ValueError, match="unknown trade mode"):
        positions(sig, "LATER")
    with pytest.raises(ValueError, match="unknown trade mode"):
        positions(sig, " next ")
    assert positions(sig, "NEXT").columns == positions_next(sig).columns
