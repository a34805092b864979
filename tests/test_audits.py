"""Audits of the store, the vendor feed and trades on one small set of made-up tables, with the rows they must return."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barline.operators.ledger import equity_ledger
from barline.operators.trades import liquidation_events, trade_results
from barline.plans import feed, store, ticks
from barline.schema import BAR_STORE_SCHEMA, CATALOG_DOCS_SCHEMA, PULLS_SCHEMA, TICKS_SCHEMA
from tests.test_backtest_examples import BAR_DDL, REVERSALS, TERMS, ledger_of
from tests.test_store_and_feed import DAY, LOCAL_MIDNIGHT, bar, pulls
from tests.test_ticks_and_streams import make_ticks


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def stamp(n: int) -> int:
    return LOCAL_MIDNIGHT + n * DAY


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("audits")
    stale = (day(1), "EX", "old name", "B", 5.0, 5.0, 5.0, 5.0, None)
    bars = [bar(1, "A", 1.0), bar(2, "A", 2.0), bar(2, "A", 2.0), bar(3, "A", 3.0, 0.0), bar(9, "A", 9.0, date=False), stale]
    docs = [(1, dt.datetime(2023, 1, 1), json.dumps({"EX": {"before": "A"}})),
            (2, dt.datetime(2024, 1, 1), json.dumps({"EX": {"name": "A", "new name": "B", "fresh": "C"}}))]
    sent = [(1, stamp(2), "A", 2.0, 1.0), (2, stamp(2), "A", 2.5, 2.0), (2, stamp(4), "A", 4.0, 1.0), (2, stamp(4), "C", 7.0, 1.0),
            (2, stamp(4), "not listed", 1.0, 1.0)]
    tables = {"bar_store": spark.createDataFrame(bars, BAR_STORE_SCHEMA), "catalog_docs": spark.createDataFrame(docs, CATALOG_DOCS_SCHEMA),
              "kline_pulls": pulls(spark, sent), "ticks": make_ticks(spark)}
    assert tables["kline_pulls"].schema == PULLS_SCHEMA and tables["ticks"].schema == TICKS_SCHEMA
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_store_scans(spark, data):
    assert rows(store.drop_incomplete_bars(spark, data), "symbol", "trade_date") == [("A", day(1)), ("A", day(2)), ("A", day(2)), ("A", day(3))]
    assert rows(store.number_bars(spark, data), "symbol", "trade_date", "bar_index") == [
        ("A", day(1), 0), ("A", day(2), 1), ("A", day(3), 2), ("B", day(1), 0)]
    assert rows(store.latest_n_bars(spark, data, 2), "symbol", "trade_date", "rank") == [("A", day(2), 2), ("A", day(3), 1), ("B", day(1), 1)]


def test_store_quality_counts_in_one_scan(spark, data):
    report = store.store_quality_report(spark, data)
    assert rows(report) == [("A", 5, 1, 1, 1, 1, 0, 1, day(1), day(3), 1), ("B", 1, 0, 0, 0, 0, 1, 1, day(1), day(1), 1)]
    plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1


def test_refresh_audits(spark, data):
    assert rows(store.new_instruments(spark, data)) == [("C", "EX", "fresh", day(4), 1)]
    assert rows(store.absent_from_batch(spark, data)) == [("B", day(1), True)]
    assert rows(store.refresh_counts(spark, data)) == [(2, 3, 1, 1, 3)]
    assert rows(store.store_changes(spark, data)) == [
        ("A", day(2), "revised", 2.0, 2.5, 1.0, 2.0), ("A", day(4), "added", None, 4.0, None, 1.0), ("C", day(4), "added", None, 7.0, None, 1.0)]


def test_label_and_revision_audits(spark, data):
    assert rows(store.stale_store_labels(spark, data)) == [("B", "EX", "old name", "EX", "new name", 1)]
    assert rows(feed.pull_revision_report(spark, data)) == [("A", stamp(2), 2, 2, 1, 2, 1.0, 2.0)]
    assert [r["symbol"] for r in feed.catalog_renames(spark, data).collect()] == ["A"]


def test_tick_audit_and_refresh(spark, data):
    assert rows(ticks.tick_quality_report(spark, data)) == [
        ("A", day(1), 5, 4, 1, 1, 1, 4, 3599.0), ("A", day(2), 1, 1, 0, 0, 0, 0, -54000.0),
        ("B", dt.date(2023, 12, 31), 1, 1, 0, 0, 0, 1, 36000.0)]
    refreshed = store.refresh_from_ticks(spark, data).filter("trade_date is not null")
    assert rows(refreshed, "symbol", "trade_date", "open", "close", "volume") == [
        ("A", day(1), 10.0, 11.0, 5.0), ("A", day(2), 9.0, 9.0, 1.0), ("A", day(3), 3.0, 3.0, 0.0),
        ("B", dt.date(2023, 12, 31), 50.0, 50.0, 5.0), ("B", day(1), 5.0, 5.0, None)]


def test_trades_of_the_worked_ledger(spark):
    found = {r["trade_start"].day: r for r in trade_results(ledger_of(spark, REVERSALS)).collect()}
    assert {d: (r["side"], r["entry_price"], r["lots"], r["exit_price"], r["liquidated"]) for d, r in found.items()} == {
        5: (1, 104.0, 96.0, 97.0, False), 8: (-1, 97.0, 103.0, 99.0, False), 10: (1, 99.0, 101.0, None, False)}
    assert found[5]["exit_net_value"] == pytest.approx(93087.04, abs=0.01) and found[10]["exit_net_value"] is None


def test_liquidated_trades(spark):
    sides = [(99, 100, 98, 99, 0), (99, 101, 99, 101, 1), (101, 101, 97, 100, 1), (100, 103, 100, 102, 1), (101, 101, 99, 100, -1)]
    held = spark.createDataFrame([("X", day(i + 1), *map(float, r[:4]), r[4]) for i, r in enumerate(sides)], BAR_DDL + ", side int")
    events = liquidation_events(equity_ledger(held, TERMS.with_(invest_ratio=0.5)))
    assert rows(events, "trade_start", "side", "liquidation_date", "bars_zeroed") == [(day(2), 1, day(3), 2)]
