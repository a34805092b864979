"""Refreshes and replays that are stopped, split or out of order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barline.functions.time import day_start_ns
from barline.plans import store
from barline.schema import BAR_STORE_SCHEMA, CATALOG_DOCS_SCHEMA, PULLS_SCHEMA
from barline.sources import versions
from barline.sources.catalog import flatten_catalog
from barline.streaming import cross_alerts, pull_refresh

DAY = dt.date(2024, 1, 1)


def bars(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(d), "X", "n", s, c, c, c, c, 1.0) for s, d, c in rows], BAR_STORE_SCHEMA)


def everything(df):
    return sorted(map(str, df.collect()))


def test_a_refresh_stopped_while_writing_leaves_a_whole_store(spark, tmp_path, monkeypatch):
    path, staged = str(tmp_path / "store"), str(tmp_path / "staged")
    store.import_store(spark, bars(spark, [("A", 1, 1.0), ("A", 2, 2.0), ("B", 1, 1.0)]), path)
    before, batch = everything(store.read_store(spark, path)), bars(spark, [("A", 2, 9.0), ("A", 3, 3.0)])
    whole = versions.write_table

    def stop(rows, to, mode="overwrite"):
        os.makedirs(f"{to}/_temporary")
        raise KeyboardInterrupt

    monkeypatch.setattr(versions, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        store.refresh_store(spark, path, staged, batch)
    monkeypatch.setattr(versions, "write_table", whole)
    assert everything(store.read_store(spark, path)) == before
    result = store.refresh_store(spark, path, staged, batch)
    assert {(r.symbol, r.close) for r in store.read_store(spark, path).collect()} == {("A", 1.0), ("A", 9.0), ("A", 3.0), ("B", 1.0)}
    assert everything(store.read_store(spark, path, result.previous)) == before


def test_versions_write_only_what_changed_and_stay_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MOST_LAYERS", 3)
    path, staged = str(tmp_path / "store"), str(tmp_path / "staged")
    store.import_store(spark, bars(spark, [("A", d, 0.0) for d in range(40)] + [("B", 1, 1.0)]), path)
    expected = {d: 0.0 for d in range(40)}
    for turn in range(1, 5):
        result = store.refresh_store(spark, path, staged, bars(spark, [("A", 30 + turn, float(turn))]))
        expected[30 + turn] = float(turn)
        written = spark.read.parquet(f"{path}/bars/written={os.path.basename(result.version)}").count()
        assert written == max(10 - turn, 1) or turn == 3 and written == len(expected)
        assert {(r.trade_date - DAY).days: r.close for r in store.read_store(spark, path).filter("symbol = 'A'").collect()} == expected


def pull(spark, rows):
    """Vendor rows made up for the test: (pull, symbol, day, close), each pull fetched in the order of its number."""
    now = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(p, now + dt.timedelta(p), d, day_start_ns(DAY + dt.timedelta(d)), s, c, c, c, c, 1.0, 0.0, 0.0, 86400)
                                  for p, s, d, c in rows], PULLS_SCHEMA)


@pytest.fixture
def split_pulls(spark):
    """A history, two pulls, and the same pulls in three parts: the last part pushes the second pull's oldest days out of its newest twenty."""
    history = bars(spark, [(s, d, 0.5) for s in ("000001", "000002") for d in range(6)])
    first = [(1, "000001", d, 1.0) for d in range(2, 10)] + [(1, "000002", 3, 1.0)]
    early, late = [(2, "000001", d, 2.0) for d in range(0, 12)], [(2, "000001", d, 2.5) for d in range(12, 26)] + [(2, "000002", 4, 2.0)]
    catalog = flatten_catalog(spark.createDataFrame([(1, dt.datetime(2024, 1, 1), '{"X": {"one": "000001", "two": "000002"}}')], CATALOG_DOCS_SCHEMA))
    return history, catalog, [first, early, late]


def test_a_pull_that_lands_in_parts_ends_as_if_whole(spark, split_pulls, tmp_path):
    history, catalog, parts = split_pulls
    fresh = store.replay_store(spark, history, pull(spark, sum(parts, [])), catalog, str(tmp_path / "fresh"))
    by_day = {(r.symbol, (r.trade_date - DAY).days): (r.close, r.pull_id) for r in fresh.collect()}
    assert by_day["000001", 0] == (0.5, None) and by_day["000001", 5] == (1.0, 1) and by_day["000001", 6] == (2.0, 2)
    for number, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        landed = []
        for part in order:
            landed += parts[part]
            out = store.replay_store(spark, history, pull(spark, landed), catalog, str(tmp_path / f"parts{number}"))
        assert everything(out) == everything(fresh)
    count = len(versions.versions(spark, str(tmp_path / "parts0")))
    store.replay_store(spark, history, pull(spark, landed), catalog, str(tmp_path / "parts0"))
    assert len(versions.versions(spark, str(tmp_path / "parts0"))) == count  # nothing pending, nothing written


def test_pull_stream_merges_parts_of_digit_codes_into_its_store(spark, split_pulls, tmp_path):
    history, catalog, parts = split_pulls
    fresh = store.replay_store(spark, history, pull(spark, sum(parts, [])), catalog, str(tmp_path / "fresh"))
    state = str(tmp_path / "state")
    assert pull_refresh.current_store(spark, state, history).count() == 12
    for number, part in enumerate([2, 0, 1]):
        pull_refresh.merge_batch(spark, pull(spark, parts[part]), number, state, history, catalog)
        if part == 0:  # a micro-batch that runs twice
            pull_refresh.merge_batch(spark, pull(spark, parts[part]), number, state, history, catalog)
    assert everything(pull_refresh.current_store(spark, state, history)) == everything(fresh)


def test_alert_stream_takes_codes_of_digits(spark, tmp_path):
    source, state = str(tmp_path / "bars"), str(tmp_path / "state")
    closes = [1.0] * 59 + [0.5, 2.0, 0.5]
    bars(spark, [("000001", d, c) for d, c in enumerate(closes)]).coalesce(1).write.parquet(source)
    cross_alerts.run_cross_alerts(spark, source, state, file_glob="*.parquet")
    found = cross_alerts.current_alerts(spark, state).orderBy("trade_date").collect()
    assert [(r.symbol, r.direction) for r in found] == [("000001", 1), ("000001", -1)]


def test_late_pull_report_is_the_same_when_asked_again(spark, sf_small, tmp_path):
    state = str(tmp_path / "late")
    first = everything(store.late_pull_corrections(spark, sf_small, state))
    assert first and everything(store.late_pull_corrections(spark, sf_small, state)) == first
    assert store.replayed_store(spark, state).filter(F.col("pull_id").isNotNull()).count() > 0


def test_a_withdrawn_pull_leaves_the_store_and_stays_out(spark, split_pulls, tmp_path):
    history, catalog, parts = split_pulls
    whole, state = pull(spark, sum(parts, [])), str(tmp_path / "state")
    store.replay_store(spark, history, whole, catalog, state)
    before, after = store.take_pull_out(spark, history, whole, catalog, state, 2)
    without = everything(store.replay_store(spark, history, pull(spark, parts[0]), catalog, str(tmp_path / "without")))
    assert everything(store.replayed_store(spark, state)) == without
    assert everything(store.replay_store(spark, history, whole, catalog, state)) == without
    assert store.take_pull_out(spark, history, whole, catalog, state, 2) == (before, after)


def test_withdrawal_lists_what_it_removes_and_turns_back(spark, sf_small, tmp_path):
    state = str(tmp_path / "state")
    found = {(r.symbol, r.trade_date): r for r in store.withdraw_pull(spark, sf_small, state_dir=state).collect()}
    old, new = ({(r.symbol, r.trade_date): r for r in store.read_store(spark, state, v).collect() if r.trade_date}
                for v in versions.versions(spark, state))
    assert set(found) == {k for k, r in old.items() if new.get(k) != r} and found
    assert all((r.change == "removed") == (k not in new) and r.old_close == old[k].close for k, r in found.items())


def test_chosen_days_report_what_they_miss(spark, sf_small, tmp_path):
    found = {r.symbol: r for r in store.refresh_chosen_days(spark, sf_small, 3, str(tmp_path / "few")).collect()}
    few = {(r.symbol, r.trade_date) for r in store.read_store(spark, str(tmp_path / "few" / "latest")).collect()}
    held = {(r.symbol, r.trade_date) for r in store.history(spark, sf_small).collect()}
    usual = {(r.symbol, r.trade_date) for r in store.newest_batch(spark, sf_small).collect()}
    assert set(found) == {s for s, _ in usual} and any(r.missed for r in found.values())
    for symbol, r in found.items():
        days = {k for k in usual if k[0] == symbol}
        assert (r.added, r.missed) == (len(days & few - held), len(days - few)) and (r.missed == 0) == (r.days_needed <= 3)
