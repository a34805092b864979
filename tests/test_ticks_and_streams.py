"""Tick bars against a brute-force computation, and stream restarts."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from barline.operators.ticks import daily_bars_from_ticks, dedup_ticks, interval_bars_from_ticks
from barline.plans import backtest
from barline.schema import TICKS_SCHEMA
from barline.streaming import cross_alerts, tick_bars

NS = 1_000_000_000
T0 = 1704067200 * NS  # 2024-01-01 00:00 UTC, 08:00 local


def make_ticks(spark):
    # Ticks made up for the test: a re-delivered copy, an unpriced tick, a zero quantity and a
    # tick before local midnight.
    rows = [
        (1, "A", T0 + 5 * NS, 10.0, 2), (2, "A", T0 + 5 * NS, 12.0, 0), (3, "A", T0 + 70 * NS, 11.0, 3),
        (3, "A", T0 + 70 * NS, 11.0, 3), (4, "A", T0 + 1 * NS, None, 4), (5, "A", T0 + 16 * 3600 * NS, 9.0, 1),
        (6, "B", T0 - 9 * 3600 * NS, 50.0, 5),
    ]
    recv = dt.datetime(2024, 1, 1, 1, 0, 0)
    return spark.createDataFrame([(*r, recv) for r in rows], TICKS_SCHEMA)


def brute_force_bars(rows, bucket):
    groups = collections.defaultdict(dict)
    for tick_id, sym, ns, price, qty, _ in rows:
        if price is not None:
            groups[(sym, bucket(ns))][tick_id] = (ns, tick_id, price, qty)
    out = {}
    for key, ticks in groups.items():
        ordered = sorted(ticks.values())
        prices = [t[2] for t in ordered]
        out[key] = (ordered[0][2], max(prices), min(prices), ordered[-1][2], float(sum(t[3] for t in ordered)),
                    len(ordered))
    return out


def local_day(ns):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=(ns + 8 * 3600 * NS) // 1000)).date()


def test_daily_and_minute_bars_match_brute_force(spark):
    ticks = make_ticks(spark)
    rows = [tuple(r) for r in ticks.collect()]
    got = {(r["symbol"], r["trade_date"]): tuple(r)[2:] for r in daily_bars_from_ticks(ticks).collect()}
    assert got == brute_force_bars(rows, local_day)
    assert got[("A", dt.date(2024, 1, 1))][0] == 10.0
    assert ("A", dt.date(2024, 1, 2)) in got and ("B", dt.date(2023, 12, 31)) in got

    def minute(ns):
        return dt.datetime(1970, 1, 1) + dt.timedelta(minutes=(ns + 8 * 3600 * NS) // (60 * NS))
    mins = {(r["symbol"], r["bar_start"]): tuple(r)[2:] for r in interval_bars_from_ticks(ticks, 60).collect()}
    assert mins == brute_force_bars(rows, minute)


def test_dedup_ticks_partitions_ids(spark):
    priced, unpriced = dedup_ticks(make_ticks(spark))
    p = [r["tick_id"] for r in priced.collect()]
    u = [r["tick_id"] for r in unpriced.collect()]
    assert sorted(p + u) == [1, 2, 3, 4, 5, 6] and len(set(p) & set(u)) == 0


def split_table(src, folder, name, parts, sort_by=None, reverse=False):
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_tick_stream_newest_first_with_restart_matches_batch(spark, sf_small, tmp_path):
    src = str(tmp_path / "landed")
    split_table(os.path.join(sf_small, "ticks.parquet"), src, "ticks", 4, sort_by="datetime", reverse=True)
    state = str(tmp_path / "state")
    q = tick_bars.run_tick_bars(spark, src, state, max_files_per_trigger=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    tick_bars.run_tick_bars(spark, src, state, max_files_per_trigger=1)
    streamed = sorted(tuple(r) for r in tick_bars.current_bars(spark, state).collect())
    batch = sorted(tuple(r) for r in daily_bars_from_ticks(spark.read.schema(TICKS_SCHEMA).parquet(
        os.path.join(sf_small, "ticks.parquet"))).collect())
    assert streamed == batch


def test_alert_stream_out_of_order_matches_batch(spark, sf_small, tmp_path):
    src = str(tmp_path / "landed")
    split_table(os.path.join(sf_small, "bar_store.parquet"), src, "bar_store", 5, sort_by="trade_date", reverse=True)
    state = str(tmp_path / "state")
    cross_alerts.run_cross_alerts(spark, src, state, max_files_per_trigger=2)
    cross_alerts.run_cross_alerts(spark, src, state, max_files_per_trigger=2)
    got = sorted(tuple(r) for r in cross_alerts.current_alerts(spark, state).collect())
    want = sorted(tuple(r) for r in backtest.ma_cross_dates(spark, sf_small).collect())
    assert got == want


def land_in_parts(src, folder, name):
    """Store a table as a folder of part files, as Spark writes it."""
    split_table(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"), "part", 3)


def test_alert_stream_reads_a_table_in_parts(spark, sf_small, tmp_path):
    land_in_parts(sf_small, str(tmp_path), "bar_store")
    streamed = sorted(tuple(r) for r in cross_alerts.stream_cross_alerts(spark, str(tmp_path)).collect())
    assert streamed and streamed == sorted(tuple(r) for r in backtest.ma_cross_dates(spark, sf_small).collect())


def test_a_repeated_micro_batch_changes_no_bar(spark, tmp_path):
    from barline.streaming.tick_bars import add_ticks, current_bars
    ticks, state = make_ticks(spark), str(tmp_path / "state")
    add_ticks(spark, ticks.filter("tick_id > 3"), state)
    add_ticks(spark, ticks.filter("tick_id <= 3"), state)
    add_ticks(spark, ticks.filter("tick_id <= 3"), state)
    expected = daily_bars_from_ticks(ticks).collect()
    assert sorted(map(tuple, current_bars(spark, state).collect())) == sorted(map(tuple, expected))


def test_a_day_in_many_micro_batches_reads_only_the_ids_it_needs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tick_bars, "IDS_PER_RANGE", 10)
    recv, state = dt.datetime(2024, 1, 1, 1), str(tmp_path / "state")
    ticks = [(i, "AB"[i % 2], T0 + i * NS, 10.0 + i % 7, 1, recv) for i in range(60)]
    for start in range(0, 60, 15):  # each part sends five ticks of the part before again
        part = spark.createDataFrame(ticks[max(start - 5, 0):start + 15], TICKS_SCHEMA)
        known = tick_bars.landed_ids(spark, state, part.selectExpr("tick_id div 10 as id_range"), "next")
        assert known.count() <= 20 and known.select("tick_id").distinct().count() <= 15
        tick_bars.add_ticks(spark, part, state, str(start))
        tick_bars.add_ticks(spark, part, state, str(start))
    whole = daily_bars_from_ticks(spark.createDataFrame(ticks, TICKS_SCHEMA))
    assert sorted(map(tuple, tick_bars.current_bars(spark, state).collect())) == sorted(map(tuple, whole.collect()))


def test_pull_stream_out_of_order_and_split_pulls_match_replay(spark, sf_small, tmp_path):
    from barline.plans import store as store_jobs
    from barline.streaming import pull_refresh
    src = str(tmp_path / "landed")
    # Newest pulls land first, and 7 files cut through pulls, so one pull spans micro-batches.
    split_table(os.path.join(sf_small, "kline_pulls.parquet"), src, "kline_pulls", 7, sort_by="pull_id",
                reverse=True)
    state = str(tmp_path / "state")
    hist = store_jobs.history(spark, sf_small)
    cat = store_jobs.catalog(spark, sf_small)
    pull_refresh.run_pull_refresh(spark, src, state, hist, cat, max_files_per_trigger=2)
    streamed = pull_refresh.current_store(spark, state, hist)
    replayed = store_jobs.replay_bar_store(spark, sf_small, state_dir=str(tmp_path / "replay"))
    cols = ["trade_date", "exchange", "name", "symbol", "open", "high", "low", "close", "volume", "pull_id"]

    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()),
                      key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))
    assert rows(streamed) == rows(replayed)


def test_five_minute_bars_match_brute_force(spark):
    ticks = make_ticks(spark)
    rows = [tuple(r) for r in ticks.collect()]

    def five_minutes(ns):
        return dt.datetime(1970, 1, 1) + dt.timedelta(minutes=5 * ((ns + 8 * 3600 * NS) // (300 * NS)))
    got = {(r["symbol"], r["bar_start"]): tuple(r)[2:] for r in interval_bars_from_ticks(ticks, 300).collect()}
    assert got == brute_force_bars(rows, five_minutes)


def test_tick_stream_reads_a_table_in_parts(spark, sf_small, tmp_path):
    land_in_parts(sf_small, str(tmp_path), "ticks")
    streamed = sorted(tuple(r) for r in tick_bars.stream_ticks_to_daily_bars(spark, str(tmp_path)).collect())
    batch = daily_bars_from_ticks(spark.read.schema(TICKS_SCHEMA).parquet(os.path.join(sf_small, "ticks.parquet")))
    assert streamed and streamed == sorted(tuple(r) for r in batch.collect())


def test_late_ticks_in_parts_follow_the_feed_whatever_the_dates_of_the_files(spark, tmp_path):
    recv = dt.datetime(2024, 1, 1, 1)
    # Ticks made up for the test: the late table sends tick 1 again with another price, and a missed tick.
    feed = [(1, "A", T0, 10.0, 2, recv), (2, "B", T0, 20.0, 1, recv)]
    late = [(1, "A", T0, 99.0, 2, recv), (3, "B", T0 + NS, 21.0, 4, recv)]
    spark.createDataFrame(late, TICKS_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/late_ticks.parquet")
    spark.createDataFrame(feed, TICKS_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/ticks.parquet")
    day = dt.date(2024, 1, 1)
    assert [tuple(r) for r in tick_bars.stream_late_ticks(spark, str(tmp_path)).collect()] == [
        ("B", day, "revised", 20.0, 21.0, 20.0, 21.0, 5.0, 2, 20.0, 1.0)]
