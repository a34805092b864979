"""Store merge, refresh job, snapshot, replay resume, catalog parsing and feed cleaning."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from barline.functions.dates import parse_iso_date, parse_ok
from barline.functions.time import epoch_ns_to_local, epoch_ns_to_time_of_day, epoch_ns_to_trade_date
from barline.operators.bars import drop_zero_volume
from barline.operators.store import clean_pull_batches, upsert_bars
from barline.plans import store as store_jobs
from barline.schema import BAR_COLUMNS, CATALOG_DOCS_SCHEMA, PULLS_SCHEMA
from barline.sources.catalog import catalog_entries, flatten_catalog, label_contracts, known_contracts, \
    malformed_catalog_docs
from barline.sources.store_io import snapshot_store, write_partitioned

BAR_DDL = ("trade_date date, exchange string, name string, symbol string, open double, high double, "
           "low double, close double, volume double")


def bar(day, symbol="A", close=1.0, volume=1.0, date=True):
    return (dt.date(2024, 1, day) if date else None, "EX", "name", symbol, close, close, close, close, volume)


def _sortable(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def as_set(df, columns=BAR_COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=_sortable)


def test_upsert_revises_appends_and_keeps(spark):
    history = spark.createDataFrame([bar(1), bar(2), bar(3), bar(3), bar(1, "B"), bar(9, "A", date=False)], BAR_DDL)
    batch = spark.createDataFrame([bar(3, close=30.0), bar(4, close=None), bar(1, "C")], BAR_DDL)
    out = upsert_bars(history, batch)
    rows = {(r["symbol"], r["trade_date"]): r for r in out.collect()}
    assert len(rows) == out.count() == 7
    assert rows[("A", dt.date(2024, 1, 3))]["close"] == 30.0
    assert rows[("A", dt.date(2024, 1, 4))]["close"] is None
    assert ("B", dt.date(2024, 1, 1)) in rows and ("C", dt.date(2024, 1, 1)) in rows
    assert ("A", None) in rows
    assert as_set(upsert_bars(out, batch)) == as_set(out)


def test_volume_filter_keeps_missing(spark):
    df = spark.createDataFrame([(5.0,), (0.0,), (None,), (float("nan"),)], "volume double")
    assert sorted(str(r[0]) for r in drop_zero_volume(df).collect()) == ["5.0", "None", "nan"]


def test_time_functions_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1711296000000000000,), (1711324799999999999,), (-1,)], "datetime long")
    cols = [epoch_ns_to_local("datetime").alias("t"), epoch_ns_to_time_of_day("datetime").alias("h"),
            epoch_ns_to_trade_date("datetime").alias("d")]
    utc = df.select(*cols).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = df.select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert utc[0]["t"] == dt.datetime(2024, 3, 25, 0, 0) and utc[0]["h"] == "00:00:00"
    assert utc[0]["d"] == dt.date(2024, 3, 25)
    assert utc[1]["h"] == "07:59:59" and utc[1]["t"].microsecond == 999999
    assert utc[2]["d"] == dt.date(1970, 1, 1) and utc[2]["h"] == "07:59:59"


def test_lenient_dates(spark):
    df = spark.createDataFrame([("2024-06-28",), ("2023-02-30",), ("x",), ("2024/06/28",), ("",), (None,),
                                ("2024-6-28",), (" 2024-06-28",)], "s string")
    out = df.select(parse_iso_date(F.col("s")).alias("d"), parse_ok(F.col("s")).alias("ok")).collect()
    assert out[0]["d"] == dt.date(2024, 6, 28) and out[0]["ok"]
    assert all(r["d"] is None for r in out[1:])
    assert [r["ok"] for r in out[1:]] == [False, False, False, False, True, False, False]


def docs(spark, bodies):
    rows = [(i + 1, dt.datetime(2024, 1, 1 + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, CATALOG_DOCS_SCHEMA)


def test_catalog_latest_document_wins_and_malformed_are_skipped(spark):
    # Catalog documents and codes are made up for the test; the last three bodies are deliberately broken.
    old = json.dumps({"EX1": {"Old name": "K.a", "Gone": "K.g"}, "EX2": {}})
    new = json.dumps({"EX1": {"New name": "K.a", "No code": None}, "EX3": {"Other": "K.B "}}, indent=2)
    bad = ["not json", json.dumps({"EX": "flat"}), json.dumps([1, 2])]
    d = docs(spark, [old, new, *bad])
    cat = {r["symbol"]: r for r in flatten_catalog(d).collect()}
    assert set(cat) == {"K.a", "K.g", "K.B "}
    assert cat["K.a"]["name"] == "New name" and cat["K.a"]["doc_id"] == 2
    assert cat["K.g"]["exchange"] == "EX1"
    assert sorted(r["doc_id"] for r in malformed_catalog_docs(d).collect()) == [3, 4, 5]
    older = docs(spark, [old])
    again = flatten_catalog(d.unionByName(older.withColumn("doc_id", F.lit(0).cast("long"))
                                          .withColumn("published_at", F.lit(dt.datetime(2000, 1, 1)))))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in flatten_catalog(d).collect())
    assert catalog_entries(d).count() == 4


def test_labels_and_known_contracts_are_exact(spark):
    cat = spark.createDataFrame([("K.a", "EX", "n")], "symbol string, exchange string, name string")
    feed = spark.createDataFrame([("K.a",), ("K.A",), ("x",)], "symbol string")
    labelled = {r["symbol"]: r["exchange"] for r in label_contracts(feed, cat).collect()}
    assert labelled == {"K.a": "EX", "K.A": None, "x": None}
    assert [r["symbol"] for r in known_contracts(feed, cat).collect()] == ["K.a"]


def pulls(spark, rows):
    # Vendor pull rows made up for the test.
    base = dt.datetime(2024, 1, 10)
    full = [(p, base + dt.timedelta(hours=p), i, ns, sym, c, c, c, c, v, 1.0, 1.0, 86400)
            for i, (p, ns, sym, c, v) in enumerate(rows)]
    return spark.createDataFrame(full, PULLS_SCHEMA)


DAY = 86_400_000_000_000
LOCAL_MIDNIGHT = 1704038400000000000 - 8 * 3600 * 1_000_000_000


def test_clean_batches_top_n_before_volume_filter(spark):
    cat = spark.createDataFrame([("K.a", "EX", "n")], "symbol string, exchange string, name string")
    rows = [(1, LOCAL_MIDNIGHT + d * DAY, "K.a", 10.0 + d, 0.0 if d == 4 else 1.0) for d in range(5)]
    rows += [(1, LOCAL_MIDNIGHT + 3 * DAY, "K.a", 13.0, 1.0)]
    rows += [(1, LOCAL_MIDNIGHT, "K.z", 1.0, 1.0), (2, LOCAL_MIDNIGHT, "K.a", float("nan"), float("nan"))]
    out = clean_pull_batches(pulls(spark, rows), cat, bars_per_instrument=3).collect()
    got = sorted((r["pull_id"], r["trade_date"].day, r["close"], r["volume"]) for r in out)
    assert got == [(1, 2, 12.0, 1.0), (1, 3, 13.0, 1.0), (2, 31, None, None)]


def test_refresh_job_snapshot_and_idempotence(spark, tmp_path):
    history = spark.createDataFrame([bar(1), bar(2), bar(2), bar(1, "B")], BAR_DDL)
    batch = spark.createDataFrame([bar(2, close=20.0), bar(3), bar(1, "C")], BAR_DDL)
    store_path, staged = str(tmp_path / "latest"), str(tmp_path / "temp")
    store_jobs.import_store(spark, history, store_path)
    result = store_jobs.refresh_store(spark, store_path, staged, batch)
    assert (result.staged, result.updated) == (2, 3)
    after = as_set(store_jobs.read_store(spark, store_path))
    assert after == as_set(upsert_bars(history, batch))
    assert as_set(store_jobs.read_store(spark, store_path, result.previous)) == as_set(upsert_bars(history, history.limit(0)))
    store_jobs.refresh_store(spark, store_path, staged, batch)
    assert as_set(store_jobs.read_store(spark, store_path)) == after
    written = os.path.join(store_path, "bars", f"written={os.path.basename(result.version)}")
    assert {p for p in os.listdir(written) if p.startswith("symbol=")} == {"symbol=A", "symbol=C"}
    assert any(f.endswith(".zstd.parquet") for f in os.listdir(os.path.join(written, "symbol=A")))


def test_refresh_stops_when_snapshot_fails(spark, tmp_path):
    batch = spark.createDataFrame([bar(1)], BAR_DDL)
    with pytest.raises(FileNotFoundError):
        store_jobs.refresh_store(spark, str(tmp_path / "missing"), str(tmp_path / "t"), batch)
    assert not os.path.exists(tmp_path / "t")


def test_snapshot_replaces_earlier_copy(spark, tmp_path):
    src = str(tmp_path / "src")
    write_partitioned(spark.createDataFrame([bar(1), bar(1)], BAR_DDL), src, dynamic=False)
    dst = str(tmp_path / "snap")
    snapshot_store(spark, src, dst)
    snapshot_store(spark, src, dst)
    assert spark.read.parquet(dst).count() == 2


def test_replay_resumes_after_a_stop(spark, sf_small, tmp_path):
    full = store_jobs.replay_bar_store(spark, sf_small, state_dir=str(tmp_path / "once"))
    stepped_dir = str(tmp_path / "steps")
    hist = store_jobs.history(spark, sf_small)
    p = store_jobs.pulls(spark, sf_small)
    cat = store_jobs.catalog(spark, sf_small)
    store_jobs.replay_store(spark, hist, p, cat, stepped_dir, max_pulls=5)
    store_jobs.replay_store(spark, hist, p, cat, stepped_dir, max_pulls=5)
    resumed = store_jobs.replay_bar_store(spark, sf_small, state_dir=stepped_dir)
    cols = [*BAR_COLUMNS, "pull_id"]
    assert as_set(resumed, cols) == as_set(full, cols)
    again = store_jobs.replay_bar_store(spark, sf_small, state_dir=stepped_dir)
    assert again.count() == full.count()


def test_chinese_named_store_round_trip(spark, tmp_path):
    from barline.sources.tables import read_bar_store, with_chinese_names
    bars = spark.createDataFrame([bar(1), bar(2, close=float("nan"))], BAR_DDL)
    path = str(tmp_path / "cn")
    with_chinese_names(bars).write.parquet(path)
    assert spark.read.parquet(path).columns[0] == "交易日期"
    back = read_bar_store(spark, path, chinese_names=True)
    assert back.columns == BAR_COLUMNS
    assert sorted(r["close"] is None for r in back.collect()) == [False, True]


def test_format_dates_renders_every_date_column(spark):
    from barline.functions.text import format_dates
    df = spark.createDataFrame([(dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4), 1)], "d date, t timestamp, n int")
    row = format_dates(df).first()
    assert (row["d"], row["t"], row["n"]) == ("2024-01-02", "2024-01-02", 1)


def test_refresh_refuses_overlapping_folders(spark, tmp_path):
    batch = spark.createDataFrame([bar(1)], BAR_DDL)
    store_path = str(tmp_path / "latest")
    store_jobs.import_store(spark, batch, store_path)
    with pytest.raises(ValueError, match="separate"):
        store_jobs.refresh_store(spark, store_path, store_path + "/staged", batch)
    with pytest.raises(ValueError, match="separate"):
        snapshot_store(spark, store_path, store_path)
    assert store_jobs.read_store(spark, store_path).count() == 1
