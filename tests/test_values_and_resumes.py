"""Unusual values, and replays that stop or meet late pulls."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barline.operators.indicators import indicators
from barline.operators.metrics import _decimal_text
from barline.operators.store import upsert_bars
from barline.plans import store
from barline.schema import BAR_STORE_SCHEMA
from barline.sources.catalog import flatten_catalog, malformed_catalog_docs
from barline.sources.store_io import snapshot_store


def bars(spark, rows):
    return spark.createDataFrame([(dt.date(2024, 1, d), "X", "n", s, c, c, c, c, 1.0) for s, d, c in rows], BAR_STORE_SCHEMA)


def everything(df):
    return sorted(map(str, df.collect()))


def test_codes_of_digits_stay_text(spark, tmp_path):
    path = str(tmp_path / "latest")
    store.import_store(spark, bars(spark, [("000001", 2, 1.0), ("000002", 2, 2.0)]), path)
    batch = bars(spark, [("000001", 2, 5.0), ("000001", 3, 6.0)])
    result = store.refresh_store(spark, path, str(tmp_path / "staged"), batch)
    found = {(r.symbol, r.trade_date.day): r.close for r in store.read_store(spark, path).collect()}
    assert found == {("000001", 2): 5.0, ("000001", 3): 6.0, ("000002", 2): 2.0} and store.read_store(spark, path).count() == 3
    assert (result.staged, result.updated) == (1, 2)
    before = {(r.symbol, r.trade_date.day): r.close for r in store.read_store(spark, path, result.previous).collect()}
    assert before == {("000001", 2): 1.0, ("000002", 2): 2.0}


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "latest")
    store.import_store(spark, bars(spark, [("A", 2, 1.0)]), path)
    result = store.refresh_store(spark, path, str(tmp_path / "staged"), bars(spark, []))
    assert (result.staged, result.updated, store.read_store(spark, path).count()) == (0, 1, 1)
    store.read_store(spark, path).write.parquet(str(tmp_path / "plain"))
    assert snapshot_store(spark, str(tmp_path / "plain"), str(tmp_path / "again")).count() == 1


def test_upsert_takes_the_batch_row_whole(spark):
    history = bars(spark, [("A", 2, 9.0), ("A", 2, 9.0), ("A", 3, 3.0)])
    batch = bars(spark, [("A", 2, 1.0)]).withColumn("volume", F.lit(None).cast("double"))
    found = {(r.trade_date.day, r.close, r.volume) for r in upsert_bars(history, batch).collect()}
    assert found == {(2, 1.0, None), (3, 3.0, 1.0)}


def test_replay_applies_a_pull_that_lands_late(spark, sf_small, tmp_path):
    history, catalog, pulls = (f(spark, sf_small) for f in (store.history, store.catalog, store.pulls))
    oldest = pulls.agg(F.min("pull_id")).first()[0]
    state = str(tmp_path / "late")
    store.replay_store(spark, history, pulls.filter(F.col("pull_id") != oldest), catalog, state)
    resumed = store.replay_store(spark, history, pulls, catalog, state)
    assert everything(resumed) == everything(store.replay_store(spark, history, pulls, catalog, str(tmp_path / "fresh")))


def test_replay_repeats_a_step_stopped_before_its_record_was_complete(spark, sf_small, tmp_path):
    history, catalog, pulls = (f(spark, sf_small) for f in (store.history, store.catalog, store.pulls))
    state = str(tmp_path / "stopped")
    store.replay_store(spark, history, pulls, catalog, state, max_pulls=3)
    os.makedirs(f"{state}/versions/main/00000002-half/manifest")  # a manifest that was begun, and bars half written
    os.makedirs(f"{state}/bars/written=00000002-half/symbol=half")
    resumed = store.replay_bar_store(spark, sf_small, state_dir=state, pulls_per_step=9)
    assert everything(resumed) == everything(store.replay_bar_store(spark, sf_small, state_dir=str(tmp_path / "whole")))


def test_averages_keep_nine_decimals_and_refuse_huge_closes(spark):
    small = indicators(bars(spark, [("A", 1, 1e-9), ("A", 2, 3e-9), ("A", 3, 5e-9)]), [2]).orderBy("trade_date")
    assert [r.ma2 for r in small.collect()] == [None, pytest.approx(2e-9), pytest.approx(4e-9)]
    with pytest.raises(Exception, match="too large"):
        indicators(bars(spark, [("A", 1, 1e29)]), [2]).collect()


def test_large_numbers_print_in_full(spark):
    values = spark.createDataFrame([(1e33,), (1.005,), (None,), (float("nan"),)], "x double").select(_decimal_text(F.col("x"), 2))
    assert [r[0] for r in values.collect()] == ["1" + "0" * 33 + ".00", "1.01", None, None]


def test_malformed_catalog_bodies_are_reported(spark):
    now = dt.datetime(2024, 1, 1)
    bodies = ['{"X": {"one": "a1"}}', '{"X": {"one": "b1"}} trailing', "{'X': {'one': 'c1'}}", '{"X": {"one": {"x": 1}}}',
              '{"X": {"one": "d1"}}, {"X": {}}', '{"X": {}}', "[]", None]
    docs = spark.createDataFrame([(i, now, b) for i, b in enumerate(bodies)], "doc_id long, published_at timestamp, body string")
    assert [r.symbol for r in flatten_catalog(docs).collect()] == ["a1"]
    assert sorted(r.doc_id for r in malformed_catalog_docs(docs).collect()) == [1, 2, 3, 4, 6, 7]
