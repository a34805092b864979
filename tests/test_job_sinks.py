"""The writes each job must make: staged batches, quarantines, reports and the store layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barline.plans import feed, runs, store, ticks
from barline.sources.versions import versions


def test_cleaned_batches_are_staged_by_symbol(spark, sf_small, tmp_path):
    path = str(tmp_path / "staged")
    out = feed.clean_kline_batches(spark, sf_small, staged_path=path)
    folders = {d for d in os.listdir(path) if d.startswith("symbol=")}
    assert folders and len(folders) == out.select("symbol").distinct().count()


def test_unpriced_ticks_are_quarantined(spark, sf_small, tmp_path):
    path = str(tmp_path / "quarantine")
    priced = ticks.dedup_ticks(spark, sf_small, quarantine_path=path)
    quarantined = spark.read.parquet(path)
    assert quarantined.filter(F.col("last_price").isNotNull()).count() == 0
    raw = ticks.ticks(spark, sf_small)
    assert quarantined.count() == raw.filter(F.col("last_price").isNull()).select("tick_id").distinct().count()
    assert priced.join(quarantined, "tick_id").count() == 0


def test_rejected_runs_are_quarantined_with_reasons(spark, sf_small, tmp_path):
    path = str(tmp_path / "rejected")
    out = runs.validate_backtest_runs(spark, sf_small, quarantine_path=path)
    written = spark.read.parquet(path)
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in out.collect())
    assert written.filter(F.col("reason").isNull()).count() == 0


def test_malformed_catalog_documents_are_reported(spark, sf_small, tmp_path):
    path = str(tmp_path / "report")
    feed.flatten_contract_catalog(spark, sf_small, report_path=path)
    assert spark.read.parquet(path).columns == ["doc_id", "published_at", "body"]


def test_refresh_job_writes_snapshot_staged_store_and_counts(spark, sf_small, tmp_path):
    work = str(tmp_path / "refresh")
    out = store.refresh_bar_store(spark, sf_small, work_dir=work)
    for name in ("latest", "temp", "refresh_report"):
        assert os.path.isdir(os.path.join(work, name))
    counts = spark.read.parquet(os.path.join(work, "refresh_report")).first()
    assert counts["updated"] == out.select("symbol").distinct().count()
    assert counts["staged"] == spark.read.parquet(os.path.join(work, "temp")).select("symbol").distinct().count()
    written = [os.path.join(d, f) for d, _, files in os.walk(os.path.join(work, "latest", "bars")) for f in files if f.endswith(".parquet")]
    assert written and all(f.endswith(".zstd.parquet") and "/symbol=" in f for f in written)
    assert len(versions(spark, os.path.join(work, "latest"))) == 2  # the imported history stays as the version to go back to
