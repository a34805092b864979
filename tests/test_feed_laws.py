"""Laws of the feed, catalog, store and tick jobs on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from barline.operators.store import latest_bar_versions as versions_of
from barline.plans import feed, store, ticks


def test_list_contracts_ordinal_is_a_permutation(spark, sf_small):
    rows = feed.list_contracts(spark, sf_small).collect()
    assert sorted(r["ordinal"] for r in rows) == list(range(1, len(rows) + 1))
    assert [r["symbol"] for r in sorted(rows, key=lambda r: r["ordinal"])] == sorted(r["symbol"] for r in rows)
    assert all(r["in_catalog"] == (r["exchange"] is not None) for r in rows)


def test_catalog_codes_never_repeat(spark, sf_small):
    cat = feed.flatten_contract_catalog(spark, sf_small)
    assert cat.count() == cat.select("symbol").distinct().count()


def test_zero_volume_rows_complete_the_input(spark, sf_small):
    pulls = feed.pulls(spark, sf_small)
    kept = feed.drop_zero_volume(spark, sf_small).count()
    assert kept + pulls.filter(F.col("volume") == 0).count() == pulls.count()


def test_minute_volumes_sum_to_daily_volume(spark, sf_small):
    minute = ticks.minute_bars_from_ticks(spark, sf_small).withColumn("trade_date", F.to_date("bar_start"))
    per_day = minute.groupBy("symbol", "trade_date").agg(F.sum("volume").alias("v"), F.sum("ticks").alias("t"))
    daily = ticks.daily_bars_from_ticks(spark, sf_small)
    joined = daily.join(per_day, ["symbol", "trade_date"], "full").collect()
    assert joined and all(r["volume"] == r["v"] and r["ticks"] == r["t"] for r in joined)


def test_dedup_store_keys_equal_distinct_dated_keys(spark, sf_small):
    dedup = store.dedup_bar_store(spark, sf_small)
    raw_keys = store.scan_bars(spark, sf_small).filter(F.col("trade_date").isNotNull()).select(
        "symbol", "trade_date").distinct()
    assert dedup.count() == dedup.select("symbol", "trade_date").distinct().count() == raw_keys.count()


def test_older_pull_changes_no_latest_version(spark, sf_small):
    pulls = feed.pulls(spark, sf_small)
    oldest = pulls.agg(F.min("fetched_at")).first()[0]
    older = pulls.filter(F.col("pull_id") == pulls.agg(F.max("pull_id")).first()[0]).withColumns({
        "pull_id": F.lit(-1).cast("long"), "fetched_at": F.lit(oldest) - F.expr("INTERVAL 1 DAY"),
        "close": F.lit(-5.0)})
    base = sorted(tuple(r) for r in versions_of(pulls).collect())
    assert sorted(tuple(r) for r in versions_of(pulls.unionByName(older)).collect()) == base


def test_refresh_output_has_unique_keys(spark, sf_small):
    out = store.refreshed_bars(spark, sf_small)
    assert out.count() == out.select("symbol", "trade_date").distinct().count()
