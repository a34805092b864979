"""Bar store jobs: scans, cleaning, refresh from the newest pull, replay and audits.

A refresh follows the store's safety order: hold on to the current version as the
previous one (and stop if there is none), stage the cleaned batch, merge it with the
stored bars from its first date on, and publish the result as a new version in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions.time import day_start_ns, epoch_ns_to_trade_date
from barline.operators import bars as B
from barline.operators.quality import store_quality
from barline.operators.store import (clean_pull_batches, latest_pull_id, merge_latest, only_latest_pull, ranked_pull_batches,
                                     replay_pulls, store_changes as _store_changes, upsert_bars, with_pull_order)
from barline.operators.ticks import daily_bars_from_ticks
from barline.plans.backtest import store_bars
from barline.plans.feed import catalog, pulls
from barline.schema import BAR_COLUMNS, BAR_STORE_SCHEMA, DEFAULT_REFRESH_BARS
from barline.session import checkpoint_root, new_work_dir
from barline.sources.catalog import label_contracts
from barline.sources.store_io import check_distinct_paths, read_bars, snapshot_store, write_partitioned, write_table
from barline.sources.tables import nan_to_null, read_bar_store, read_pulls, read_ticks, table_path
from barline.sources.versions import AFTER_LAST_DAY, day, manifest, newest, publish, read_version, tails, versions


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars as history for a refresh: our column names, NaN as null."""
    return read_bar_store(spark, table_path(data_dir, "bar_store"))


def newest_batch(spark: SparkSession, data_dir: str, days: int = DEFAULT_REFRESH_BARS) -> DataFrame:
    """The cleaned batch of the pull with the latest ``fetched_at``: each instrument's newest ``days`` bars."""
    return clean_pull_batches(only_latest_pull(pulls(spark, data_dir)), catalog(spark, data_dir), days)


# ---- scans and cleaning -----------------------------------------------------

def scan_bars(spark: SparkSession, data_dir: str, symbols=None) -> DataFrame:
    """Stored bars with NaN as null; ``symbols`` prunes at the scan."""
    return read_bar_store(spark, table_path(data_dir, "bar_store"), symbols)


def dedup_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (symbol, trading day), dateless rows dropped: the bars every backtest uses."""
    return store_bars(spark, data_dir).select(*BAR_COLUMNS)


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars with every field present (an optional cleaning step)."""
    return B.drop_incomplete_bars(scan_bars(spark, data_dir))


def number_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bars numbered from 0 in date order per instrument."""
    return B.number_bars(store_bars(spark, data_dir)).select("symbol", "trade_date", "bar_index", "close")


def latest_n_bars(spark: SparkSession, data_dir: str, n: int = DEFAULT_REFRESH_BARS) -> DataFrame:
    """The newest ``n`` store bars of every instrument, ranked from 1."""
    return B.latest_n_bars(store_bars(spark, data_dir), n).select(
        "symbol", "trade_date", "rank", "open", "high", "low", "close", "volume")


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirt counts per instrument over the stored history."""
    raw = read_bar_store(spark, table_path(data_dir, "bar_store"), nan_as_null=False)
    return store_quality(raw)


def stale_store_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (symbol, exchange, name) triples that disagree with the current catalog."""
    stored = history(spark, data_dir).groupBy("symbol", "exchange", "name").agg(
        F.count(F.lit(1)).alias("rows"))
    cat = catalog(spark, data_dir).select("symbol", F.col("exchange").alias("catalog_exchange"),
                                          F.col("name").alias("catalog_name"))
    joined = stored.join(cat, "symbol")
    differs = ~F.col("exchange").eqNullSafe(F.col("catalog_exchange")) | ~F.col("name").eqNullSafe(F.col("catalog_name"))
    return joined.filter(differs).select("symbol", F.col("exchange").alias("stored_exchange"),
                                         F.col("name").alias("stored_name"), "catalog_exchange",
                                         "catalog_name", "rows")


# ---- refresh ------------------------------------------------------------------

@dataclass(frozen=True)
class RefreshResult:
    staged: int
    updated: int
    previous: str
    version: str


def import_store(spark: SparkSession, source: DataFrame, store_path: str) -> str:
    """Write bars as a store: one row per (symbol, date), one null-date row per symbol at most. Returns the version."""
    merged = merge_latest(source.select(*BAR_COLUMNS).withColumn("_p", F.lit(0)), F.col("_p"), BAR_COLUMNS,
                          by_symbol=True)
    return publish(spark, store_path, merged, tails(spark, None, source.select("symbol").distinct()))


def read_store(spark: SparkSession, store_path: str, version: str | None = None) -> DataFrame:
    """The store's bars with NaN as null: the current version, or an earlier one."""
    return nan_to_null(read_version(spark, store_path, version or current_version(spark, store_path)).select(*BAR_COLUMNS))


def current_version(spark: SparkSession, store_path: str) -> str:
    """The store's current version; raises if there is no store."""
    version = newest(spark, store_path)
    if version is None:
        raise FileNotFoundError(f"there is no store at {store_path}")
    return version


def refresh_store(spark: SparkSession, store_path: str, staged_path: str, batch: DataFrame) -> RefreshResult:
    """Apply one cleaned batch to the store at ``store_path``.

    1. Take the current version as the snapshot to go back to (raises if there is none). Nothing of it is ever changed.
    2. Write the batch to ``staged_path``, a folder of the job's own, partitioned by symbol.
    3. Merge the staged batch with the stored rows of its instruments from its first date on, and publish
       these as the next version; all else is shared with the version before.
    """
    check_distinct_paths(store=store_path, staged=staged_path)
    previous = current_version(spark, store_path)
    write_partitioned(batch.select(*BAR_COLUMNS), staged_path, dynamic=False)
    staged = read_bars(spark, staged_path).select(*BAR_COLUMNS)
    checkpoint_root(spark)
    since = tails(spark, previous, staged.groupBy("symbol").agg(F.min(day()).alias("since"))).checkpoint()
    stored = read_store(spark, store_path, previous).join(since, "symbol").filter(day() >= F.col("since"))
    version = publish(spark, store_path, upsert_bars(stored, staged, by_symbol=True), since, previous)
    updated = manifest(spark, version).agg(F.count_distinct("symbol")).first()[0]
    return RefreshResult(since.count(), updated, previous, version)


def write_refresh_report(spark: SparkSession, result: RefreshResult, path: str) -> None:
    """Record a refresh's staged and updated instrument counts as a one-row table."""
    write_table(spark.createDataFrame([(result.staged, result.updated)], "staged long, updated long"), path)


def refresh_bar_store(spark: SparkSession, data_dir: str, work_dir: str | None = None, days: int = DEFAULT_REFRESH_BARS) -> DataFrame:
    """Apply the newest ``days`` bars per instrument of the newest pull to the stored history and return the refreshed store.

    Runs the full job in a fresh work folder: import the history as a store,
    stage, merge and publish the refreshed instruments.
    """
    work = work_dir or new_work_dir(spark, "refresh")
    store_path = f"{work}/latest"
    import_store(spark, history(spark, data_dir), store_path)
    result = refresh_store(spark, store_path, f"{work}/temp", newest_batch(spark, data_dir, days))
    write_refresh_report(spark, result, f"{work}/refresh_report")
    return read_store(spark, store_path)


def refresh_chosen_days(spark: SparkSession, data_dir: str, days: int = 5, work_dir: str | None = None) -> DataFrame:
    """Refresh with each instrument's newest ``days`` bars, and report the sessions that this number is too small to reach.

    Per instrument of the newest pull: bars ``added`` and ``replaced``, bars among the usual twenty that the store still has ``missed``, and
    the smallest number of days that would miss none. A store refreshed rarely needs more days than one refreshed daily.
    """
    refresh_bar_store(spark, data_dir, work_dir, days)
    held = history(spark, data_dir).select("symbol", "trade_date").dropna().distinct().withColumn("held", F.lit(True))
    batch = ranked_pull_batches(only_latest_pull(pulls(spark, data_dir)), catalog(spark, data_dir), max(days, DEFAULT_REFRESH_BARS))
    usual, taken, new = F.col("rank") <= DEFAULT_REFRESH_BARS, F.col("rank") <= days, F.col("held").isNull()
    return batch.join(held, ["symbol", "trade_date"], "left").groupBy("symbol").agg(
        F.count_if(taken & new).alias("added"), F.count_if(taken & ~new).alias("replaced"),
        F.count_if(usual & ~taken & new).alias("missed"),
        F.coalesce(F.max(F.when(usual & new, F.col("rank"))), F.lit(0)).cast("int").alias("days_needed"))


def refreshed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed store as one lazy plan, without writing anything."""
    return upsert_bars(history(spark, data_dir), newest_batch(spark, data_dir))


def snapshot_bar_store(spark: SparkSession, data_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Copy the store to a previous-version location (replacing any earlier copy) and read it back."""
    path = snapshot_path or f"{new_work_dir(spark, 'snapshot')}/historical"
    snap = snapshot_store(spark, table_path(data_dir, "bar_store"), path)
    return snap.select([F.col(f.name).cast(f.dataType) for f in BAR_STORE_SCHEMA.fields])


def refresh_from_ticks(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refresh the store from bars built out of ticks, for catalog instruments."""
    bars = daily_bars_from_ticks(read_ticks(spark, table_path(data_dir, "ticks")))
    batch = label_contracts(B.drop_zero_volume(bars), catalog(spark, data_dir), how="inner").select(*BAR_COLUMNS)
    work = work_dir or new_work_dir(spark, "tick-refresh")
    store_path = f"{work}/latest"
    import_store(spark, history(spark, data_dir), store_path)
    result = refresh_store(spark, store_path, f"{work}/temp", batch)
    write_refresh_report(spark, result, f"{work}/refresh_report")
    return read_store(spark, store_path)


# ---- audits of one refresh -------------------------------------------------------

def new_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments in the newest cleaned batch with no stored history."""
    batch = newest_batch(spark, data_dir)
    known = history(spark, data_dir).select("symbol").distinct()
    return (batch.groupBy("symbol").agg(F.any_value("exchange").alias("exchange"),
                                        F.any_value("name").alias("name"),
                                        F.min("trade_date").alias("first_trade_date"),
                                        F.count(F.lit(1)).alias("bars"))
            .join(known, "symbol", "left_anti"))


def absent_from_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored instruments the newest pull does not refresh."""
    staged = newest_batch(spark, data_dir).select("symbol").distinct()
    stored = history(spark, data_dir).groupBy("symbol").agg(F.max("trade_date").alias("last_trade_date"))
    listed = catalog(spark, data_dir).select("symbol", F.lit(True).alias("_listed"))
    return (stored.join(staged, "symbol", "left_anti").join(listed, "symbol", "left")
            .select("symbol", "last_trade_date", F.coalesce("_listed", F.lit(False)).alias("in_catalog")))


def refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments staged, updated, new and kept, and the batch's rows, for one refresh.

    Computed from one symbol-level outer join, without running the refresh.
    """
    staged = newest_batch(spark, data_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"))
    stored = history(spark, data_dir).select("symbol").distinct().withColumn("_stored", F.lit(True))
    both = staged.join(stored, "symbol", "full")
    in_batch, in_store = F.col("_rows").isNotNull(), F.col("_stored").isNotNull()
    return both.agg(
        F.count_if(in_batch).alias("staged"),
        F.count(F.lit(1)).alias("updated"),
        F.count_if(in_batch & ~in_store).alias("new_instruments"),
        F.count_if(in_store & ~in_batch).alias("kept_only_history"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("batch_rows"))


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days the newest pull adds to or revises in the stored history.

    Only the history rows of the batch's keys are deduplicated and compared,
    so the work follows the batch, not the size of the store.
    """
    checkpoint_root(spark)
    # One pull's cleaned rows: small, and used twice below, so written once.
    batch = newest_batch(spark, data_dir).checkpoint()
    keys = batch.select("symbol", "trade_date")
    before = B.dedup_bars(history(spark, data_dir).join(keys, ["symbol", "trade_date"], "left_semi"))
    return _store_changes(before, batch)


# ---- replay of every landed pull ---------------------------------------------------

REPLAY_COLUMNS = [*BAR_COLUMNS, "pull_id"]
REPLAY_EXTRA = {"pull_id": T.LongType(), "fetched_at": T.TimestampType()}
APPLIED = "pull_id long, symbol string, stamps long"


def applied_pulls(spark: SparkSession, version: str | None) -> DataFrame:
    """What a replayed store was made from: per pull and instrument, a hash of the bar stamps that had landed."""
    return spark.read.schema(APPLIED).parquet(f"{version}/applied") if version else spark.createDataFrame([], APPLIED)


def withdrawn_pulls(spark: SparkSession, version: str | None) -> DataFrame:
    """The pulls that were taken out of a replayed store for good."""
    return spark.read.schema("pull_id long").parquet(f"{version}/withdrawn") if version else spark.createDataFrame([], "pull_id long")


def first_days(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per instrument, the first date that its pulls among ``fresh(pull_id, symbol)`` hold: what they change begins there.

    More rows of a pull can push its older ones out of the newest bars that it counts for, and an older pull's bar then
    comes back. So all dates of a pull count, not only those of the rows that landed last.
    """
    return landed.join(fresh, ["pull_id", "symbol"], "left_semi").groupBy("symbol").agg(
        F.min(epoch_ns_to_trade_date("datetime")).alias("since"))


def merge_pulls(spark: SparkSession, state_dir: str, history_bars: DataFrame, landed: DataFrame, lows: DataFrame,
                catalog_df: DataFrame, branch: str = "main", **tables: DataFrame) -> str:
    """Publish the replayed store with each instrument of ``lows(symbol, since)`` merged anew from that date on.

    ``landed`` holds all pulled rows that count; those before the dates are not read again.
    """
    base = newest(spark, state_dir, branch)
    stamped = landed.withColumn("day", epoch_ns_to_trade_date("datetime"))
    if base is None:
        everything = history_bars.select("symbol").union(lows.select("symbol")).distinct()
        return publish(spark, state_dir, _merge_replay(history_bars, landed, catalog_df), tails(spark, None, everything), None, branch, **tables)
    checkpoint_root(spark)
    since = tails(spark, base, lows).checkpoint()
    first = since.agg(F.min("since")).first()[0] or AFTER_LAST_DAY
    # The plain comparison with one date lets the scan skip files of older pulls.
    recent = stamped.filter(F.col("datetime") >= F.lit(day_start_ns(first))).join(since, "symbol").filter("day >= since").drop("day", "since")
    older = history_bars.join(since, "symbol").filter(day() >= F.col("since"))
    return publish(spark, state_dir, _merge_replay(older, recent, catalog_df), since, base, branch, **tables)


def _merge_replay(history_rows: DataFrame, landed: DataFrame, catalog_df: DataFrame) -> DataFrame:
    batches = with_pull_order(clean_pull_batches(landed, catalog_df), landed)
    return replay_pulls(history_rows, batches, by_symbol=True).select(*REPLAY_COLUMNS, "fetched_at")


def replayed_store(spark: SparkSession, state_dir: str, branch: str = "main") -> DataFrame:
    """The bars of a replayed store, each with the pull that it came from."""
    return read_version(spark, state_dir, newest(spark, state_dir, branch), REPLAY_EXTRA).select(*REPLAY_COLUMNS)


def replay_store(spark: SparkSession, history_bars: DataFrame, pulls_df: DataFrame, catalog_df: DataFrame,
                 state_dir: str, max_pulls: int | None = None, branch: str = "main") -> DataFrame:
    """Apply the landed rows that no earlier call applied, oldest pulls first, resumably.

    ``state_dir`` holds the store in versions, each with the record of what was applied up to it, so both become current
    together. A step applies the pending pulls (at most ``max_pulls``); a stop before its end repeats it. A pull is
    pending for an instrument while any of its bars there is not applied, however late or in how many parts they land,
    and since every row remembers its pull, it never replaces a newer one's.
    """
    base = newest(spark, state_dir, branch)
    applied, withdrawn = applied_pulls(spark, base), withdrawn_pulls(spark, base)
    pulls_df = pulls_df.join(withdrawn, "pull_id", "left_anti")
    stamps = F.xxhash64(F.sort_array(F.collect_set("datetime"))).alias("stamps")  # a pull holds a few bars of an instrument
    marks = pulls_df.groupBy("pull_id", "symbol").agg(stamps, F.max("fetched_at").alias("fetched_at"))
    pending = marks.join(applied, ["pull_id", "symbol", "stamps"], "left_anti")
    if max_pulls is not None:
        oldest = pending.groupBy("pull_id").agg(F.max("fetched_at").alias("at")).orderBy("at", "pull_id").limit(max_pulls)
        pending = pending.join(oldest, "pull_id", "left_semi")
    checkpoint_root(spark)
    pending = pending.select("pull_id", "symbol", "stamps").checkpoint()
    if base is None or not pending.isEmpty():
        known = applied.select("pull_id").union(pending.select("pull_id")).distinct()
        record = applied.join(pending, ["pull_id", "symbol"], "left_anti").unionByName(pending)
        landed = pulls_df.join(known, "pull_id", "left_semi")
        merge_pulls(spark, state_dir, history_bars, landed, first_days(landed, pending), catalog_df, branch, applied=record, withdrawn=withdrawn)
    return replayed_store(spark, state_dir, branch)


def replay_bar_store(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     pulls_per_step: int | None = None) -> DataFrame:
    """Rebuild the store by applying every landed pull to the history, resumably.

    With ``pulls_per_step`` the pulls are applied that many at a time, each
    step committed before the next; an existing ``state_dir`` resumes.
    """
    state = state_dir or new_work_dir(spark, "replay")
    hist = history(spark, data_dir)
    p, cat = pulls(spark, data_dir), catalog(spark, data_dir)
    while True:
        before = newest(spark, state)
        out = replay_store(spark, hist, p, cat, state, pulls_per_step)
        if pulls_per_step is None or before == newest(spark, state):
            return out


def late_pull_corrections(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replay the landed pulls, then apply the pulls of ``late_pulls``, and list the bars that these add or revise.

    The corrected store and the applied pulls are written under ``state_dir``, which a later call resumes. Both stores live there
    side by side and share what is equal, so the list is the same however often the job runs or stops.
    """
    state = state_dir or new_work_dir(spark, "late-pulls")
    hist, cat, first = history(spark, data_dir), catalog(spark, data_dir), pulls(spark, data_dir)
    late = read_pulls(spark, table_path(data_dir, "late_pulls"))
    before = replay_store(spark, hist, first, cat, state)
    after = replay_store(spark, hist, first.unionByName(late), cat, state, branch="corrected")
    changed = after.join(late.select("pull_id").distinct(), "pull_id", "left_semi")
    found = _store_changes(before.filter(F.col("trade_date").isNotNull()).select(*BAR_COLUMNS), changed.select(*BAR_COLUMNS))
    return found.join(changed.select("symbol", "trade_date", "pull_id"), ["symbol", "trade_date"]).select(
        "symbol", "trade_date", "change", "pull_id", "old_close", "new_close", "old_volume", "new_volume")


def take_pull_out(spark: SparkSession, history_bars: DataFrame, pulls_df: DataFrame, catalog_df: DataFrame, state_dir: str,
                  pull_id: int) -> tuple[str, str]:
    """Take a pull out of a replayed store and keep it out of later replays. Returns the versions before and after.

    Its bars fall back to the latest other pull that holds them, else to the history. A pull that is out already stays so.
    """
    known = versions(spark, state_dir)
    for before, after in zip(known, known[1:]):
        if not withdrawn_pulls(spark, after).filter(F.col("pull_id") == pull_id).isEmpty():
            return before, after
    applied, out = applied_pulls(spark, known[-1]), spark.createDataFrame([(pull_id,)], "pull_id long")
    gone = withdrawn_pulls(spark, known[-1]).unionByName(out)
    landed = pulls_df.join(applied.select("pull_id").distinct(), "pull_id", "left_semi")
    lows = first_days(landed, applied.filter(F.col("pull_id") == pull_id))
    return known[-1], merge_pulls(spark, state_dir, history_bars, landed.join(gone, "pull_id", "left_anti"), lows, catalog_df,
                                  applied=applied.filter(F.col("pull_id") != pull_id), withdrawn=gone)


def withdraw_pull(spark: SparkSession, data_dir: str, pull_id: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Take a bad pull, by default the newest, out of the replayed store, and list the bars that this removes or turns back."""
    state = state_dir or new_work_dir(spark, "withdrawn-pull")
    hist, cat, landed = history(spark, data_dir), catalog(spark, data_dir), pulls(spark, data_dir)
    replay_store(spark, hist, landed, cat, state)
    bad = pull_id if pull_id is not None else latest_pull_id(landed).first()[0]
    before, after = (read_version(spark, state, v, REPLAY_EXTRA).filter("trade_date is not null")
                     for v in take_pull_out(spark, hist, landed, cat, state, bad))
    values = F.struct("exchange", "name", "open", "high", "low", "close", "volume")
    now = after.select("symbol", "trade_date", "pull_id", F.col("close").alias("new_close"), F.col("volume").alias("new_volume"), values.alias("now"))
    was = before.filter(F.col("pull_id") == bad).select(
        "symbol", "trade_date", F.col("close").alias("old_close"), F.col("volume").alias("old_volume"), values.alias("was"))
    return was.join(now, ["symbol", "trade_date"], "left").filter(~F.col("was").eqNullSafe(F.col("now"))).select(
        "symbol", "trade_date", F.when(F.col("now").isNull(), "removed").otherwise("reverted").alias("change"), "pull_id",
        "old_close", "new_close", "old_volume", "new_volume")
