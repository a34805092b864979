"""Vendor pulls to canonical bars, and merging batches into the bar store.

Merges are aggregations keyed by (symbol, trade_date) that keep the row with
the highest priority: each task pre-aggregates its rows before the shuffle, and ties
resolve the same way on every run. Spark plans them as sort aggregates, since the rows are structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.functions.time import epoch_ns_to_trade_date
from barline.operators.bars import drop_zero_volume
from barline.schema import BAR_COLUMNS, DEFAULT_REFRESH_BARS, PRICE_COLUMNS
from barline.sources.catalog import label_contracts
from barline.sources.tables import nan_to_null

PULL_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "open_oi", "close_oi"]


def latest_pull_id(pulls: DataFrame) -> DataFrame:
    """One row: the pull with the latest ``fetched_at``, ties going to the larger ``pull_id``."""
    return pulls.groupBy().agg(
        F.max_by("pull_id", F.struct("fetched_at", "pull_id")).alias("pull_id"))


def only_latest_pull(pulls: DataFrame) -> DataFrame:
    """Rows of the newest pull. The filter side is exactly one row, so broadcasting it is safe."""
    return pulls.join(F.broadcast(latest_pull_id(pulls)), "pull_id", "left_semi")


def clean_pull_batches(pulls: DataFrame, catalog: DataFrame,
                       bars_per_instrument: int = DEFAULT_REFRESH_BARS) -> DataFrame:
    """Each pull's rows to canonical daily bars.

    Catalog instruments only (exact code); identical re-sent rows count once;
    per (pull, symbol) the newest ``bars_per_instrument`` stamps, chosen before
    zero-volume bars are dropped; trading date is the local (UTC+8) date of the
    stamp; exchange and name come from the catalog; NaN becomes null.
    One shuffle on (pull_id, symbol); the catalog join is broadcast by the
    adaptive planner whenever the catalog is small enough.
    """
    return ranked_pull_batches(pulls, catalog, bars_per_instrument).drop("rank")


def ranked_pull_batches(pulls: DataFrame, catalog: DataFrame, bars_per_instrument: int) -> DataFrame:
    """As ``clean_pull_batches``, with ``rank``: 1 for an instrument's newest stamp in the pull, dropped bars counted."""
    labelled = label_contracts(pulls, catalog, how="inner")
    w = Window.partitionBy("pull_id", "symbol").orderBy(F.col("datetime").desc())
    ranked = labelled.withColumns({
        "_rank": F.dense_rank().over(w),
        "_prev_stamp": F.lag("datetime").over(w),
    })
    newest = ranked.filter((F.col("_rank") <= bars_per_instrument)
                           & (F.col("_prev_stamp").isNull() | (F.col("_prev_stamp") != F.col("datetime"))))
    kept = drop_zero_volume(newest)
    out = kept.withColumn("trade_date", epoch_ns_to_trade_date("datetime"))
    out = nan_to_null(out, PRICE_COLUMNS)
    return out.select("pull_id", *BAR_COLUMNS, F.col("_rank").alias("rank"))


def with_pull_order(batches: DataFrame, pulls: DataFrame) -> DataFrame:
    """Attach each batch row's ``fetched_at`` (one row per pull, so no fan-out)."""
    order = pulls.groupBy("pull_id").agg(F.max("fetched_at").alias("fetched_at"))
    return batches.join(order, "pull_id", "inner")


def merge_latest(rows: DataFrame, priority: Column, columns: list[str], by_symbol: bool = False) -> DataFrame:
    """One row per (symbol, trade_date): the whole row with the highest ``priority``.

    Rows with a null date keep one row per symbol. Among rows of equal
    priority the largest by value (nulls lowest) wins, so the choice is the
    same on every run and for any input order. ``by_symbol`` hash-partitions
    the candidates by symbol first: the merge then needs no other shuffle and
    its output is already clustered for a store write partitioned by symbol.
    """
    if by_symbol:
        rows = rows.repartition("symbol")
    value_cols = [c for c in columns if c not in ("symbol", "trade_date")]
    row = F.struct(*value_cols)
    best = rows.groupBy("symbol", "trade_date").agg(
        F.max(F.struct(priority.alias("priority"), row.alias("row"))).alias("_best"))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) if c in value_cols else F.col(c) for c in columns])


def upsert_bars(history: DataFrame, batch: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Apply one cleaned batch to the history.

    Where the batch has a key its row wins whole, even with nulls; other
    history rows stay (deduplicated); new days and instruments are added;
    instruments absent from the batch keep all their days. Idempotent.
    """
    tagged = (history.select(*BAR_COLUMNS).withColumn("_prio", F.lit(0))
              .unionByName(batch.select(*BAR_COLUMNS).withColumn("_prio", F.lit(1))))
    return merge_latest(tagged, F.col("_prio"), BAR_COLUMNS, by_symbol)


def replay_pulls(history: DataFrame, batches: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Apply many cleaned batches in ``(fetched_at, pull_id)`` order in one merge.

    ``batches`` carry ``pull_id`` and ``fetched_at``. Applying batches one by
    one and keeping the latest pull per key is the same as one merge ranked
    by (from a batch, fetched_at, pull_id), which this computes. Rows kept from
    history have a null ``pull_id``.
    """
    columns = [*BAR_COLUMNS, "pull_id", "fetched_at"]
    hist = (history.select(*BAR_COLUMNS)
            .withColumns({"pull_id": F.lit(None).cast("long"), "fetched_at": F.lit(None).cast("timestamp")}))
    tagged = hist.unionByName(batches.select(*columns))
    priority = F.struct(F.col("pull_id").isNotNull(), F.col("fetched_at"), F.col("pull_id"))
    return merge_latest(tagged, priority, columns, by_symbol)


def latest_bar_versions(pulls: DataFrame) -> DataFrame:
    """Per (symbol, stamp), the raw bar from the latest pull, before any cleaning."""
    order = F.struct("fetched_at", "pull_id")
    best = pulls.groupBy("symbol", "datetime").agg(
        F.max_by(F.struct("pull_id", *PULL_VALUE_COLUMNS), order).alias("_v"))
    out = best.select("symbol", "datetime", "_v.pull_id", *[f"_v.{c}" for c in PULL_VALUE_COLUMNS])
    return nan_to_null(out, PULL_VALUE_COLUMNS)


def pull_revisions(pulls: DataFrame) -> DataFrame:
    """Bars whose (open, high, low, close, volume) changed between pulls.

    Grouping treats null as equal to null and NaN as equal to NaN. Copies
    within a pull collapse in the first, pre-aggregated, step.
    """
    per_pull = pulls.groupBy("symbol", "datetime", "pull_id").agg(
        F.any_value(F.struct("open", "high", "low", "close", "volume")).alias("_v"))
    agg = per_pull.groupBy("symbol", "datetime").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.count_distinct("_v").alias("versions"),
        F.min("pull_id").alias("first_pull_id"),
        F.max("pull_id").alias("last_pull_id"),
        F.min_by("_v.volume", "pull_id").alias("first_volume"),
        F.max_by("_v.volume", "pull_id").alias("last_volume"))
    return nan_to_null(agg.filter(F.col("versions") >= 2), ["first_volume", "last_volume"])


def store_changes(history_dedup: DataFrame, batch: DataFrame) -> DataFrame:
    """Symbol-days that applying ``batch`` adds to or revises in the history.

    Only keys the batch holds can change, so the batch is joined to the
    deduplicated history (one row per dated key) instead of comparing whole
    stores; null equals null in the comparison.
    """
    cols = ["exchange", "name", "open", "high", "low", "close", "volume"]
    old = history_dedup.select("symbol", "trade_date", *[F.col(c).alias(f"_old_{c}") for c in cols],
                               F.lit(True).alias("_had"))
    joined = batch.filter(F.col("trade_date").isNotNull()).join(old, ["symbol", "trade_date"], "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = F.when(F.col("_had").isNull(), F.lit("added")).when(~same, F.lit("revised"))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("symbol", "trade_date", "change",
                    F.col("_old_close").alias("old_close"), F.col("close").alias("new_close"),
                    F.col("_old_volume").alias("old_volume"), F.col("volume").alias("new_volume")))
