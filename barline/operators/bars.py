"""Cleaning and numbering of daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, series
from barline.schema import BAR_COLUMNS


def dedup_bars(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
               time_col: str = "trade_date") -> DataFrame:
    """One row per (keys, date); rows with no date are dropped.

    The rows are ranked inside a window partitioned by ``keys`` and ordered by
    date, the same partitioning and order the indicator windows use, so the
    deduplication and every later window share one shuffle and one sort.
    Among copies of a key the first in full-row order survives.
    """
    others = [c for c in bars.columns if c not in (*keys, time_col)]
    ordered = Window.partitionBy(*keys).orderBy(time_col, *[F.col(c).asc_nulls_first() for c in others])
    return (bars.filter(F.col(time_col).isNotNull())
            .withColumn("_prev_date", F.lag(time_col).over(ordered))
            .filter(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col(time_col)))
            .drop("_prev_date"))


def drop_zero_volume(bars: DataFrame, volume_col: str = "volume") -> DataFrame:
    """Remove bars whose volume is exactly 0; null and NaN volume stay."""
    return bars.filter(~F.col(volume_col).eqNullSafe(F.lit(0.0)))


def drop_incomplete_bars(bars: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Remove bars with any null field (run after NaN became null)."""
    return bars.dropna(how="any", subset=list(columns))


def number_bars(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                time_col: str = "trade_date", index_col: str = "bar_index") -> DataFrame:
    """Number each series' bars from 0 in date order."""
    return bars.withColumn(index_col, (F.row_number().over(series(keys, time_col)) - 1).cast("long"))


def latest_n_bars(bars: DataFrame, n: int, keys: Sequence[str] = DEFAULT_KEYS,
                  time_col: str = "trade_date", rank_col: str = "rank") -> DataFrame:
    """The newest ``n`` bars of each series; ``rank`` is 1 for the newest.

    ``row_number() <= n`` over a descending window plans as a per-partition
    group limit, so only ``n`` rows per key reach the final window.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    return (bars.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .filter(F.col(rank_col) <= n))


def sort_bars(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
              time_col: str = "trade_date") -> DataFrame:
    """Order rows within each partition by key and date, missing dates last."""
    return bars.sortWithinPartitions(*keys, F.col(time_col).asc_nulls_last())
