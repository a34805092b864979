"""Window specifications shared by the series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

DEFAULT_KEYS = ("symbol",)


def series(keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(time_col)


def running(keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date") -> WindowSpec:
    """From the first row of the series up to and including this row."""
    return series(keys, time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
