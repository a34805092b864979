"""barline: futures daily-bar store and moving-average backtests on Spark.

Every step is a ``DataFrame -> DataFrame`` function that handles all
instruments (or all parameter sets) at once with built-in joins, windows and
aggregates, so a single lazy plan covers the whole universe.
"""

from barline.schema import BacktestTerms, DEFAULT_TERMS, MA_LENGTHS

__all__ = ["BacktestTerms", "DEFAULT_TERMS", "MA_LENGTHS"]
