"""Signals to held positions, and the pluggable strategy step."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.windows import DEFAULT_KEYS, running, series


def hold_signal(df: DataFrame, signal: str = "t_signal", keys: Sequence[str] = DEFAULT_KEYS,
                time_col: str = "trade_date", out: str = "held") -> DataFrame:
    """The latest non-null signal up to this bar, 0 before the first."""
    held = F.coalesce(F.last(signal, ignorenulls=True).over(running(keys, time_col)), F.lit(0))
    return df.withColumn(out, held.cast("int"))


def positions_next(df: DataFrame, signal: str = "t_signal", keys: Sequence[str] = DEFAULT_KEYS,
                   time_col: str = "trade_date") -> DataFrame:
    """Position takes effect on the bar after the signal: side = previous bar's held signal."""
    held = hold_signal(df, signal, keys, time_col)
    side = F.coalesce(F.lag("held").over(series(keys, time_col)), F.lit(0)).cast("int")
    return held.withColumn("side", side)


def positions_instant(df: DataFrame, signal: str = "t_signal", keys: Sequence[str] = DEFAULT_KEYS,
                      time_col: str = "trade_date") -> DataFrame:
    """Position takes effect on the signal bar itself: side = held signal."""
    return hold_signal(df, signal, keys, time_col, out="side")


def positions(df: DataFrame, trade_mode: str, signal: str = "t_signal",
              keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date") -> DataFrame:
    """Dispatch on the trade mode, exactly ``NEXT`` or ``INSTANTLY`` (case and spaces count)."""
    if trade_mode == "NEXT":
        return positions_next(df, signal, keys, time_col)
    if trade_mode == "INSTANTLY":
        return positions_instant(df, signal, keys, time_col)
    raise ValueError(f"unknown trade mode {trade_mode!r}; expected NEXT or INSTANTLY")


STRATEGY_OUTPUT = {
    "trade_date": T.DateType(),
    "open": T.DoubleType(),
    "high": T.DoubleType(),
    "low": T.DoubleType(),
    "close": T.DoubleType(),
    "signal": T.IntegerType(),
}


class StrategySchemaError(ValueError):
    """A strategy returned columns the position and ledger steps cannot use."""


def apply_strategy(indicator_rows: DataFrame, strategy: Callable[..., DataFrame],
                   keys: Sequence[str] = DEFAULT_KEYS, **params) -> DataFrame:
    """Run a caller's strategy and check that its output can feed the positions step.

    ``strategy(df, **params)`` maps indicator rows to at least ``keys``, the
    date, four prices and an integer ``signal`` column (+1 long, -1 short,
    0 flat, null for no change). The check runs on the plan's schema, so no
    data is touched; a signal outside {-1, 0, 1} fails the job when evaluated.
    """
    out = indicator_rows.transform(lambda df: strategy(df, **params))
    fields = {f.name: f.dataType for f in out.schema.fields}
    missing = [c for c in (*keys, *STRATEGY_OUTPUT) if c not in fields]
    if missing:
        raise StrategySchemaError(f"strategy output lacks columns {missing}")
    for name, expected in STRATEGY_OUTPUT.items():
        got = fields[name]
        numeric_ok = isinstance(expected, T.DoubleType) and isinstance(got, T.NumericType)
        int_ok = isinstance(expected, T.IntegerType) and isinstance(got, T.IntegralType)
        if got != expected and not numeric_ok and not int_ok:
            raise StrategySchemaError(f"strategy column {name} has type {got.simpleString()}, "
                                      f"expected {expected.simpleString()}")
    checked = F.when(F.col("signal").isNull() | F.col("signal").isin(-1, 0, 1), F.col("signal").cast("int")) \
        .otherwise(F.raise_error(F.lit("strategy signal must be -1, 0, 1 or null")).cast("int"))
    return out.withColumns({"signal": checked,
                            **{c: F.col(c).cast("double") for c in ("open", "high", "low", "close")}})
