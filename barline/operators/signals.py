"""Moving-average crossover signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, series


def crossover(df: DataFrame, ma_col: str = "ma60", keys: Sequence[str] = DEFAULT_KEYS,
              time_col: str = "trade_date", close: str = "close", out: str = "t_signal") -> DataFrame:
    """+1 where close rises to or through the average, -1 where it falls to or through it.

    Up: ``close >= ma`` and the previous bar's ``close < ma``; down: ``close <= ma``
    and the previous ``close > ma``. Touching the average signals; leaving it
    from equality does not. Any null operand gives no signal. "Previous" is the
    previous row of the input, so a date filter applied first makes the first
    bar in range unable to signal.
    """
    w = series(keys, time_col)
    prev_close, prev_ma = F.lag(close).over(w), F.lag(ma_col).over(w)
    staged = df.withColumns({"_prev_close": prev_close, "_prev_ma": prev_ma})
    c, m = F.col(close), F.col(ma_col)
    up = (c >= m) & (F.col("_prev_close") < F.col("_prev_ma"))
    down = (c <= m) & (F.col("_prev_close") > F.col("_prev_ma"))
    signal: Column = F.when(up, F.lit(1)).when(down, F.lit(-1)).cast("int")
    return staged.withColumn(out, signal).drop("_prev_close", "_prev_ma")
