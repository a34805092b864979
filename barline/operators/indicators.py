"""Daily return, simple moving averages and biases over each series' full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, running, series
from barline.schema import MA_LENGTHS


# Prices are multiples of a tick of at least 1e-9, so this decimal holds them exactly. Sums of it and their
# differences still fit in 38 digits with all nine decimals.
EXACT_PRICE = "decimal(27,9)"


def _exact(close: str) -> Column:
    """The close as an exact decimal, NaN as missing; a close of 1e18 or more is an error, not missing."""
    price = F.nanvl(F.col(close).cast("double"), F.lit(None).cast("double"))
    too_large = F.raise_error(F.lit("a close is too large for exact averages")).cast(EXACT_PRICE)
    return F.when(price.isNull() | (F.abs(price) < 1e18), price.try_cast(EXACT_PRICE)).otherwise(too_large)


def _window_mean(total: Column, count: Column, n: int, w) -> Column:
    """Mean of this close and the n-1 before it; null unless all n are present.

    The window sum is the running sum here minus the running sum n rows back, so a row costs the same whatever
    ``n``. The sums are exact, so a close that touches its average compares equal to it.
    """
    in_frame = count - F.coalesce(F.lag(count, n).over(w), F.lit(0))
    frame_sum = total - F.coalesce(F.lag(total, n).over(w), F.lit(0).cast(EXACT_PRICE))
    return F.when(in_frame == n, frame_sum.cast("double") / F.lit(float(n)))


def bias(close: Column, ma: Column) -> Column:
    """(close - ma) / ma as a fraction; null when ma is 0."""
    return F.try_divide(close - ma, ma)


def indicators(bars: DataFrame, ma_lengths: Sequence[int] = MA_LENGTHS,
               keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date",
               close: str = "close") -> DataFrame:
    """Add ``pct_change``, ``ma{n}`` and ``bias{n}`` for every n.

    ``pct_change`` compares the close, carried forward over missing closes,
    with the previous bar's carried close. Every average comes from the same
    two running totals, so the cost per row does not grow with the lengths;
    the input must hold one row per (keys, date).
    """
    w, cum = series(keys, time_col), running(keys, time_col)
    totals = bars.withColumns({
        "_close_filled": F.last(close, ignorenulls=True).over(cum),
        "_total": F.coalesce(F.sum(_exact(close)).over(cum), F.lit(0).cast(EXACT_PRICE)),
        "_count": F.count(_exact(close)).over(cum),
    })
    filled = totals.withColumns(
        {f"ma{n}": _window_mean(F.col("_total"), F.col("_count"), n, w) for n in ma_lengths})
    out = filled.withColumns({
        "pct_change": F.try_divide(F.col("_close_filled"), F.lag("_close_filled").over(w)) - 1,
        **{f"bias{n}": bias(F.col(close), F.col(f"ma{n}")) for n in ma_lengths},
    })
    return out.drop("_close_filled", "_total", "_count")


def in_date_range(df: DataFrame, date_start=None, date_end=None, time_col: str = "trade_date") -> DataFrame:
    """Keep rows with date_start <= date <= date_end; a None bound is open.

    Bounds may be literals or columns (per-run bounds). Apply it after the
    indicators so averages keep their warm-up bars.
    """
    cond = F.col(time_col).isNotNull()
    if date_start is not None:
        start = date_start if isinstance(date_start, Column) else F.lit(date_start).cast("date")
        cond = cond & (start.isNull() | (F.col(time_col) >= start))
    if date_end is not None:
        end = date_end if isinstance(date_end, Column) else F.lit(date_end).cast("date")
        cond = cond & (end.isNull() | (F.col(time_col) <= end))
    return df.filter(cond)
