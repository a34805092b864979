"""Margin account ledger and equity curve, as window expressions over all series.

No trade depends on an earlier trade's balance (each trade sizes from the
initial capital and restarts from it), so the whole account simulation is a
stack of per-series windows, evaluated in one sort of each series:

* entry bar: side != 0 and different from the previous bar's side (or first bar);
  exit bar: side != 0 and different from the next bar's side (or last bar);
* entry price = open + slippage * side; lots = floor(K * invest_ratio /
  (M * entry_price * invest_margin_ratio)); cash = K - fee on entry;
  all three are carried forward while a position is held;
* exit price = next bar's open - slippage * side, booked on the exit bar;
* net value = cash + M * lots * (price - entry_price) * side, less the exit fee;
* a trade is liquidated from the first bar whose worst-price margin ratio is
  at or below ``min_margin_ratio + c_rate``, or whose exit value is negative;
  its net value is 0 from then to the trade's end;
* the equity curve is the running product of net value over the previous bar's
  net value, where a null factor or a zero base counts as 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, running, series
from barline.schema import DEFAULT_TERMS, BacktestTerms

ENTRY_BASES = ("previous", "initial", "auto")


def _term(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _series_whole(keys, time_col):
    return series(keys, time_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def check_trade_mode(terms: BacktestTerms) -> None:
    """Only NEXT mode has a ledger; reject anything else with a clear error."""
    mode = terms.trade_mode
    if not isinstance(mode, str) or mode != "NEXT":
        raise ValueError(f"trade mode {mode!r} has no ledger: only 'NEXT' can be evaluated "
                         "(INSTANTLY positions can be computed but not backtested)")


def equity_factor(net_value: str, prev_net_value: str, is_entry: str, base: str,
                  initial_cash: Column, first_is_entry: str | None = None) -> Column:
    """One bar's growth factor of the equity curve.

    ``previous``: every bar divides by the previous bar's net value.
    ``initial``: entry bars divide by the initial capital instead, which makes
    the curve compound from trade to trade. ``auto`` uses ``initial`` only for
    a series whose first bar is an entry. A null factor or a zero base gives 1.
    """
    prev_base = F.col(prev_net_value)
    if base == "previous":
        denominator = prev_base
    elif base == "initial":
        denominator = F.when(F.col(is_entry), initial_cash).otherwise(prev_base)
    elif base == "auto":
        denominator = F.when(F.col(is_entry) & F.col(first_is_entry), initial_cash).otherwise(prev_base)
    else:
        raise ValueError(f"entry_base must be one of {ENTRY_BASES}")
    return F.coalesce(F.try_divide(F.col(net_value), denominator), F.lit(1.0))


def equity_ledger(positions: DataFrame, terms: BacktestTerms = DEFAULT_TERMS,
                  keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date",
                  entry_base: str = "previous") -> DataFrame:
    """Append the ledger columns to a table of ``side`` positions.

    Input: one row per (keys, date) with ``open, high, low, close, side``.
    Output adds ``is_entry, is_exit, trade_start, entry_price, lots, cash,
    exit_price, exit_fee, margin_ratio, is_liquidated, net_value, equity_curve``.
    Terms are literals or columns (for many parameter sets in one plan).
    """
    check_trade_mode(terms)
    if entry_base not in ENTRY_BASES:
        raise ValueError(f"entry_base must be one of {ENTRY_BASES}")
    K, ratio, slip = _term(terms.initial_cash), _term(terms.invest_ratio), _term(terms.slippage)
    c_rate, imr = _term(terms.c_rate), _term(terms.invest_margin_ratio)
    mmr, M = _term(terms.min_margin_ratio), _term(terms.volume_per_lot)
    w, cum = series(keys, time_col), running(keys, time_col)
    s, date = F.col("side"), F.col(time_col)
    held = s != 0

    neighbours = positions.withColumns({
        "_prev_side": F.lag("side").over(w),
        "_next_side": F.lead("side").over(w),
        "_next_open": F.lead("open").over(w),
    })
    is_entry = held & (F.col("_prev_side").isNull() | (F.col("_prev_side") != s))
    is_exit = held & (F.col("_next_side").isNull() | (F.col("_next_side") != s))
    fill = F.col("open") + slip * s
    entry_lots = F.floor(F.try_divide(K * ratio, (M * fill) * imr)).cast("double")
    flags = neighbours.withColumns({
        "is_entry": is_entry,
        "is_exit": is_exit,
        "_entry_price": F.when(is_entry, fill),
        "_entry_lots": F.when(is_entry, entry_lots),
        "_entry_cash": F.when(is_entry, K - ((fill * M) * entry_lots) * c_rate),
        "exit_price": F.when(is_exit, F.col("_next_open") - slip * s),
    })
    carried = flags.withColumns({
        "trade_start": F.when(held, F.max(F.when(F.col("is_entry"), date)).over(cum)),
        "entry_price": F.when(held, F.last("_entry_price", ignorenulls=True).over(cum)),
        "lots": F.when(held, F.last("_entry_lots", ignorenulls=True).over(cum)),
        "cash": F.when(held, F.last("_entry_cash", ignorenulls=True).over(cum)),
    })
    lots, entry, cash, exit_price = F.col("lots"), F.col("entry_price"), F.col("cash"), F.col("exit_price")
    exit_fee = F.when(F.col("is_exit"), ((exit_price * M) * lots) * c_rate)
    mark = F.when(F.col("is_exit"), exit_price).otherwise(F.col("close"))
    profit = ((M * lots) * (mark - entry)) * s
    gross = cash + profit
    net_before = F.when(F.col("is_exit"), gross - exit_fee).otherwise(gross)
    worst = F.when(s == 1, F.col("low")).when(s == -1, F.col("high"))
    worst_value = cash + ((M * lots) * (worst - entry)) * s
    margin_ratio = F.try_divide(worst_value, (M * lots) * worst)
    valued = carried.withColumns({
        "exit_fee": exit_fee,
        "margin_ratio": margin_ratio,
        "_net_before": net_before,
        "_breach": F.coalesce(margin_ratio <= mmr + c_rate, F.lit(False))
        | F.coalesce(F.col("is_exit") & (net_before < 0), F.lit(False)),
    })
    # A trade is one contiguous run, so "flagged since the trade began" is the
    # latest flagged date so far being on or after the trade's entry date.
    last_breach = F.max(F.when(F.col("_breach"), date)).over(cum)
    latched = valued.withColumn(
        "is_liquidated", F.coalesce(held & (last_breach >= F.col("trade_start")), F.lit(False)))
    netted = latched.withColumn(
        "net_value", F.when(F.col("is_liquidated"), F.lit(0.0)).otherwise(F.col("_net_before")))
    based = netted.withColumns({
        "_prev_net_value": F.lag("net_value").over(w),
        "_first_is_entry": F.first("is_entry").over(_series_whole(keys, time_col)) if entry_base == "auto" else F.lit(False),
    })
    factor = equity_factor("net_value", "_prev_net_value", "is_entry", entry_base, K, "_first_is_entry")
    curved = based.withColumn("equity_curve", F.product(factor).over(cum))
    return curved.drop("_prev_side", "_next_side", "_next_open", "_entry_price", "_entry_lots",
                       "_entry_cash", "_net_before", "_breach", "_prev_net_value", "_first_is_entry")


def add_equity_curve(ledger: DataFrame, entry_base: str, out: str, initial_cash=DEFAULT_TERMS.initial_cash,
                     keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date") -> DataFrame:
    """Another equity curve over an existing ledger, under a different entry base."""
    w, cum = series(keys, time_col), running(keys, time_col)
    staged = ledger.withColumns({
        "_prev_nv": F.lag("net_value").over(w),
        "_first_is_entry": F.first("is_entry").over(_series_whole(keys, time_col)),
    })
    factor = equity_factor("net_value", "_prev_nv", "is_entry", entry_base, _term(initial_cash), "_first_is_entry")
    return staged.withColumn(out, F.product(factor).over(cum)).drop("_prev_nv", "_first_is_entry")
