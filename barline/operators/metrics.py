"""Performance metrics of equity curves: drawdown, annual return and summaries.

All metrics are one ``groupBy(keys)`` over rows already partitioned by
``keys``, so they add no shuffle after the ledger's windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.operators.windows import DEFAULT_KEYS, running

# Equity and drawdown are compared after rounding to this many places, so
# values equal up to floating-point noise tie and the earliest date wins.
COMPARE_DECIMALS = 10
REPORT_METRICS = ("final_equity", "annual_return", "max_drawdown", "drawdown_start",
                  "drawdown_end", "return_drawdown_ratio")


def drawdown_series(equity: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, time_col: str = "trade_date",
                    equity_col: str = "equity_curve", prefix: str = "") -> DataFrame:
    """Add ``peak`` (highest equity so far) and ``drawdown`` (equity / peak - 1).

    Also adds ``_peak_date``: the earliest date holding the highest (rounded)
    equity so far, which is where the deepest drawdown ending here started.
    ``prefix`` names the columns of a second curve over the same rows.
    """
    cum = running(keys, time_col)
    eq = F.col(equity_col)
    peak, key = f"{prefix}peak", f"_{prefix}peak_key"
    staged = equity.withColumns({
        peak: F.max(eq).over(cum),
        key: F.min(F.struct((-F.round(eq, COMPARE_DECIMALS)).alias("neg_equity"),
                            F.col(time_col).alias("date"))).over(cum),
    })
    return staged.withColumns({
        f"{prefix}drawdown": F.try_divide(eq, F.col(peak)) - 1,
        f"_{prefix}peak_date": F.col(f"{key}.date"),
    }).drop(key)


def _deepest(time_col: str, prefix: str = ""):
    """Aggregate: the earliest bar with the lowest (rounded) drawdown, with its peak date."""
    dd = F.col(f"{prefix}drawdown")
    return F.min(F.when(dd.isNotNull(), F.struct(
        F.round(dd, COMPARE_DECIMALS).alias("rounded"), F.col(time_col).alias("end"),
        dd.alias("value"), F.col(f"_{prefix}peak_date").alias("start"))))


def performance_report(drawdowns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                       time_col: str = "trade_date", equity_col: str = "equity_curve",
                       extra_aggs: Sequence = ()) -> DataFrame:
    """The six metrics per series, unrounded.

    ``final_equity``: equity on the last bar. ``annual_return``:
    ``final^(365 / days) - 1`` over calendar days from first to last bar,
    null for a one-day span. ``max_drawdown`` with ``drawdown_start`` (peak) and
    ``drawdown_end`` (trough). ``return_drawdown_ratio``: annual return over
    the absolute maximum drawdown, null when there was no drawdown.
    ``extra_aggs`` are further aggregate columns computed in the same pass.
    """
    agg = drawdowns.groupBy(*keys).agg(
        F.max_by(equity_col, time_col).alias("final_equity"),
        F.datediff(F.max(time_col), F.min(time_col)).cast("long").alias("days"),
        _deepest(time_col).alias("_dd"),
        *extra_aggs,
    )
    extra = [c for c in agg.columns if c not in (*keys, "final_equity", "days", "_dd")]
    return agg.select(
        *keys, "final_equity", "days",
        annual_return(F.col("final_equity"), F.col("days")).alias("annual_return"),
        F.col("_dd.value").alias("max_drawdown"),
        F.col("_dd.start").alias("drawdown_start"),
        F.col("_dd.end").alias("drawdown_end"),
        *extra,
    ).withColumn("return_drawdown_ratio",
                 F.try_divide(F.col("annual_return"), F.abs(F.col("max_drawdown"))))


def deepest_drawdown(time_col: str = "trade_date", prefix: str = ""):
    """Aggregate column for ``performance_report``'s ``extra_aggs``: a second curve's trough."""
    return _deepest(time_col, prefix).alias(f"_{prefix}dd")


def annual_return(final_equity, days):
    """``final^(365 / days) - 1``; null when the span is 0 days."""
    return F.when(days > 0, F.pow(final_equity, F.lit(365.0) / days) - 1)


def max_drawdown(drawdowns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                 time_col: str = "trade_date") -> DataFrame:
    """Deepest drawdown with the dates of its peak and trough, per series."""
    agg = drawdowns.groupBy(*keys).agg(_deepest(time_col).alias("_dd")).filter(F.col("_dd").isNotNull())
    return agg.select(*keys, F.col("_dd.value").alias("max_drawdown"),
                      F.col("_dd.start").alias("drawdown_start"), F.col("_dd.end").alias("drawdown_end"))


def drawdown_stats(drawdowns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles.

    ``percentile`` keeps a count per distinct value of the group; one series
    is bounded by the fixed time span, so the state per key stays small.
    """
    dd = F.col("drawdown")
    agg = drawdowns.filter(dd.isNotNull()).groupBy(*keys).agg(
        F.count(dd).alias("count"), F.avg(dd).alias("mean"), F.stddev_samp(dd).alias("std"),
        F.min(dd).alias("min"), F.percentile(dd, [0.25, 0.5, 0.75]).alias("_q"), F.max(dd).alias("max"))
    return agg.select(*keys, "count", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def drawdown_quantiles_approx(drawdowns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles with a bounded sketch per key.

    The rank error is at most ``count / accuracy`` positions and every
    quartile is an actual drawdown value; memory per key is O(accuracy)
    whatever the series length.
    """
    dd = F.col("drawdown")
    agg = drawdowns.filter(dd.isNotNull()).groupBy(*keys).agg(
        F.count(dd).alias("count"), F.percentile_approx(dd, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(*keys, "count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def _decimal_text(value, scale: int):
    # Round half away from zero, then print exactly ``scale`` decimals, also beyond the range of decimals.
    exact = F.round(value, scale).try_cast(f"decimal(38,{scale})").cast("string")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    return F.coalesce(exact, F.when(finite, F.format_string(f"%.{scale}f", value)))


def report_text(report: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The report as printed: rounded numbers, percentage text and date-time text.

    ``annual_return`` keeps the shortest form with at least one decimal
    (``12.5%``, ``300.0%``); ``max_drawdown`` keeps two (``-12.50%``).
    """
    annual = F.regexp_replace(_decimal_text(F.col("annual_return") * 100, 2), "0$", "")
    return report.select(
        *keys,
        F.round("final_equity", 2).alias("final_equity"),
        F.concat(annual, F.lit("%")).alias("annual_return"),
        F.concat(_decimal_text(F.col("max_drawdown") * 100, 2), F.lit("%")).alias("max_drawdown"),
        F.concat(F.date_format("drawdown_start", "yyyy-MM-dd"), F.lit(" 00:00:00")).alias("drawdown_start"),
        F.concat(F.date_format("drawdown_end", "yyyy-MM-dd"), F.lit(" 00:00:00")).alias("drawdown_end"),
        F.round("return_drawdown_ratio", 2).alias("return_drawdown_ratio"),
    )


def metrics_long(report: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, decimals: int = 6) -> DataFrame:
    """One row per (keys, metric) with the value as text.

    Numbers are rounded to ``decimals`` places and printed with exactly that
    many digits; dates print as ``yyyy-MM-dd``.
    """
    as_text = {}
    for name in REPORT_METRICS:
        dtype = dict(report.dtypes)[name]
        if dtype == "date":
            as_text[name] = F.date_format(name, "yyyy-MM-dd")
        else:
            as_text[name] = _decimal_text(F.col(name), decimals)
    wide = report.select(*keys, *[c.alias(n) for n, c in as_text.items()])
    return wide.unpivot(list(keys), list(REPORT_METRICS), "metric", "value")
