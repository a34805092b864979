"""Dirt counts over the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barline.schema import BAR_COLUMNS

_DOUBLES = ["open", "high", "low", "close", "volume"]


def store_quality(raw_bars: DataFrame) -> DataFrame:
    """Per symbol: rows, repeated rows and keys, dateless rows, zero and missing volume,
    incomplete rows, date span and distinct names.

    ``raw_bars`` keeps NaN as read, so identical rows with NaN count as repeats.
    One scan and one shuffle by symbol: counts go from distinct rows to days to instruments, each
    grouping within the partitions of the one before.
    """
    missing = {c: (F.col(c).isNull() | F.isnan(c)) if c in _DOUBLES else F.col(c).isNull() for c in BAR_COLUMNS}
    incomplete = F.lit(False)
    for cond in missing.values():
        incomplete = incomplete | cond

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    rows = raw_bars.repartition("symbol").groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    days = rows.groupBy("symbol", "trade_date").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        rows_with(F.col("volume") == 0).alias("_zero"),
        rows_with(missing["volume"]).alias("_missing"),
        rows_with(incomplete).alias("_incomplete"),
        F.collect_set("name").alias("_names"))
    dated = F.col("trade_date").isNotNull()
    return days.groupBy("symbol").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
        F.count_if(dated & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.sum(F.when(dated, 0).otherwise(F.col("_rows"))).alias("null_dates"),
        F.sum("_zero").alias("zero_volume"),
        F.sum("_missing").alias("missing_volume"),
        F.sum("_incomplete").alias("incomplete"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_names")))).cast("long").alias("names"))
