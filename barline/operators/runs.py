"""Backtest parameter sets: lenient date bounds and validation with a quarantine reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.functions.dates import parse_iso_date, parse_ok
from barline.schema import MA_LENGTHS


def parse_run_dates(runs: DataFrame) -> DataFrame:
    """Date bounds as dates; invalid text becomes a null (open) bound, flagged as invalid."""
    return runs.withColumns({
        "start_valid": parse_ok(F.col("date_start")),
        "end_valid": parse_ok(F.col("date_end")),
        "date_start": parse_iso_date(F.col("date_start")),
        "date_end": parse_iso_date(F.col("date_end")),
    })


def run_checks(runs: DataFrame, store_symbols: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a runnable parameter set.

    Checks, in order: trade mode is exactly ``NEXT`` (the only mode with a
    ledger); ``ma_n`` is an indicator length; each date bound is absent or a
    valid ``yyyy-MM-dd``; the symbol has stored bars (exact match).
    ``store_symbols`` holds one row per stored symbol.
    """
    known = store_symbols.select("symbol").withColumn("_known", F.lit(True))
    parsed = parse_run_dates(runs).join(known, "symbol", "left")
    reason = (F.when(~F.col("trade_mode").eqNullSafe(F.lit("NEXT")), F.lit("trade_mode"))
              .when(~F.col("ma_n").isin(*MA_LENGTHS) | F.col("ma_n").isNull(), F.lit("ma_n"))
              .when(~F.col("start_valid"), F.lit("date_start"))
              .when(~F.col("end_valid"), F.lit("date_end"))
              .when(F.col("_known").isNull(), F.lit("symbol")))
    return parsed.withColumn("reason", reason).drop("_known")
