"""Readers with declared schemas.

Every reader declares its schema, so the Parquet scan never infers types and
only the columns a plan uses are read (the scan's ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given double columns (all doubles by default).

    Spark orders NaN above every number and ``floor(NaN)`` is 0, so NaN must
    become null before any comparison or arithmetic.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def _read(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    return spark.read.schema(declared).parquet(path)


def read_bar_store(spark: SparkSession, path: str, symbols: Iterable[str] | None = None,
                   nan_as_null: bool = True, chinese_names: bool = False) -> DataFrame:
    """Stored daily bars; ``symbols`` keeps only those codes, filtered at the scan.

    The schema is declared, so no file footer is read to plan the scan.
    ``chinese_names`` reads a store written with the Chinese column names
    (交易日期, 交易所, ...) and renames them to ours.
    """
    if chinese_names:
        english = {v: k for k, v in S.CHINESE_BAR_NAMES.items()}
        declared = T.StructType([T.StructField(english[f.name], f.dataType) for f in S.BAR_STORE_SCHEMA.fields])
        df = _read(spark, path, declared).withColumnsRenamed(S.CHINESE_BAR_NAMES)
    else:
        df = _read(spark, path, S.BAR_STORE_SCHEMA)
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return nan_to_null(df) if nan_as_null else df


def read_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Raw daily bars as fetched from the vendor, one batch per ``pull_id``."""
    return _read(spark, path, S.PULLS_SCHEMA)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Raw trade ticks in arrival order."""
    return _read(spark, path, S.TICKS_SCHEMA)


def read_catalog_docs(spark: SparkSession, path: str) -> DataFrame:
    """Contract catalog documents (JSON bodies)."""
    return _read(spark, path, S.CATALOG_DOCS_SCHEMA)


def read_backtest_runs(spark: SparkSession, path: str) -> DataFrame:
    """Backtest parameter sets."""
    return _read(spark, path, S.BACKTEST_RUNS_SCHEMA)


def read_any_store(spark: SparkSession, path: str) -> DataFrame:
    """A store under either naming, the Chinese one of older stores or ours, told by its files' columns."""
    return read_bar_store(spark, path, chinese_names="trade_date" not in spark.read.parquet(path).columns)


def with_chinese_names(bars: DataFrame) -> DataFrame:
    """Bars renamed to the Chinese stored column names, in the stored order, for older stores."""
    return bars.select(*[F.col(en).alias(cn) for cn, en in S.CHINESE_BAR_NAMES.items()])
