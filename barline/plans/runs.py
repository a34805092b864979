"""Backtests of every valid parameter set in ``backtest_runs``.

Runs join the indicator rows of their symbol. One instrument may carry a
large share of all runs, so runs are hashed into per-symbol buckets holding
about ``runs_per_bucket`` runs each. Each symbol's indicator rows are
repeated once per bucket (a generator, not a join). The plan then
hash-partitions by (symbol, bucket), so a hot instrument's runs spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators.bars import dedup_bars
from barline.operators.indicators import in_date_range, indicators
from barline.operators.ledger import equity_ledger
from barline.operators.metrics import drawdown_series, performance_report
from barline.operators.positions import positions_next
from barline.operators.runs import parse_run_dates as _parse_run_dates
from barline.operators.runs import run_checks
from barline.operators.signals import crossover
from barline.plans.backtest import REPORT_COLUMNS
from barline.schema import MA_LENGTHS, BacktestTerms
from barline.session import checkpoint_root, new_work_dir
from barline.sources.store_io import write_table
from barline.sources.tables import read_backtest_runs, read_bar_store, table_path

RUN_KEYS = ("symbol", "_bucket", "run_id")
TERM_COLUMNS = ("initial_cash", "invest_ratio", "slippage", "c_rate", "invest_margin_ratio",
                "min_margin_ratio", "volume_per_lot")


def materialized_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked runs, written once to the checkpoint folder (one row per run, small)
    so the validation, the quarantine and the sweep do not each rescan the store."""
    checkpoint_root(spark)
    return checked_runs(spark, data_dir).checkpoint()


def checked_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_backtest_runs(spark, table_path(data_dir, "backtest_runs"))
    # The symbols with a store bar: a partial-aggregated distinct, no deduplication needed.
    symbols = (read_bar_store(spark, table_path(data_dir, "bar_store"), nan_as_null=False)
               .filter(F.col("trade_date").isNotNull()).select("symbol").distinct())
    return run_checks(runs, symbols)


def parse_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's date bounds parsed leniently, with validity flags."""
    runs = read_backtest_runs(spark, table_path(data_dir, "backtest_runs"))
    return _parse_run_dates(runs).select("run_id", "date_start", "date_end", "start_valid", "end_valid")


def quarantine_runs(spark: SparkSession, checked: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Write the rejected runs, with their reason, to a quarantine table and read it back."""
    rejected = checked.filter(F.col("reason").isNotNull()).select("run_id", "symbol", "reason")
    path = quarantine_path or f"{new_work_dir(spark, 'run-quarantine')}/rejected_runs"
    write_table(rejected, path)
    return spark.read.parquet(path)


def validate_backtest_runs(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Runs that cannot be backtested, with the first failed check; written to a quarantine table."""
    return quarantine_runs(spark, checked_runs(spark, data_dir), quarantine_path)


def run_ledgers(spark: SparkSession, data_dir: str, runs_per_bucket: int = 8,
                checked: DataFrame | None = None) -> DataFrame:
    """Per-bar ledger of every valid run, keyed by (symbol, _bucket, run_id)."""
    checked = checked if checked is not None else materialized_checks(spark, data_dir)
    valid = checked.filter(F.col("reason").isNull())
    per_symbol = valid.groupBy("symbol").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(runs_per_bucket)).cast("int").alias("_buckets"))
    runs = (valid.join(per_symbol, "symbol")
            .withColumn("_bucket", F.pmod(F.xxhash64("run_id"), F.col("_buckets")).cast("int"))
            .drop("_buckets"))
    # Only instruments with runs are deduplicated and windowed: the raw bars meet the
    # per-symbol run counts (one row per such symbol) before the symbol shuffle.
    raw = read_bar_store(spark, table_path(data_dir, "bar_store")).join(per_symbol, "symbol")
    ind = (indicators(dedup_bars(raw))
           .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
           .drop("_buckets")
           .repartition("symbol", "_bucket"))
    joined = ind.join(runs.select("symbol", "_bucket", "run_id", "ma_n", "date_start", "date_end",
                                  *TERM_COLUMNS), ["symbol", "_bucket"])
    in_range = in_date_range(joined, F.col("date_start"), F.col("date_end"))
    chosen = F.lit(None).cast("double")
    for n in MA_LENGTHS:
        chosen = F.when(F.col("ma_n") == n, F.col(f"ma{n}")).otherwise(chosen)
    pos = positions_next(crossover(in_range.withColumn("_ma", chosen), "_ma", RUN_KEYS), keys=RUN_KEYS)
    terms = BacktestTerms(**{c: F.col(c) for c in TERM_COLUMNS})
    return equity_ledger(pos, terms, keys=RUN_KEYS)


def backtest_runs_sweep(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """The six metrics for every valid parameter set, written as a report table; rejected runs are quarantined."""
    checked = materialized_checks(spark, data_dir)
    quarantine_runs(spark, checked)
    report = performance_report(drawdown_series(run_ledgers(spark, data_dir, checked=checked), RUN_KEYS), RUN_KEYS).select(
        "run_id", "symbol", *REPORT_COLUMNS)
    path = report_path or f"{new_work_dir(spark, 'run-report')}/report"
    write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def run_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bar ledger, equity curve and drawdown of every valid parameter set."""
    dd = drawdown_series(run_ledgers(spark, data_dir), RUN_KEYS)
    return dd.select("run_id", "symbol", "trade_date", "side", "net_value", "is_liquidated",
                     "equity_curve", "drawdown")


def best_run_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the run with the best return-to-drawdown ratio (null ratios last,
    ties to the smallest run_id), and how many runs reported."""
    report = performance_report(drawdown_series(run_ledgers(spark, data_dir), RUN_KEYS), RUN_KEYS)
    ratio = F.col("return_drawdown_ratio")
    rank_key = F.struct(ratio.isNull().alias("missing"), (-ratio).alias("neg_ratio"), F.col("run_id"))
    best = report.groupBy("symbol").agg(
        F.min_by(F.struct("run_id", "return_drawdown_ratio", "final_equity"), rank_key).alias("_b"),
        F.count(F.lit(1)).alias("runs"))
    return best.select("symbol", "_b.run_id", "_b.return_drawdown_ratio", "_b.final_equity", "runs")
