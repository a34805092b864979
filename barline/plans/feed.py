"""Vendor feed and catalog jobs: cleaning pulls, local times, versions and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.functions.time import epoch_ns_to_local, epoch_ns_to_time_of_day, epoch_ns_to_trade_date
from barline.operators.bars import drop_zero_volume as _drop_zero_volume
from barline.operators.store import clean_pull_batches, latest_bar_versions as _latest_bar_versions
from barline.operators.store import pull_revisions
from barline.session import checkpoint_root, new_work_dir
from barline.sources.catalog import catalog_renames as _catalog_renames
from barline.sources.catalog import flatten_catalog, malformed_catalog_docs
from barline.sources.store_io import read_bars, write_partitioned, write_table
from barline.sources.tables import read_catalog_docs, read_pulls, table_path


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_catalog(read_catalog_docs(spark, table_path(data_dir, "catalog_docs")))


def pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pulls(spark, table_path(data_dir, "kline_pulls"))


def flatten_contract_catalog(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """One row per instrument code with exchange, contract name and winning document.

    Documents whose body does not parse are skipped and written to a report table.
    """
    docs = read_catalog_docs(spark, table_path(data_dir, "catalog_docs"))
    write_table(malformed_catalog_docs(docs),
                report_path or f"{new_work_dir(spark, 'catalog-report')}/malformed_docs")
    return flatten_catalog(docs)


def catalog_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose contract name or exchange changed between catalog documents."""
    return _catalog_renames(read_catalog_docs(spark, table_path(data_dir, "catalog_docs")))


def cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_pull_batches(pulls(spark, data_dir), catalog(spark, data_dir))


def clean_kline_batches(spark: SparkSession, data_dir: str, staged_path: str | None = None) -> DataFrame:
    """Every pull as canonical daily bars, staged partitioned by symbol and read back."""
    path = staged_path or f"{new_work_dir(spark, 'staged')}/bars"
    write_partitioned(cleaned_batches(spark, data_dir), path, dynamic=False)
    staged = read_bars(spark, path, {"pull_id": T.LongType()})
    return staged.select("pull_id", "trade_date", "exchange", "name", "symbol", "open", "high", "low",
                         "close", "volume")


def drop_zero_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor rows without zero volume; missing volume is kept."""
    return _drop_zero_volume(pulls(spark, data_dir))


def feed_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor stamps as local time, time of day and trading date."""
    return pulls(spark, data_dir).select(
        "pull_id", "symbol", "datetime",
        epoch_ns_to_local("datetime").alias("local_time"),
        epoch_ns_to_time_of_day("datetime").alias("time_of_day"),
        epoch_ns_to_trade_date("datetime").alias("trade_date"))


def latest_bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent pull's version of every (symbol, stamp), before cleaning."""
    return _latest_bar_versions(pulls(spark, data_dir))


def pull_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars whose values changed between pulls."""
    return pull_revisions(pulls(spark, data_dir))


def list_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code the vendor offered, numbered in code-point order, with catalog labels.

    The ordinal is computed without a single-partition window: the distinct
    codes are range-partitioned and checkpointed, each partition's size gives
    its offset (one row per partition), and rows are numbered within their
    partition.
    """
    offered = pulls(spark, data_dir).groupBy("symbol").agg(F.count_distinct("pull_id").alias("pulls"))
    checkpoint_root(spark)
    ranged = (offered.repartitionByRange("symbol").sortWithinPartitions("symbol")
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global running sum over it is small by construction.
    offsets = sizes.select("_part", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        "ordinal", F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(
            Window.partitionBy("_part").orderBy("symbol")))
    labels = catalog(spark, data_dir).select("symbol", "exchange", "name")
    return (numbered.join(labels, "symbol", "left")
            .select("symbol", "exchange", "name", F.col("exchange").isNotNull().alias("in_catalog"),
                    F.col("ordinal").cast("long").alias("ordinal"), "pulls"))
