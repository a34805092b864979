"""A bar store in versions, so that a stopped write never harms what readers see.

New rows are written beside the old ones, and a manifest written last makes them current. It says which folder holds an instrument's
bars from which date on, so a new version writes only what changed and shares the rest with the versions before it, which stay
readable. One writer at a time; readers need no lock.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.schema import BAR_STORE_SCHEMA
from barline.sources.store_io import write_partitioned, write_table

FIRST_DAY, AFTER_LAST_DAY = dt.date(1600, 1, 1), dt.date(9999, 12, 31)  # wider than any bar's date
MANIFEST = "symbol string, written string, since date, until date"
MOST_LAYERS = 8  # folders that an instrument's bars may be spread over before they are written together again


def day() -> Column:
    """A bar's date; dateless bars count as older than all others."""
    return F.coalesce("trade_date", F.lit(FIRST_DAY))


def versions(spark: SparkSession, store: str, branch: str = "main") -> list[str]:
    """Folders of the complete versions of a branch, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/versions/{branch}/*/manifest/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = sorted(status.getPath().getParent().getParent().getName() for status in found or [])
    return [f"{store}/versions/{branch}/{name}" for name in names]


def newest(spark: SparkSession, store: str, branch: str = "main") -> str | None:
    """The current version of a branch; one that has none yet begins at the main branch."""
    found = versions(spark, store, branch) or versions(spark, store)
    return found[-1] if found else None


def manifest(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{version}/manifest")


def read_version(spark: SparkSession, store: str, version: str, more: dict[str, T.DataType] | None = None) -> DataFrame:
    """The bars of a version, with ``more`` columns if given. Only folders that it uses are read."""
    listed = manifest(spark, version)
    extra = [T.StructField(name, kind) for name, kind in {**(more or {}), "written": T.StringType()}.items()]
    schema = T.StructType([*BAR_STORE_SCHEMA.fields, *extra])
    folders = [f"{store}/bars/written={r.written}" for r in listed.select("written").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], schema).drop("written")
    bars = spark.read.schema(schema).option("basePath", f"{store}/bars").parquet(*folders)
    return bars.join(listed, ["symbol", "written"]).filter((day() >= F.col("since")) & (day() < F.col("until"))).select(
        *(name for name in schema.names if name != "written"))


def tails(spark: SparkSession, version: str | None, lows: DataFrame) -> DataFrame:
    """From which date each instrument of ``lows(symbol, since)`` has to be written.

    That is the given date, or the first day if the instrument is new or lies in too many folders already.
    """
    if version is None:
        return lows.withColumn("since", F.lit(FIRST_DAY))
    layers = manifest(spark, version).groupBy("symbol").agg(F.count("*").alias("layers"))
    whole = F.col("layers").isNull() | (F.col("layers") >= MOST_LAYERS)
    return lows.join(layers, "symbol", "left").select("symbol", F.when(whole, F.lit(FIRST_DAY)).otherwise(F.col("since")).alias("since"))


def publish(spark: SparkSession, store: str, bars: DataFrame, since: DataFrame, base: str | None = None, branch: str = "main",
            **tables: DataFrame) -> str:
    """Write a new version: ``base`` with each instrument of ``since(symbol, since)`` replaced from that date on by ``bars``.

    ``bars`` must be clustered by symbol. ``tables`` are kept with the version, under their names. All becomes current at once, when the
    manifest is complete; what a stopped call leaves behind is never read.
    """
    before = versions(spark, store, branch)
    name = f"{int(before[-1].rsplit('/', 1)[1].split('-')[0]) + 1 if before else 1:08d}-{uuid.uuid4().hex[:8]}"
    version = f"{store}/versions/{branch}/{name}"
    write_partitioned(bars, f"{store}/bars/written={name}", mode="error", dynamic=False, cluster=False)
    listed = since.select("symbol", F.lit(name).alias("written"), "since", F.lit(AFTER_LAST_DAY).alias("until"))
    if base:
        replaced = since.select("symbol", F.col("since").alias("replaced"))
        kept = manifest(spark, base).join(replaced, "symbol", "left").withColumn("until", F.least("until", "replaced")).drop("replaced")
        listed = kept.filter("since < until").unionByName(listed)
    for table, rows in tables.items():
        write_table(rows, f"{version}/{table}", mode="error")
    write_table(listed.coalesce(1), f"{version}/manifest", mode="error")
    return version
