"""Writing the bar store: staged batches, the current table and its snapshot.

The store is Parquet partitioned by ``symbol``, zstd level 9, 100,000-row
row groups and 1 MiB pages. A refresh rewrites only the partitions of the
instruments it touched (dynamic partition overwrite), and a read filtered on
``symbol`` reads only those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barline.schema import BAR_STORE_SCHEMA

STORE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.block.row.count.limit": "100000",
    "parquet.page.size": str(1024 * 1024),
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_bars(spark: SparkSession, path: str, more: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read a folder of stored bars, with ``more`` columns if given.

    The declared schema keeps codes such as ``000001`` as text in the partition folders' names, and lets an
    empty folder read as an empty table.
    """
    extra = [T.StructField(name, kind) for name, kind in (more or {}).items()]
    return spark.read.schema(T.StructType([*BAR_STORE_SCHEMA.fields, *extra])).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("symbol",),
                      mode: str = "overwrite", dynamic: bool = True, cluster: bool = True) -> None:
    """Write ``df`` as the store's Parquet layout.

    ``cluster`` first hash-partitions rows by the partition columns, so each
    task writes one file per partition value instead of one per value per task.
    ``dynamic`` replaces only the partitions present in ``df``.
    """
    out = df.repartition(*partition_by) if cluster else df
    writer = out.write.mode(mode).options(**STORE_WRITE_OPTIONS).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write an unpartitioned result table (quarantines, reports, progress records)."""
    df.write.mode(mode).options(**STORE_WRITE_OPTIONS).parquet(path)


def check_distinct_paths(**paths: str) -> None:
    """Refuse folders that coincide or nest: a write would replace data the job still reads."""
    named = [(name, path.rstrip("/")) for name, path in paths.items()]
    for i, (a, pa) in enumerate(named):
        for b, pb in named[i + 1:]:
            if pa == pb or pa.startswith(pb + "/") or pb.startswith(pa + "/"):
                raise ValueError(f"{a} and {b} must be separate folders: {pa!r}, {pb!r}")


def snapshot_store(spark: SparkSession, current_path: str, snapshot_path: str) -> DataFrame:
    """Copy the current store to ``snapshot_path``, replacing any earlier snapshot.

    The copy is a distributed read and write of the rows as stored (NaN kept).
    A missing or unreadable current store raises, which stops a refresh
    before anything is overwritten.
    """
    check_distinct_paths(current=current_path, snapshot=snapshot_path)
    if not path_exists(spark, current_path):
        raise FileNotFoundError(f"store to snapshot does not exist: {current_path}")
    write_partitioned(read_bars(spark, current_path), snapshot_path, dynamic=False)
    return read_bars(spark, snapshot_path)
