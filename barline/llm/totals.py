"""Running totals over tables of any size, with no window that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def running_total(df: DataFrame, value: Column, key: str, by: str, rows: int) -> DataFrame:
    """Add ``before``: the total of ``value`` over earlier rows of the same ``by``, in order of a hash of ``key``.

    ``key`` is unique. ``rows`` is about the size of ``df``: rows are dealt to as many hash buckets as keep each
    near twenty thousand rows, totalled per bucket, and shifted by the totals of earlier buckets.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumns({"_bucket": F.pmod(F.xxhash64(key), F.lit(buckets)), "_value": value.cast("long")})
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy(by, "_bucket").agg(F.sum("_value").alias("_sum")).select(
        by, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(by, "_bucket").orderBy(F.xxhash64(key), key).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(
        shift, [by, "_bucket"]).withColumn("before", F.col("_shift") + F.col("_within")).drop(
        "_bucket", "_value", "_shift", "_within")
