"""Reading a landed Parquet table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """What matches ``file_glob`` in ``folder`` as an unbounded stream with a declared schema: single files, or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern; Spark takes a plain path for a folder, and fails if it is a file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def run_until_caught_up(query_writer, checkpoint: str, available_now: bool = True):
    """Start a stream with its checkpoint; with ``available_now`` process what has landed and stop."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
