"""Streaming reads of landing folders, and running a stream to completion.

A table's rows arrive as Parquet files in a landing folder. Spark's file
source tracks which files each micro-batch took in the query's checkpoint,
so a restarted query goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cepdim.schemas import TABLE_SCHEMAS
from cepdim.sources import paths


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of a table's rows with its declared schema.

    ``<source_dir>/<name>.parquet`` may be a folder that files land in, or a
    single file among other tables' files (then only that name is taken).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = paths.join(source_dir, f"{name}.parquet")
    if paths.is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Processes everything that has landed, in one or more micro-batches, then stops."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
