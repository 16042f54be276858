"""Landing-folder stream sources and a runner for catch-up runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_batches(stream: DataFrame, handler, checkpoint_dir: str, name: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start ``foreachBatch(handler)`` with a checkpoint; ``available_now`` drains what landed."""
    writer = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for a catch-up run to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
