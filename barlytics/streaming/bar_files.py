"""Stream of downloaded CSV files landing in a download folder.

Every file is parsed once, in the micro-batch that brings it, and its typed
lines and its layout are appended under the batch id (a replay overwrites
the same batch).  The current bar table is resolved at read time: per path
only the latest download counts, and if that download is rejected the
symbol has no bars, so bars of a superseded download disappear without any
file being deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.sources.bar_files import file_layouts, typed_lines, rejected_files, last_line_bars
from barlytics.streaming.feeds import file_stream, start_batches
from barlytics.sources.epochs import path_exists

LAYOUT_COLUMNS = ("file_id", "path", "symbol", "downloaded_at", "missing")


def start_bar_file_ingest(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, schema,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Parse CSV bar files as they land; rejected files go to a quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        layouts = file_layouts(batch).persist()
        typed_lines(layouts).write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")
        rejected_files(layouts).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        layouts.select(*LAYOUT_COLUMNS).write.mode("overwrite").parquet(f"{root}/files/batch={batch_id}")
        layouts.unpersist()

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "bar_file_ingest", available_now)


def current_file_bars(spark: SparkSession, root: str) -> DataFrame | None:
    """Bars of the latest download of every path, when that download is usable."""
    if not path_exists(spark, f"{root}/files"):
        return None
    files = spark.read.parquet(f"{root}/files").drop("batch")
    latest = files.groupBy("path").agg(F.max("downloaded_at").alias("downloaded_at"))
    current = files.join(latest, ["path", "downloaded_at"]).where(F.col("missing").isNull()).select("file_id")
    lines = spark.read.parquet(f"{root}/lines").drop("batch").join(current, "file_id", "left_semi")
    return last_line_bars(lines)
