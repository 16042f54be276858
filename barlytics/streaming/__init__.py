"""Structured Streaming jobs that keep the tables current as data lands.

Sources are landing folders of Parquet files (download batches, print
slices, downloaded CSV rows) read with ``readStream``.  Each job processes
micro-batches with ``foreachBatch`` and commits its progress to a streaming
checkpoint, so a restart resumes after the last committed batch.  Writes are
idempotent per batch id, so a batch replayed after a stop changes nothing.
"""

from barlytics.streaming.snapshots import write_epoch, read_current
from barlytics.streaming.feeds import file_stream, run_to_completion

__all__ = ["write_epoch", "read_current", "file_stream", "run_to_completion"]
