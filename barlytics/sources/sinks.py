"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None,
                sort_within=None, mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` and return the path.

    With ``partition_by`` the rows of a folder are brought together first, and
    large folders split, so a task doesn't write a small file for each.
    ``sort_within`` sorts rows inside each output file (no global sort, so
    no single task sees all rows); CSV output gets a header line.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.format(fmt).save(path)
    return path
