"""Epoch snapshots: per-scope replacement of results without in-place updates.

A job that recomputes the results of some scopes (symbols, or symbol-days)
in micro-batch ``N`` writes those results to ``<root>/data/epoch=N`` and the
list of recomputed scopes to ``<root>/scope/epoch=N``.  The current table
takes, for every scope, the rows of the latest epoch that recomputed it, so:

- a scope whose results shrink or vanish is retracted (its older rows are
  no longer current) without deleting files;
- a replayed micro-batch reads only earlier epochs and overwrites its own,
  which is idempotent;
- a stop between the two writes leaves an epoch without a scope list, which
  readers ignore until the replay completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.sources.epochs import Epoch, last_batch, live_epochs, merge_due, read_epochs


def write_epoch(data: DataFrame, scope: DataFrame, root: str, epoch: int) -> None:
    """Write recomputed rows and the scopes they replace for micro-batch ``epoch``."""
    data.write.mode("overwrite").parquet(f"{root}/data/epoch={epoch}")
    scope.distinct().write.mode("overwrite").parquet(f"{root}/scope/epoch={epoch}")


def merge_epochs(spark: SparkSession, root: str, scope_cols) -> None:
    """Merge earlier epochs when enough have gathered, so that readers open few folders.

    The merged scope list is written last and is what readers go by.
    """
    def merge(epochs: list[Epoch], name: str) -> None:
        _current(spark, root, scope_cols, epochs).write.mode("overwrite").parquet(f"{root}/data/epoch={name}")
        read_epochs(spark, f"{root}/scope", epochs).select(*scope_cols).distinct() \
            .write.mode("overwrite").parquet(f"{root}/scope/epoch={name}")

    merge_due(spark, f"{root}/scope", merge)


def only_matching(rows: DataFrame, wanted: DataFrame, cols) -> DataFrame:
    """Rows whose ``cols`` occur in ``wanted``, a list that grows with the data.

    Both sides are shuffled and sorted: a broadcast would send the list
    through the driver again in every micro-batch.
    """
    return rows.join(wanted.hint("merge"), list(cols), "left_semi")


def _current(spark: SparkSession, root: str, scope_cols, epochs: list[Epoch]) -> DataFrame:
    latest = read_epochs(spark, f"{root}/scope", epochs).groupBy(*scope_cols).agg(F.max(last_batch()).alias("_batch"))
    data = read_epochs(spark, f"{root}/data", epochs).withColumn("_batch", last_batch())
    return only_matching(data, latest, [*scope_cols, "_batch"]).drop("epoch", "_batch")


def read_current(spark: SparkSession, root: str, scope_cols, before_epoch: int | None = None) -> DataFrame | None:
    """Current rows: per scope, the rows of the latest epoch that recomputed it.

    With ``before_epoch`` only earlier epochs count: the state a micro-batch
    saw when it first ran, so a replay of it reads neither its own earlier
    output nor a folder it is about to overwrite.  Returns ``None`` when no
    such epoch is complete.
    """
    epochs = [e for e in live_epochs(spark, f"{root}/scope") if before_epoch is None or e.last < before_epoch]
    return _current(spark, root, scope_cols, epochs) if epochs else None
