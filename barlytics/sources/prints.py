"""Trade prints: the current state of every print.

A print may be delivered twice, corrected (same ``trade_id``, later
``received_at``) or cancelled (``trade_condition = 'X'``).  The row with the
latest ``received_at`` is the print's state, and a cancelled print is void.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def current_prints(ticks: DataFrame) -> DataFrame:
    """One row per live ``trade_id``: its latest state, cancels removed.

    An aggregate per ``trade_id`` with a map-side partial step: redelivered
    copies collapse before the shuffle, however often a print is repeated.
    """
    values = [c for c in ticks.columns if c != "trade_id"]
    latest = (ticks.groupBy("trade_id")
              .agg(F.max_by(F.struct(*values), "received_at").alias("_v"))
              .select("trade_id", *[F.col(f"_v.{c}").alias(c) for c in values]))
    return latest.where(F.col("trade_condition").isNull() | (F.col("trade_condition") != "X"))
