"""Saved trade ledgers of backtest runs.

A saved row is one closed position of a run and symbol.  Rows repeating
``(run_id, symbol, entry_index)`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

TRADE_KEY = ("run_id", "symbol", "entry_index")


def saved_trades(trade_records: DataFrame, cluster_by=("run_id", "symbol")) -> DataFrame:
    """The saved trades with repeated rows collapsed.

    With ``cluster_by``, a prefix of the trade key, rows are hash-partitioned
    by it first, and the de-duplication and the per-ledger windows and
    aggregates that follow all use that one shuffle.  Without it, copies
    collapse before the shuffle on the trade key.
    """
    rows = trade_records.repartition(*cluster_by) if cluster_by else trade_records
    return rows.dropDuplicates(list(TRADE_KEY))


def flag_trades(trades: DataFrame) -> DataFrame:
    """Adds ``valid``: false for a trade no report should trust.

    A trade is invalid when its exit price or P&L is missing, when it exits
    on or before its entry bar or before its entry date, or when its result
    is not exactly 'win' or 'loss'.
    """
    invalid = (F.col("exit_price").isNull() | F.col("pnl_points").isNull()
               | F.col("pnl_dollars").isNull()
               | (F.col("exit_index") <= F.col("entry_index"))
               | (F.col("exit_date") < F.col("entry_date"))
               | ~F.coalesce(F.col("result").isin("win", "loss"), F.lit(False)))
    return trades.withColumn("valid", ~F.coalesce(invalid, F.lit(False)))


LEDGER_CSV_SCHEMA = ("symbol string, entry_date timestamp, entry_price decimal(18,2), entry_index long, "
                     "exit_date timestamp, exit_price decimal(18,2), exit_index long, pnl_points decimal(18,2), "
                     "pnl_dollars decimal(18,2), result string")


def read_ledger_csv(spark, path: str, schema: str = LEDGER_CSV_SCHEMA) -> DataFrame:
    """Reload a ledger written as headed CSV, with a fixed schema.

    An empty ledger (a header only, or no file) gives no rows, not an error.
    """
    return (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").csv(path))
