"""Streams over daily bar download batches: history, signals and the ledger.

Each micro-batch of download rows is added to the bar history as an epoch of
its own, and the results of the symbols it
touches are recomputed: late and revised bars change indices, signals and
trades of later bars.  Signals are recomputed from the whole current series,
trades from the last exit before the earliest changed bar.  Symbols never
affect each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.operators.ledger import admitted_positions, price_trades
from barlytics.operators.signals import with_signals
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.sources.history import PRICE_COLUMNS, read_history_table, symbols_of_batch, upsert_history_table
from barlytics.streaming.feeds import file_stream, start_batches
from barlytics.streaming.snapshots import merge_epochs, read_current, write_epoch

SIGNAL_COLUMNS = ("symbol", "ts", "bar_index", "strength", "rolling_low", "signal_entry", "signal_exit")


BAR_COLUMNS = ("symbol", "ts", *PRICE_COLUMNS)


def _settled_trades(ledger: DataFrame, touched: DataFrame) -> DataFrame:
    """Trades of the touched symbols that closed before their earliest changed bar: nothing in them can change."""
    return (ledger.join(touched.hint("shuffle_hash"), "symbol")
            .where(F.col("exit_date") < F.col("changed_from")).select(*ledger.columns))


def _restart_points(settled: DataFrame, lookback: int) -> DataFrame:
    """Per symbol, where its ledger can be taken up again after its settled trades.

    All positions are closed at the last settled exit, ``flat_index``.  The
    rolling low there needs ``lookback`` earlier bars, so bars are read from
    ``from_ts``, the latest entry or exit at least that far back; its ordinal
    is ``from_index``.  Both are null if there is none: the series is then
    read from its start.
    """
    flat = F.max("exit_index").over(Window.partitionBy("symbol"))
    fills = F.explode(F.array(F.struct(F.col("entry_index").alias("index"), F.col("entry_date").alias("ts")),
                              F.struct(F.col("exit_index").alias("index"), F.col("exit_date").alias("ts"))))
    far_back = F.when(F.col("fill.index") <= F.col("flat_index") - lookback, F.col("fill"))
    return (settled.withColumn("flat_index", flat).select("symbol", "flat_index", fills.alias("fill"))
            .groupBy("symbol", "flat_index").agg(F.max(far_back).alias("start"))
            .select("symbol", "flat_index", F.col("start.ts").alias("from_ts"), F.col("start.index").alias("from_index")))


def start_history_merge(spark: SparkSession, landing_dir: str, history_path: str, checkpoint_dir: str,
                        schema, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Upsert download batches into the history table as they land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_history_table(spark, history_path, batch, batch_id)

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "history_merge", available_now)


def apply_signal_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, schema,
                       params: StrategyParams = DEFAULT_PARAMS) -> None:
    """Apply one micro-batch of download rows to the signal table under ``root``.

    The touched symbols' signals are recomputed from their whole series and
    written as epoch ``batch_id``; a signal that a late or revised bar
    invalidates is retracted because its symbol's newer epoch lacks it.
    """
    history_path = f"{root}/history"
    merge_epochs(spark, f"{root}/signals", ("symbol",))
    upsert_history_table(spark, history_path, batch, batch_id)
    touched = symbols_of_batch(spark, history_path, schema, batch_id).select("symbol")
    bars = read_history_table(spark, history_path, schema, touched, BAR_COLUMNS)
    sig = with_signals(bars, params).where(F.col("signal_entry") | F.col("signal_exit"))
    write_epoch(sig.select(*SIGNAL_COLUMNS), touched, f"{root}/signals", batch_id)


def start_signal_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, schema,
                        params: StrategyParams = DEFAULT_PARAMS, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep entry and exit signals current; a later batch can retract a signal."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_signal_batch(spark, root, batch, batch_id, schema, params)

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "daily_signals", available_now)


def apply_ledger_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, schema,
                       params: StrategyParams = DEFAULT_PARAMS) -> None:
    """Apply one micro-batch of download rows to the ledger under ``root``.

    The batch is upserted into the history, then the ledgers of the symbols
    it touches are brought up to date and written as epoch ``batch_id``.
    Trades that closed before a symbol's earliest changed bar stay as they
    are, and the rule runs on from the last of them, so a batch costs what it
    changes and not the whole series; a late bar reaches back as far as it
    has to.  Both steps are idempotent, so replaying a batch after a stop at
    any point between or inside them gives the same ledger.  One ledger is
    kept under one set of ``params``.
    """
    history_path = f"{root}/history"
    merge_epochs(spark, f"{root}/ledger", ("symbol",))
    upsert_history_table(spark, history_path, batch, batch_id)
    touched = symbols_of_batch(spark, history_path, schema, batch_id)
    earlier = read_current(spark, f"{root}/ledger", ("symbol",), before_epoch=batch_id)
    if earlier is None:
        signals = with_signals(read_history_table(spark, history_path, schema, touched, BAR_COLUMNS), params)
    else:
        settled = _settled_trades(earlier, touched)
        starts = touched.join(_restart_points(settled, params.lookback), "symbol", "left")
        bars = read_history_table(spark, history_path, schema, starts, (*BAR_COLUMNS, "flat_index", "from_index"))
        signals = with_signals(bars, params).withColumn(
            "bar_index", F.col("bar_index") + F.coalesce("from_index", F.lit(0)))
        # The exit signal of the last settled exit is on the bar before it.
        open_again = F.col("bar_index") >= F.coalesce(F.col("flat_index") - 1, F.lit(0))
        signals = signals.withColumns({c: F.col(c) & open_again for c in ("signal_entry", "signal_exit")})
    ledger = price_trades(admitted_positions(signals, params.max_open), params.point_value)
    if earlier is not None:
        ledger = ledger.unionByName(settled)
    write_epoch(ledger, touched.select("symbol"), f"{root}/ledger", batch_id)


def start_ledger_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, schema,
                        params: StrategyParams = DEFAULT_PARAMS, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Keep the closed-trade ledger current while download batches land.

    Progress is the streaming checkpoint: a restart resumes after the last
    committed batch, and a batch interrupted mid-run is replayed into the
    same epoch, so no position is lost or written twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_ledger_batch(spark, root, batch, batch_id, schema, params)

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "ledger", available_now)


def current_signals(spark: SparkSession, root: str) -> DataFrame | None:
    return read_current(spark, f"{root}/signals", ("symbol",))


def current_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    return read_current(spark, f"{root}/ledger", ("symbol",))
