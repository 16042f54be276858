"""Streams over the trade-print feed: current prints and one-minute bars.

Prints arrive in ``received_at`` order with no lateness limit; a
redelivery repeats a row, a correction repeats a ``trade_id`` with a later
``received_at`` and a cancel does so with ``trade_condition = 'X'``.

The print feed job keeps, per ``(symbol, day)`` scope, the latest version
of every print and that scope's one-minute bars.  A micro-batch touches the
scopes of its own prints and the scopes of earlier versions of the same
prints (a correction can move a print to another minute or day); exactly
those scopes are rebuilt, so already written minutes change when late
prints, corrections or cancels arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.operators.bars import prints_to_bars
from barlytics.sources.epochs import path_exists
from barlytics.streaming.feeds import file_stream, start_batches
from barlytics.streaming.snapshots import merge_epochs, only_matching, read_current, write_epoch

SCOPE = ("symbol", "day")
PRINT_COLUMNS = ("trade_id", "symbol", "ts", "price", "size", "venue", "trade_condition", "received_at")
BAR_COLUMNS = ("symbol", "minute", "open", "high", "low", "close", "volume", "prints")


def _latest_versions(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("trade_id").orderBy(F.col("received_at").desc())
    return rows.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def _live(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("trade_condition").isNull() | (F.col("trade_condition") != "X"))


def apply_print_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of prints to the print state and minute bars under ``root``.

    The scopes of the batch's prints and of earlier versions of the same
    prints are rebuilt and written as epoch ``batch_id``; replaying a batch
    rewrites the same epoch, so no print is lost or counted twice.
    """
    state_root, bars_root = f"{root}/prints", f"{root}/minute_bars"
    for table in (state_root, bars_root):
        merge_epochs(spark, table, SCOPE)
    incoming = batch.select(*PRINT_COLUMNS).withColumn("day", F.to_date("ts"))
    state = read_current(spark, state_root, SCOPE, before_epoch=batch_id)
    scopes = incoming.select(*SCOPE)
    if state is not None:
        bounds = incoming.agg(F.min("trade_id"), F.max("trade_id")).first()
        ids = incoming.select("trade_id").distinct()
        earlier = only_matching(state.where(F.col("trade_id").between(bounds[0], bounds[1])), ids, ["trade_id"])
        scopes = scopes.unionByName(earlier.select(*SCOPE))
    scopes = scopes.distinct().persist()
    rows = incoming
    if state is not None:
        # The days are few; naming them lets the scan skip the rest of the state, which lies sorted by day.
        days = [r.day for r in scopes.select("day").distinct().collect()]
        rows = only_matching(state.where(F.col("day").isin(days)), scopes, SCOPE).unionByName(incoming)
    write_epoch(_latest_versions(rows).sortWithinPartitions(*SCOPE[::-1]), scopes, state_root, batch_id)
    # The epoch just written holds every current print of the touched scopes.
    rebuilt = spark.read.parquet(f"{state_root}/data/epoch={batch_id}")
    bars = prints_to_bars(_live(rebuilt), F.date_trunc("minute", "ts"), "minute")
    write_epoch(bars.withColumn("day", F.to_date("minute")), scopes, bars_root, batch_id)
    scopes.unpersist()


def start_print_feed(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, schema,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Maintain current prints and minute bars under ``root`` as prints land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_print_batch(spark, root, batch, batch_id)

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "print_feed", available_now)


def current_print_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Live prints: the latest version of every print, cancels removed."""
    state = read_current(spark, f"{root}/prints", SCOPE)
    return None if state is None else _live(_latest_versions(state)).select(*PRINT_COLUMNS)


def current_minute_bars(spark: SparkSession, root: str) -> DataFrame | None:
    bars = read_current(spark, f"{root}/minute_bars", SCOPE)
    return None if bars is None else bars.select(*BAR_COLUMNS)


def _latest_in_minute(prints: DataFrame) -> DataFrame:
    """The latest state of every print within its minute; redelivered copies collapse before the shuffle."""
    values = [c for c in PRINT_COLUMNS if c not in ("symbol", "trade_id")]
    return (prints.groupBy("symbol", "minute", "trade_id").agg(F.max_by(F.struct(*values), "received_at").alias("_p"))
            .select("symbol", "minute", "trade_id", "_p.*"))


def apply_late_tolerant_batch(spark: SparkSession, output_dir: str, batch: DataFrame, batch_id: int,
                              lateness: str = "10 minutes") -> None:
    """Emit the minutes that the watermark passes with this micro-batch, and keep the prints of later ones.

    The prints of open minutes wait in ``<output_dir>/_open/batch=N``, each
    with the watermarks of its batch and the one before (``closed`` and
    ``closed_before``, in microseconds).  A replay
    reads the folder of the batch before it and overwrites its own.
    """
    waiting, earlier = f"{output_dir}/_open/batch={batch_id}", f"{output_dir}/_open/batch={batch_id - 1}"
    minute_end = F.unix_micros("minute") + 60_000_000
    prints = batch.select(*PRINT_COLUMNS).where(F.col("ts").isNotNull()).withColumn("minute", F.date_trunc("minute", "ts"))
    closed = prints.agg(F.unix_micros(F.max("ts") - F.expr(f"INTERVAL {lateness}"))).first()[0]
    if path_exists(spark, earlier):
        kept = spark.read.parquet(earlier)
        passed, passed_before = kept.agg(F.max("closed"), F.max("closed_before")).first()
        closed = max(passed, passed if closed is None else closed)
        # A late print still makes a bar if the last micro-batch closed its minute without one.
        emitted = spark.read.parquet(f"{output_dir}/batch={batch_id - 1}").select(F.col("symbol").alias("_s"), F.col("minute").alias("_m"))
        late = (prints.where((minute_end <= passed) & (minute_end > passed_before))
                .join(emitted, F.col("symbol").eqNullSafe(F.col("_s")) & (F.col("minute") == F.col("_m")), "left_anti"))
        prints = prints.where(minute_end > passed).unionByName(late).unionByName(kept.drop("closed", "closed_before"))
    elif closed is None:
        return
    else:
        passed = 0
    latest = _latest_in_minute(prints)
    bars = prints_to_bars(_live(latest.where(minute_end <= closed)), F.col("minute"), "minute")
    bars.select(*BAR_COLUMNS).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
    # Few minutes are open, so their prints are picked before they are grouped.
    _latest_in_minute(prints.where(minute_end > closed)).withColumns(
        {"closed": F.lit(closed).cast("long"), "closed_before": F.lit(passed).cast("long")}).write.mode("overwrite").parquet(waiting)


def start_late_tolerant_bars(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                             schema, lateness: str = "10 minutes", max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Final one-minute bars that stop waiting for late prints after a watermark.

    The watermark trails the latest print time by ``lateness`` and moves at
    the end of each micro-batch.  Within it, redelivered prints count once, a
    correction replaces its print and a cancel removes it (the latest
    ``received_at`` of a trade within its minute wins); a minute is emitted
    once, when the watermark passes its end.  Later prints of emitted minutes
    are dropped.  Only the prints of open minutes are kept between micro-batches,
    so what is kept does not grow with a micro-batch's size.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_late_tolerant_batch(spark, output_dir, batch, batch_id, lateness)

    stream = file_stream(spark, landing_dir, schema, max_files_per_trigger)
    return start_batches(stream, handle, checkpoint_dir, "late_tolerant_bars", available_now)


def final_minute_bars(spark: SparkSession, output_dir: str) -> DataFrame:
    """The minutes emitted so far by the late-tolerant bars."""
    return spark.read.parquet(output_dir).select(*BAR_COLUMNS)
