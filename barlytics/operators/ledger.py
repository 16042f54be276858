"""The trading rule as windows: admitted entries, exit matching and P&L.

The rule, evaluated per series in bar order: a signal on bar ``T`` fills at
the open of ``T + 1``; on each bar an exit signal first closes every open
position, then an entry signal opens one if fewer than ``max_open`` are open.
Signals on the last bar never fill and positions still open at the end are
not reported.

Because an exit closes everything and the exit test does not depend on the
positions, the state resets at every exit.  So, per series:

1. ``fill`` is the next bar's index, time and open (``lead``);
2. ``episode`` counts exit signals up to and including the bar;
3. fillable entries are ranked inside their episode by a running count,
   and those ranked within the cap are admitted;
4. ``exit_fill`` is the fill of the nearest later exit signal, found with a
   running ``last(ignorenulls)`` over the series in descending order.

All of it runs on one hash partitioning by the series key and two sorts,
with no Python and no per-row loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barlytics.functions.rounding import round_cents
from barlytics.operators.signals import with_next_fill, with_episode

LEDGER_COLUMNS = ("entry_date", "entry_price", "entry_index", "exit_date", "exit_price",
                  "exit_index", "pnl_points", "pnl_dollars", "result")


def position_plan(signals: DataFrame, max_open, keys=("symbol",), order="ts") -> DataFrame:
    """Per bar: fill, episode, rank among fillable entries, and exit fill.

    ``max_open`` may be an int, ``None`` (no cap) or a Column (a cap per
    row, NULL meaning no cap).  Adds ``fill``, ``episode``, ``entry_rank``
    (NULL unless the bar holds a fillable entry), ``admitted`` and
    ``exit_fill``.  Windows order by ``order`` (the bar time, unique per
    series), the order the bar ordinals were given in, so the ascending
    windows reuse one sort.
    """
    asc = Window.partitionBy(*keys).orderBy(order)
    run = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    df = signals if "fill" in signals.columns else with_next_fill(signals, keys, order)
    df = with_episode(df, keys, order)
    fillable = (F.col("signal_entry") & F.col("fill").isNotNull()).cast("long")
    df = df.withColumn("_fillable", fillable).withColumn("_cum", F.sum("_fillable").over(run))
    df = df.withColumn("_base", F.last(F.when(F.col("signal_exit"), F.col("_cum") - F.col("_fillable")),
                                       ignorenulls=True).over(run))
    df = df.withColumn("entry_rank", F.when(F.col("_fillable") == 1,
                                            (F.col("_cum") - F.coalesce(F.col("_base"), F.lit(0))).cast("int")))
    if max_open is None:
        admitted = F.col("entry_rank").isNotNull()
    else:
        cap = max_open if isinstance(max_open, F.Column) else F.lit(max_open)
        admitted = F.col("entry_rank").isNotNull() & (cap.isNull() | (F.col("entry_rank") <= cap))
    df = df.withColumn("admitted", F.coalesce(admitted, F.lit(False)))
    df = df.withColumn("exit_fill", F.last(F.when(F.col("signal_exit"), F.col("fill")),
                                           ignorenulls=True).over(later))
    return df.drop("_fillable", "_cum", "_base")


def signal_rows(signals: DataFrame, keys=("symbol",), order="ts") -> DataFrame:
    """Only the bars with a signal, each carrying its fill.

    Episodes, ranks and exit fills depend only on entry and exit bars once
    every bar knows its fill, so the position windows can run on these rows
    alone: the same result from far fewer rows.
    """
    df = signals if "fill" in signals.columns else with_next_fill(signals, keys, order)
    return df.where(F.col("signal_entry") | F.col("signal_exit"))


def admitted_positions(signals: DataFrame, max_open, keys=("symbol",), order="ts", also=()) -> DataFrame:
    """One row per entry signal that opens a position, closed or not.

    Columns: the keys, signal_index, episode, rank, fill_index, fill_ts,
    fill_open, and exit_index, exit_ts, exit_open of the closing fill (NULL
    for a position never closed), and the columns of the signal bar named in
    ``also``.
    """
    plan = position_plan(signal_rows(signals, keys, order), max_open, keys, order)
    return plan.where("admitted").select(
        *keys, F.col("bar_index").alias("signal_index"), "episode", F.col("entry_rank").alias("rank"),
        F.col("fill.index").alias("fill_index"), F.col("fill.ts").alias("fill_ts"),
        F.col("fill.open").alias("fill_open"),
        F.col("exit_fill.index").alias("exit_index"), F.col("exit_fill.ts").alias("exit_ts"),
        F.col("exit_fill.open").alias("exit_open"), *also)


def price_trades(positions: DataFrame, point_value=20.0, keys=("symbol",)) -> DataFrame:
    """Closed positions priced: points, dollars, result, then cent rounding.

    Points are ``exit - entry`` and dollars ``points x point_value`` from the
    unrounded prices, and ``result`` is 'win' when points are above 0, else
    'loss' (a missing price gives NULL P&L and 'loss').  Each number is then
    rounded to cents on its own.  ``point_value`` is a number or a Column.
    """
    pv = point_value if isinstance(point_value, F.Column) else F.lit(float(point_value))
    points = F.col("exit_open") - F.col("fill_open")
    closed = positions.where(F.col("exit_index").isNotNull())
    return closed.select(
        *keys,
        F.col("fill_ts").alias("entry_date"), round_cents("fill_open").alias("entry_price"),
        F.col("fill_index").alias("entry_index"),
        F.col("exit_ts").alias("exit_date"), round_cents("exit_open").alias("exit_price"),
        F.col("exit_index").alias("exit_index"),
        round_cents(points).alias("pnl_points"), round_cents(points * pv).alias("pnl_dollars"),
        F.when(points > 0, F.lit("win")).otherwise(F.lit("loss")).alias("result"))


def trade_ledger(signals: DataFrame, max_open=3, point_value=20.0, keys=("symbol",), order="ts") -> DataFrame:
    """Signals to the closed-trade ledger, one row per closed position."""
    return price_trades(admitted_positions(signals, max_open, keys, order), point_value, keys)


def ledger_totals(ledger: DataFrame, keys=("symbol",)) -> DataFrame:
    """Trades, total points and dollars, and wins and losses by stored result."""
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("pnl_points"), F.lit(0)).cast("double").alias("total_points"),
        F.coalesce(F.sum("pnl_dollars"), F.lit(0)).cast("double").alias("total_dollars"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"))
