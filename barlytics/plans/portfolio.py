"""Run-level views across all symbols of a saved run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.functions.calendar import bar_year
from barlytics.operators.performance import yearly_performance, INF
from barlytics.plans.reports import load_trades
from barlytics.sources.tables import read_table, instruments_by_symbol


def _ledger_partials(trades: DataFrame, keys) -> DataFrame:
    """Per-group partial sums from which run-level metrics are rebuilt.

    Cents are summed as decimals, so equal totals tie exactly.
    """
    p = F.col("pnl_dollars")
    return trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(p > 0).alias("winners"),
        F.sum(p.cast("decimal(18,2)")).cast("double").alias("pnl"), F.sum(F.when(p > 0, p)).alias("gross_profit"),
        F.sum(F.when(p <= 0, p)).alias("gross_loss"))


def symbol_leaderboard(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top symbols of each saved run by total dollar P&L (ties by symbol).

    The ranking runs on one row per (run, symbol); Spark applies the limit
    per run before the final sort (a window group limit).
    """
    per_symbol = _ledger_partials(load_trades(spark, data_dir), ("run_id", "symbol")).select(
        "run_id", "symbol", "trades", F.coalesce("pnl", F.lit(0.0)).alias("total_pnl"),
        (F.lit(100.0) * F.col("winners") / F.col("trades")).alias("win_rate"))
    w = Window.partitionBy("run_id").orderBy(F.col("total_pnl").desc(), F.col("symbol").asc())
    return (per_symbol.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("run_id", "rank", "symbol", "trades", "total_pnl", "win_rate"))


def portfolio_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equity, peak and drawdown of each run's whole book.

    P&L is booked on the UTC date of the exit.  Days are aggregated before
    the per-run window, so that window sees one row per run and day.
    """
    t = load_trades(spark, data_dir, cluster_by=None)
    days = t.groupBy("run_id", F.to_date("exit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("exits"), F.coalesce(F.sum("pnl_dollars"), F.lit(0.0)).alias("day_pnl"))
    run = Window.partitionBy("run_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    eq = days.withColumn("equity", F.sum("day_pnl").over(run))
    eq = eq.withColumn("peak", F.max("equity").over(run))
    return eq.withColumn("drawdown", F.col("equity") - F.col("peak")).select(
        "run_id", "day", "exits", "day_pnl", "equity", "peak", "drawdown")


def open_positions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and symbols each run holds at the end of each day it traded.

    Positions held overnight after day d are trades with entry day <= d <
    exit day.  Each trade becomes a +1 event on its entry day and a -1 event
    on its exit day, and running sums over the run's days give the count.
    Symbols held follow the same way from per-symbol holdings: a symbol adds
    one when its own count turns positive and removes one when it returns
    to zero.
    """
    t = load_trades(spark, data_dir)
    entry_day, exit_day = F.to_date("entry_date"), F.to_date("exit_date")
    holds = entry_day < exit_day
    events = t.select("run_id", "symbol", F.explode(F.array(
        F.struct(entry_day.alias("day"), F.lit(1).alias("entries"), F.lit(0).alias("exits"),
                 F.when(holds, 1).otherwise(0).alias("delta")),
        F.struct(exit_day.alias("day"), F.lit(0).alias("entries"), F.lit(1).alias("exits"),
                 F.when(holds, -1).otherwise(0).alias("delta")))).alias("e"))
    per_symbol = events.groupBy("run_id", "symbol", F.col("e.day").alias("day")).agg(
        F.sum("e.entries").alias("entries"), F.sum("e.exits").alias("exits"), F.sum("e.delta").alias("delta"))
    sym_run = (Window.partitionBy("run_id", "symbol").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_symbol = per_symbol.withColumn("_held", F.sum("delta").over(sym_run))
    per_symbol = per_symbol.withColumn(
        "sym_delta", (F.col("_held") > 0).cast("int") - ((F.col("_held") - F.col("delta")) > 0).cast("int"))
    per_day = per_symbol.groupBy("run_id", "day").agg(
        F.sum("entries").cast("long").alias("entries"), F.sum("exits").cast("long").alias("exits"),
        F.sum("delta").alias("delta"), F.sum("sym_delta").alias("sym_delta"))
    run = Window.partitionBy("run_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("run_id", "day", F.sum("delta").over(run).cast("long").alias("positions"),
                          F.sum("sym_delta").over(run).cast("long").alias("symbols"), "entries", "exits")


def asset_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance of each saved run by asset class of the traded instruments.

    Trades are summed per (run, symbol) first; only those rows meet the
    security master, and the class totals are sums of the partials.
    """
    per_symbol = _ledger_partials(load_trades(spark, data_dir), ("run_id", "symbol"))
    classes = instruments_by_symbol(read_table(spark, data_dir, "instruments")).select("symbol", "asset_class")
    joined = per_symbol.join(classes, "symbol", "left")
    agg = joined.groupBy("run_id", "asset_class").agg(
        F.count(F.lit(1)).alias("symbols"), F.sum("trades").cast("long").alias("trades"),
        F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("total_pnl"),
        (F.lit(100.0) * F.sum("winners") / F.sum("trades")).alias("win_rate"),
        F.coalesce(F.sum("gross_profit"), F.lit(0.0)).alias("_gp"),
        F.coalesce(F.sum("gross_loss"), F.lit(0.0)).alias("_gl"))
    return agg.select("run_id", "asset_class", "symbols", "trades", "total_pnl", "win_rate",
                      F.when(F.col("_gl") == 0, F.lit(INF)).otherwise(F.abs(F.col("_gp") / F.col("_gl")))
                      .alias("profit_factor"))


def portfolio_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly performance of each run over all its symbols together."""
    return yearly_performance(load_trades(spark, data_dir, cluster_by=None), keys=("run_id",)).select(
        "run_id", "year", "trades", "win_rate", "total_pnl", "avg_pnl", "profit_factor", "sharpe", "sortino")


def results_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved results by run, asset class and year, with every subtotal and the grand total.

    A NULL in one of the three columns means "all".  Trades are summed per run,
    symbol and year first, so only those rows are repeated for the eight
    groupings.  Symbols outside the security master are of class 'unknown'.
    """
    trades = load_trades(spark, data_dir, cluster_by=None).withColumn("year", bar_year("entry_date"))
    classes = read_table(spark, data_dir, "instruments").groupBy("symbol").agg(F.min_by("asset_class", "instrument_id").alias("asset_class"))
    parts = _ledger_partials(trades, ("run_id", "symbol", "year")).join(classes, "symbol", "left") \
        .fillna("unknown", ["asset_class"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return parts.cube("run_id", "asset_class", "year").agg(
        F.sum("trades").alias("trades"), F.countDistinct("symbol").alias("symbols"), total("pnl").alias("total_pnl"),
        (F.lit(100.0) * F.sum("winners") / F.sum("trades")).alias("win_rate"),
        F.when(total("gross_loss") == 0, F.lit(INF)).otherwise(F.abs(total("gross_profit") / total("gross_loss"))).alias("profit_factor")) \
        .where("trades > 0")
