"""Jobs that study the print feed: sessions, price profiles and how orders would have filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.operators.ledger import admitted_positions
from barlytics.operators.order_fills import fill_day_orders
from barlytics.operators.signals import with_signals
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.common import finish
from barlytics.plans.prints import daily_print_bars, load_prints

SILENCE_SECONDS = 1800
"""A symbol's session ends when nothing prints for longer than this."""

SKETCH_SIZE = 800
"""Size of a price sketch; its ranks are then off by well under 1% of the prints."""

PROFILE = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def sessions_of(prints: DataFrame, silence: int = SILENCE_SECONDS) -> DataFrame:
    """Sessions of each symbol, split where it was silent for more than ``silence`` seconds.

    Prints inside one time slot of that length can't be far enough apart to
    split, so slots are aggregated first, partly before the shuffle.  What is
    left to order per symbol grows with the calendar, not with its prints.
    """
    slots = prints.groupBy("symbol", F.floor(F.unix_timestamp("ts") / silence).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("prints"), F.sum("size").alias("volume"))
    series = Window.partitionBy("symbol").orderBy("first")
    gap = (F.unix_micros("first") - F.unix_micros(F.lag("last").over(series))) / 1e6
    slots = slots.withColumn("gap", gap).withColumn("begins", F.col("gap").isNull() | (F.col("gap") > silence))
    numbered = slots.withColumn("session", F.sum(F.col("begins").cast("long")).over(series))
    return numbered.groupBy("symbol", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("prints").alias("prints"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.min(F.when(F.col("begins"), F.col("gap"))).alias("silent_seconds"))


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each symbol really traded, and how long its feed was silent before."""
    return sessions_of(load_prints(spark, data_dir)).drop("session")


def daily_price_sketches(prints: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One mergeable price sketch per symbol and UTC day; NaN prices don't count."""
    return prints.where(~F.isnan("price")).groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("prints"), F.kll_sketch_agg_double("price", size).alias("sketch"))


def period_profiles(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Price quantiles of every day, month and year, from daily sketches alone."""
    periods = F.inline(F.array(*(F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("period_start"))
                                 for p in ("day", "month", "year"))))
    merged = sketches.select("symbol", "prints", "sketch", periods).groupBy("symbol", "period", "period_start").agg(
        F.sum("prints").alias("prints"), F.kll_merge_agg_double("sketch", size).alias("sketch"))
    return merged.select("symbol", "period", "period_start", "prints",
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PROFILE.items()))


def price_profile_by_period(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Approximate price quantiles per symbol and day, month or year.

    With ``output_dir`` the daily sketches are written as ``daily_price_sketches``
    and the answers come from that table; a new day adds its rows and no print
    is read again.
    """
    return period_profiles(finish(daily_price_sketches(load_prints(spark, data_dir)), output_dir, "daily_price_sketches"))


def fill_slippage(spark: SparkSession, data_dir: str, units: int = 100, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """What each trade's two orders would have paid, against the open that the backtest assumes.

    The rule runs on daily bars of the prints.  Each order is placed at the
    start of its fill bar's day and filled from the prints that follow.
    """
    prints = load_prints(spark, data_dir)
    bars = daily_print_bars(prints).withColumn("ts", F.col("day").cast("timestamp")).repartition("symbol")
    trades = admitted_positions(with_signals(bars, params), params.max_open).where("exit_index IS NOT NULL")
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.to_date(f"{bar}_ts").alias("day"), F.col(f"{bar}_open").alias("bar_open"))
                      for side, bar in (("entry", "fill"), ("exit", "exit"))))
    orders = trades.select("symbol", F.col("fill_index").alias("entry_index"), F.inline(sides))
    cost = F.when(F.col("side") == "entry", 1).otherwise(-1) * (F.col("fill_price") - F.col("bar_open"))
    return fill_day_orders(prints, orders, units).select(
        "symbol", "entry_index", "side", "bar_open", "filled_units", "fill_price", "filled_at", F.round(cost, 6).alias("slippage"))
