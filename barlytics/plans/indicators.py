"""Indicator and signal jobs on current daily bars (default rule unless given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.functions.calendar import bar_date
from barlytics.functions.strength import strength_trading, strength_indicator, strength_signal_log
from barlytics.operators.ledger import position_plan
from barlytics.operators.signals import indicator_table, with_signals, signal_log, with_next_fill, with_episode
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.common import load_current_bars, finish
from barlytics.sources.tables import read_table, instruments_by_symbol

STRENGTH_PERCENTILES = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def strength_indicator_table(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Bar strength and threshold tag of every current bar (no rolling-low test)."""
    table = indicator_table(load_current_bars(spark, data_dir, cluster_by_symbol=False), params).select(
        "symbol", "ts", "open", "close", "high", "low", "strength", "tag")
    return finish(table, output_dir, "indicator")


def strength_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar strength of every bar under the trading, indicator and signal-log policies."""
    bars = load_current_bars(spark, data_dir, cluster_by_symbol=False)
    return bars.select("symbol", "ts", strength_trading().alias("strength_trading"),
                       strength_indicator().alias("strength_indicator"),
                       strength_signal_log().alias("strength_signal_log"))


def entry_exit_signals(spark: SparkSession, data_dir: str,
                       params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Entry and exit flags of every current bar, with strength and rolling low."""
    return with_signals(load_current_bars(spark, data_dir), params).select(
        "symbol", "ts", "bar_index", "strength", "rolling_low", "signal_entry", "signal_exit")


def signal_counts(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Bars, entry signals and exit signals per symbol (the last bar counts too)."""
    sig = with_signals(load_current_bars(spark, data_dir), params)
    return sig.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"),
                                     F.count_if("signal_entry").alias("entry_signals"),
                                     F.count_if("signal_exit").alias("exit_signals"))


def signal_log_export(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Log of entry and exit signal bars, one row per bar and tag.

    With ``output_dir`` the log is written as headed CSV sorted by symbol
    and time (a range-partitioned sort, so no single task sorts it all).
    """
    log = signal_log(load_current_bars(spark, data_dir), params)
    if output_dir:
        return finish(log.orderBy("symbol", "ts", "tag"), output_dir, "signal_log", fmt="csv")
    return log


def next_bar_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signal bar with the next bar of its symbol, where it would fill."""
    sig = with_next_fill(with_signals(load_current_bars(spark, data_dir), DEFAULT_PARAMS))
    return sig.where(F.col("signal_entry") | F.col("signal_exit")).select(
        "symbol", "ts", "bar_index", "signal_entry", "signal_exit",
        F.col("fill.index").alias("fill_index"), F.col("fill.ts").alias("fill_ts"),
        F.col("fill.open").alias("fill_open"))


def exit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episode of every bar: exit signals on bars up to and including it."""
    return with_episode(with_signals(load_current_bars(spark, data_dir), DEFAULT_PARAMS)).select(
        "symbol", "ts", "bar_index", "episode")


def latest_entry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose most recent bar carries an entry signal, to buy at the next open.

    ``open_positions`` is the number of positions the default rule holds
    after that bar: admitted entries not yet closed by an exit fill.
    """
    sig = with_signals(load_current_bars(spark, data_dir), DEFAULT_PARAMS)
    plan = position_plan(sig, DEFAULT_PARAMS.max_open)
    last = plan.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "strength", "low", "rolling_low", "signal_entry"), "ts").alias("_last"),
        F.count_if(F.col("admitted") & F.col("exit_fill").isNull()).cast("int").alias("open_positions"))
    candidates = last.where("_last.signal_entry").select(
        "symbol", "_last.ts", "_last.strength", "_last.low", "_last.rolling_low", "open_positions")
    classes = instruments_by_symbol(read_table(spark, data_dir, "instruments")).select("symbol", "asset_class")
    return candidates.join(classes, "symbol", "left").select(
        "symbol", "ts", "strength", "low", "rolling_low", "asset_class", "open_positions")


def signal_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: symbols with a bar, entry and exit signals, and the entry share.

    Counted per (symbol, day) on the symbol partitioning first, so only
    small per-day partial counts are shuffled.
    """
    sig = with_signals(load_current_bars(spark, data_dir), DEFAULT_PARAMS)
    per_symbol = sig.groupBy("symbol", bar_date("ts").alias("day")).agg(
        F.count_if("signal_entry").alias("_entries"), F.count_if("signal_exit").alias("_exits"))
    return (per_symbol.groupBy("day").agg(F.count(F.lit(1)).alias("symbols"),
                                          F.sum("_entries").cast("long").alias("entry_signals"),
                                          F.sum("_exits").cast("long").alias("exit_signals"))
            .withColumn("entry_share", F.col("entry_signals") / F.col("symbols")))


def strength_quantiles_approx(spark: SparkSession, data_dir: str,
                              percentiles=STRENGTH_PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate strength percentiles per symbol, to calibrate thresholds.

    ``percentile_approx`` keeps a bounded quantile sketch per symbol and
    merges partial sketches, so no symbol's values are gathered in one place.
    """
    bars = load_current_bars(spark, data_dir, cluster_by_symbol=False)
    qs = bars.groupBy("symbol").agg(
        F.percentile_approx(strength_trading(), list(percentiles), accuracy).alias("_q"))
    return explode_percentiles(qs, ("symbol",), percentiles, "strength_value")


def explode_percentiles(df: DataFrame, keys, percentiles, out: str) -> DataFrame:
    """One row per key and percentile from an array column ``_q`` of values."""
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return (df.select(*keys, ps.alias("_ps"), F.posexplode("_q").alias("_i", out))
            .select(*keys, F.element_at("_ps", F.col("_i") + 1).alias("p"), out))
