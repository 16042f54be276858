"""Bar strength, entry and exit signals, fills and exit episodes.

Signals of bar ``T`` act at the open of bar ``T + 1``.  An exit signal closes
every open position, so the exits cut each series into independent
episodes; that is what lets the day-by-day trading rule run as windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barlytics.functions.strength import (
    strength_trading, strength_indicator, strength_signal_log, threshold_tag,
)
from barlytics.operators.bars import with_bar_index, rolling_low
from barlytics.params import StrategyParams, DEFAULT_PARAMS

STRENGTH_POLICIES = {
    "trading": strength_trading,
    "indicator": strength_indicator,
    "signal_log": strength_signal_log,
}


def with_strength(bars: DataFrame, policy: str = "trading", out: str = "strength") -> DataFrame:
    """Adds bar strength under one of the policies 'trading', 'indicator', 'signal_log'."""
    return bars.withColumn(out, STRENGTH_POLICIES[policy]())


def indicator_table(bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Strength and threshold tag of every bar; no rolling-low test here."""
    return (with_strength(bars, "indicator")
            .withColumn("tag", threshold_tag("strength", params.entry_threshold, params.exit_threshold)))


def entry_signal(entry_threshold, strength="strength", low="low", low_n="rolling_low") -> F.Column:
    """Strength strictly below the threshold and the low ties or sets the rolling low."""
    thr = entry_threshold if isinstance(entry_threshold, F.Column) else F.lit(entry_threshold)
    return F.coalesce((F.col(strength) < thr) & (F.col(low) <= F.col(low_n)), F.lit(False))


def exit_signal(exit_threshold, strength="strength") -> F.Column:
    """Strength strictly above the threshold; exits need no warm-up."""
    thr = exit_threshold if isinstance(exit_threshold, F.Column) else F.lit(exit_threshold)
    return F.coalesce(F.col(strength) > thr, F.lit(False))


def with_signals(bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS, keys=("symbol",),
                 policy: str = "trading") -> DataFrame:
    """Adds bar_index, strength, rolling_low, signal_entry and signal_exit."""
    df = with_bar_index(bars, keys)
    df = df.withColumns({"strength": STRENGTH_POLICIES[policy](),
                         "rolling_low": rolling_low(params.lookback, keys)})
    return df.withColumns({"signal_entry": entry_signal(params.entry_threshold),
                           "signal_exit": exit_signal(params.exit_threshold)})


def signal_log(bars: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per bar and tag: 'entry' and 'exit' signal bars.

    Uses the signal-log strength policy; a bar meeting both rules appears
    twice.  One scan: the tags of a bar are exploded from a filtered array.
    """
    df = bars.withColumns({"strength": strength_signal_log(),
                           "rolling_low": rolling_low(params.lookback)})
    tags = F.array_compact(F.array(
        F.when(entry_signal(params.entry_threshold), F.lit("entry")),
        F.when(exit_signal(params.exit_threshold), F.lit("exit"))))
    return (df.withColumn("tag", F.explode(tags))
            .select("symbol", "ts", "open", "high", "low", "close", "strength", "tag"))


def with_next_fill(signals: DataFrame, keys=("symbol",), order="ts") -> DataFrame:
    """Adds ``fill``: index, time and open of the next bar (NULL on the last bar)."""
    w = Window.partitionBy(*keys).orderBy(order)
    fill = F.struct(F.col("bar_index").alias("index"), F.col("ts").alias("ts"), F.col("open").alias("open"))
    return signals.withColumn("fill", F.lead(fill).over(w))


def with_episode(signals: DataFrame, keys=("symbol",), order="ts") -> DataFrame:
    """Adds ``episode``: exit signals on bars up to and including this one.

    A bar with an exit signal opens the next episode, so an entry signal on
    the same bar belongs to the new one (exits act before entries).
    """
    run = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return signals.withColumn("episode", F.sum(F.col("signal_exit").cast("long")).over(run))
