"""Studies of the rule: whether its signals predict prices, and what vendor revisions change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.functions.calendar import bar_year
from barlytics.functions.rounding import round_cents
from barlytics.operators.ledger import LEDGER_COLUMNS, admitted_positions, position_plan, price_trades, signal_rows
from barlytics.operators.signals import with_next_fill, with_signals
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.common import load_current_bars
from barlytics.sources.history import first_and_current_bars
from barlytics.sources.tables import read_table

HORIZONS = (1, 5, 10)


def signal_forward_returns(spark: SparkSession, data_dir: str, horizons=HORIZONS,
                           params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Returns after entry signals, exit signals and all bars, per year and horizon.

    A return runs from the next bar's open, where the rule would buy, to the
    close ``horizon`` bars after the signal.  Missing prices and opens at or
    below 0 give no return.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    signals = with_signals(load_current_bars(spark, data_dir), params)
    bought = F.lead("open").over(series)
    signals = signals.withColumns({"_bought": F.when(bought > 0, bought),
                                   **{f"_close_{h}": F.lead("close", h).over(series) for h in horizons}})
    returns = F.array(*(F.struct(F.lit(h).alias("horizon"), (F.col(f"_close_{h}") / F.col("_bought") - 1).alias("r"))
                        for h in horizons))
    groups = F.array_compact(F.array(F.lit("all"), F.when(F.col("signal_entry"), F.lit("entry")),
                                     F.when(F.col("signal_exit"), F.lit("exit"))))
    rows = (signals.select(bar_year("ts").alias("year"), groups.alias("_groups"), F.inline(returns))
            .where(F.col("r").isNotNull())
            .select("year", F.explode("_groups").alias("signal"), "horizon", "r"))
    return rows.groupBy("year", "signal", "horizon").agg(
        F.count("r").alias("returns"), F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("std_return"),
        F.avg((F.col("r") > 0).cast("int")).alias("up_share"))


def ledger_revision_impact(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Trades that appear, vanish or change when bars are revised after publication.

    Each bar goes through the rule twice, as first published and as it is now,
    as two series of one symbol.  Both stay on the symbol's partition, where
    their trades are matched by entry bar.
    """
    keys = ("symbol", "version")
    signals = with_signals(first_and_current_bars(read_table(spark, data_dir, "daily_bars")), params, keys=keys)
    trades = price_trades(admitted_positions(signals, params.max_open, keys), params.point_value, keys)
    trade = F.struct(*LEDGER_COLUMNS)
    of = lambda version: F.max(F.when(F.col("version") == version, trade)).alias(version)
    pairs = trades.groupBy("symbol", "entry_index").agg(of("first"), of("current"))
    status = (F.when(F.col("current").isNull(), F.lit("only_first"))
              .when(F.col("first").isNull(), F.lit("only_current")).otherwise(F.lit("changed")))
    return pairs.where(~F.col("first").eqNullSafe(F.col("current"))).select(
        "symbol", "entry_index", F.coalesce("first.entry_date", "current.entry_date").alias("entry_date"),
        status.alias("status"),
        *(F.col(f"{v}.{c}").alias(f"{v}_{c}") for v in ("first", "current") for c in ("exit_date", "pnl_dollars")))


def trade_excursions(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """How far each trade ran against and for its holder before it closed.

    An exit closes every position, so the bars between two exit fills are held
    to the same end.  Read backwards from there, the running extremes at a
    trade's first bar are those of all bars it was held for: no join of trades
    with bars, however long they are held.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    bars = with_next_fill(with_signals(load_current_bars(spark, data_dir), params))
    bars = bars.withColumn("_sold", F.coalesce(F.lag("signal_exit").over(series), F.lit(False)).cast("long"))
    bars = bars.withColumn("_held", F.sum("_sold").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    to_exit = Window.partitionBy("symbol", "_held").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = bars.withColumn("_ahead", F.struct(F.min(F.least("low", "high")).over(to_exit).alias("low"),
                                              F.max(F.greatest("low", "high")).over(to_exit).alias("high")))
    bars = bars.withColumn("_ahead", F.lead("_ahead").over(series))
    trades = position_plan(signal_rows(bars), params.max_open).where("admitted AND exit_fill IS NOT NULL")
    bought, sold = F.col("fill.open"), F.col("exit_fill.open")
    dollars = lambda price: round_cents((price - bought) * params.point_value)
    return trades.select(
        "symbol", F.col("fill.index").alias("entry_index"), F.col("exit_fill.index").alias("exit_index"),
        (F.col("exit_fill.index") - F.col("fill.index")).alias("bars_held"), dollars(sold).alias("pnl_dollars"),
        dollars(F.least(bought, sold, "_ahead.low")).alias("worst_pnl"), dollars(F.greatest(bought, sold, "_ahead.high")).alias("best_pnl"))
