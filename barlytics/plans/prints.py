"""Jobs over raw trade prints: cleaning, bars, and backtests on print bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.operators.bars import interval_bucket_start, prints_to_bars
from barlytics.operators.ledger import admitted_positions, price_trades
from barlytics.operators.long_series import chunked_ledger
from barlytics.operators.performance import performance_summary
from barlytics.operators.signals import with_signals
from barlytics.params import DEFAULT_PARAMS
from barlytics.plans.common import finish, instrument_point_values, with_point_value
from barlytics.sources.prints import current_prints
from barlytics.sources.tables import read_table

PRINT_COLUMNS = ("trade_id", "symbol", "ts", "price", "size", "venue", "trade_condition", "received_at")
BAR_COLUMNS = ("open", "high", "low", "close", "volume", "prints")


def load_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_prints(read_table(spark, data_dir, "ticks"))


def ticks_current(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current state of every print after redeliveries, corrections and cancels."""
    return finish(load_prints(spark, data_dir).select(*PRINT_COLUMNS), output_dir, "prints")


def find_suspect_prints(prints: DataFrame, factor: float = 5.0) -> DataFrame:
    """Prints priced over ``factor`` times above, or below, both their neighbours in time.

    Neighbours are found per symbol and hour, so a busy symbol spreads over
    its hours.  Only an hour's first and last print lack one there; theirs are
    then found among those edge prints alone.
    """
    hour = F.date_trunc("hour", "ts")
    here = Window.partitionBy("symbol", hour).orderBy("ts", "trade_id")
    near = prints.select("trade_id", "symbol", "ts", "price", F.lag(F.struct("price")).over(here).alias("_previous"),
                         F.lead(F.struct("price")).over(here).alias("_next"))
    price, previous, following = F.col("price"), F.col("_previous.price"), F.col("_next.price")
    usable = F.lit(True)
    for p in (price, previous, following):
        usable = usable & (p >= 0) & ~F.isnan(p)
    direction = (F.when(usable & (price > factor * previous) & (price > factor * following), F.lit("high"))
                 .when(usable & (factor * price < previous) & (factor * price < following), F.lit("low")))
    edge = F.col("_previous").isNull() | F.col("_next").isNull()
    near = near.withColumn("_edge", edge).where(F.col("_edge") | direction.isNotNull())
    edges = Window.partitionBy("symbol", "_edge", F.when(~F.col("_edge"), hour)).orderBy("ts", "trade_id")
    near = near.withColumns({"_previous": F.coalesce("_previous", F.lag(F.struct("price")).over(edges)),
                             "_next": F.coalesce("_next", F.lead(F.struct("price")).over(edges))})
    return near.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        "trade_id", "symbol", "ts", "price", previous.alias("previous_price"), following.alias("next_price"), "direction")


def suspect_prints(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current prints with absurd prices, to be kept out of bars.

    With ``output_dir`` they go to a quarantine table, and all other current
    prints to a clean one.
    """
    prints = load_prints(spark, data_dir).select(*PRINT_COLUMNS)
    suspects = finish(find_suspect_prints(prints), output_dir, "quarantine")
    if output_dir:
        finish(prints.join(suspects, "trade_id", "left_anti"), output_dir, "clean_prints")
    return suspects


def daily_print_bars(prints: DataFrame) -> DataFrame:
    return prints_to_bars(prints, F.to_date("ts"), "day").select("symbol", "day", *BAR_COLUMNS)


def minute_print_bars(prints: DataFrame) -> DataFrame:
    return prints_to_bars(prints, F.date_trunc("minute", "ts"), "minute").select("symbol", "minute", *BAR_COLUMNS)


def ticks_to_daily_bars(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily OHLC bars per symbol and UTC day from the current prints.

    With ``output_dir`` the bar table is written partitioned by day.
    """
    return finish(daily_print_bars(load_prints(spark, data_dir)), output_dir, "daily_bars",
                  partition_by=["day"])


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC bars per symbol from the current prints.

    The hot futures symbol spreads over its minutes, and each minute is
    combined map-side before the shuffle.
    """
    return minute_print_bars(load_prints(spark, data_dir))


def intraday_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rule on one-minute print bars of every symbol.

    Minutes without prints do not exist, so the next bar is the next minute
    that traded.  The hot futures symbol's minute series is the longest
    series in the library, so every series runs per (symbol, UTC month) chunk of
    at most about 45,000 minutes, and small per-month tables carry its state
    across months.
    """
    bars = minute_print_bars(load_prints(spark, data_dir)).withColumnRenamed("minute", "ts")
    return chunked_ledger(bars, F.trunc(F.to_date("ts"), "month"), DEFAULT_PARAMS)


def tick_bar_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prints to daily bars to ledger to per-symbol performance.

    The ledger uses the default rule and each instrument's point value (20
    when unknown).  With ``output_dir`` it writes the daily bars, the ledger
    and the summary.
    """
    daily = daily_print_bars(load_prints(spark, data_dir))
    if output_dir:
        daily = finish(daily, output_dir, "daily_bars", partition_by=["day"])
    bars = daily.withColumn("ts", F.col("day").cast("timestamp")).repartition("symbol")
    bars = with_point_value(bars, instrument_point_values(spark, data_dir))
    keys = ("symbol", "point_value")
    signals = with_signals(bars, DEFAULT_PARAMS, keys=keys)
    ledger = price_trades(admitted_positions(signals, DEFAULT_PARAMS.max_open, keys), F.col("point_value"), keys)
    if output_dir:
        ledger = finish(ledger, output_dir, "trade_ledger", sort_within=("symbol", "exit_index", "entry_index"))
    summary = performance_summary(ledger, keys=("symbol",)).select(
        "symbol", "trades", "win_rate", "total_pnl", "profit_factor", "max_drawdown", "sharpe", "sortino")
    return finish(summary, output_dir, "summary")


def active_symbols_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols trading on each UTC day, and exact print counts.

    HyperLogLog++ sketches are merged per day; ``rsd`` 0.01 keeps the count
    within a few percent.
    """
    prints = load_prints(spark, data_dir)
    return prints.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"), F.count(F.lit(1)).alias("prints"))


def ticks_to_interval_bars(spark: SparkSession, data_dir: str,
                           intervals: tuple[str, ...] = ("5m", "15m", "30m", "1h")) -> DataFrame:
    """Bars of every symbol at several intraday intervals, from the current prints.

    Intervals lie end to end from midnight UTC.  Each print is read once and
    counted in one bar of every interval.
    """
    buckets = F.explode(F.array(*(F.struct(F.lit(i).alias("bar_interval"), interval_bucket_start(i).alias("bar_start"))
                                  for i in intervals)))
    return prints_to_bars(load_prints(spark, data_dir).withColumn("_bar", buckets), F.col("_bar"), "bar").select(
        "symbol", "bar.bar_interval", "bar.bar_start", "open", "high", "low", "close", "volume", "prints")
