"""Risk of a ledger beyond its closed trades: daily valuation, holding instead, and results by luck."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from barlytics.functions.calendar import bar_year, month_start
from barlytics.functions.rounding import CENTS, round_cents
from barlytics.operators.ledger import position_plan
from barlytics.operators.signals import with_signals
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.common import load_current_bars
from barlytics.plans.reports import LEDGER, load_trades
from barlytics.sources.tables import read_table

DRAWDOWN_LEVELS = (0.1, 0.5, 0.9)
REDRAWS = 1024
REDRAWS_PER_TASK_ROW = 128
STEPS_AT_ONCE = 4096
MONTH_DRAWS = 1024
MONTH_DRAW_PARTS = 8


def _valued_bars(spark: SparkSession, data_dir: str, params: StrategyParams) -> DataFrame:
    """Current bars with the rule's positions and equity, and ``mark``, the latest close.

    An exit closes every position, so exit fills cut a series into holding
    spans, and the positions held on a bar are those filled so far in its
    span.  Their entry prices travel with the bar as a short array, at most
    ``max_open`` long, from which both the value at the close and the profit
    booked at the next exit follow.
    """
    plan = position_plan(with_signals(load_current_bars(spark, data_dir), params), params.max_open)
    series = Window.partitionBy("symbol").orderBy("ts")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = lambda flag: F.lag(flag, 1, False).over(series)
    bars = plan.select("symbol", "ts", "bar_index", "open", before("admitted").alias("_enters"),
                       before("signal_exit").alias("_exits"),
                       F.last("close", ignorenulls=True).over(so_far).alias("mark"))
    bars = bars.withColumn("_span", F.count_if("_exits").over(so_far))
    span = (Window.partitionBy("symbol", "_span").orderBy("ts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bars = bars.withColumn("_held", F.collect_list(F.when(F.col("_enters"), F.struct("open"))).over(span))

    def profit(positions, price):
        cents = F.transform(positions, lambda p: round_cents((price - p["open"]) * F.lit(float(params.point_value))))
        return F.aggregate(cents, F.lit(0).cast(CENTS), lambda total, c: (total + F.coalesce(c, F.lit(0))).cast(CENTS))

    bars = bars.withColumn("_closed", F.when(F.col("_exits"), F.lag("_held").over(series)))
    bars = bars.withColumns({
        "_booked": F.coalesce(profit(F.col("_closed"), F.col("open")), F.lit(0).cast(CENTS)),
        "open_pnl": profit(F.col("_held"), F.col("mark"))})
    bars = bars.withColumn("realised_pnl", F.sum("_booked").over(so_far).cast(CENTS))
    return bars.select("symbol", "ts", "bar_index", "mark", F.size("_held").alias("positions"), "realised_pnl", "open_pnl",
                       (F.col("realised_pnl") + F.col("open_pnl")).cast(CENTS).alias("equity"))


def mark_to_market_daily(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Realised and open profit, equity and drawdown of every symbol at every close."""
    so_far = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = _valued_bars(spark, data_dir, params).withColumn("peak", F.max("equity").over(so_far))
    return bars.select("symbol", "ts", "bar_index", "positions", "realised_pnl", "open_pnl", "equity", "peak",
                       (F.col("equity") - F.col("peak")).cast(CENTS).alias("drawdown"))


def rule_against_holding(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Profit, deepest fall and time invested per symbol and year: the rule against holding one contract.

    A year starts from the values at the symbol's previous bar, so yearly
    profits add up.  The holder's value is the latest close, or the first one
    on bars before it, times the point value.
    """
    series = Window.partitionBy("symbol").orderBy("ts")
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = _valued_bars(spark, data_dir, params).withColumns({
        "year": bar_year("ts"),
        "hold": F.coalesce("mark", F.first("mark", ignorenulls=True).over(whole)) * F.lit(float(params.point_value))})
    bars = bars.withColumns({"_equity_before": F.lag("equity", 1, 0).over(series).cast(CENTS),
                             "_hold_before": F.coalesce(F.lag("hold").over(series), "hold")})
    so_far = Window.partitionBy("symbol", "year").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def fall(value, before):
        return F.col(value) - F.greatest(F.first(before).over(so_far), F.max(value).over(so_far))

    bars = bars.withColumns({"_rule_fall": fall("equity", "_equity_before"), "_hold_fall": fall("hold", "_hold_before")})
    gain = lambda value, before: F.max_by(value, "ts") - F.min_by(before, "ts")
    return bars.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if(F.col("positions") > 0).alias("invested_bars"),
        gain("equity", "_equity_before").cast(CENTS).alias("rule_pnl"), gain("hold", "_hold_before").alias("hold_pnl"),
        F.min("_rule_fall").cast(CENTS).alias("rule_drawdown"), F.min("_hold_fall").alias("hold_drawdown"))


@F.pandas_udf(ArrayType(LongType()))
def _redrawn_drawdowns(cents: pd.Series, seeds: pd.Series) -> pd.Series:
    """Maximum drawdowns, in cents, of sequences drawn with replacement from each row's trades."""

    def redraw(values, seed):
        rng = np.random.default_rng(seed & 0x7FFFFFFFFFFFFFFF)
        equity = np.zeros((REDRAWS_PER_TASK_ROW, 1), dtype=np.int64)
        peak, worst = None, np.zeros(REDRAWS_PER_TASK_ROW, dtype=np.int64)
        for start in range(0, len(values), STEPS_AT_ONCE):
            steps = min(STEPS_AT_ONCE, len(values) - start)
            curve = equity + np.cumsum(values[rng.integers(0, len(values), (REDRAWS_PER_TASK_ROW, steps))], axis=1)
            peaks = np.maximum.accumulate(curve, axis=1)
            peaks = peaks if peak is None else np.maximum(peaks, peak)
            worst = np.minimum(worst, (curve - peaks).min(axis=1))
            equity, peak = curve[:, -1:], peaks[:, -1:]
        return worst

    return pd.Series([redraw(v, s) for v, s in zip(cents, seeds)])


def drawdown_bootstrap(spark: SparkSession, data_dir: str, levels=DRAWDOWN_LEVELS) -> DataFrame:
    """Quantiles of the drawdown that each saved ledger could have had by luck.

    Each ledger's trades are redrawn 1,024 times at random, with replacement,
    which puts a quantile within about 0.02 of its level.  A ledger holds at
    most one trade a bar, so its results travel as one array; the redraws of a
    ledger are split over several rows, so a long ledger is shared by several
    tasks.  Seeds come from the ledger's key, so a repeated task gives the same
    rows.
    """
    cents = (F.col("pnl_dollars").cast(CENTS) * 100).cast("long")
    ledgers = (load_trades(spark, data_dir).groupBy(*LEDGER)
               .agg(F.array_sort(F.collect_list(cents)).alias("_cents")).where(F.size("_cents") > 0))
    parts = ledgers.select("*", F.explode(F.sequence(F.lit(1), F.lit(REDRAWS // REDRAWS_PER_TASK_ROW))).alias("_part"))
    drawn = parts.repartition(*LEDGER, "_part").select(
        *LEDGER, F.size("_cents").cast("long").alias("trades"),
        F.explode(_redrawn_drawdowns("_cents", F.xxhash64(*LEDGER, "_part"))).alias("_drawdown"))
    found = drawn.groupBy(*LEDGER, "trades").agg(F.percentile_approx("_drawdown", list(levels), 10000).alias("_q"))
    points = F.arrays_zip(F.array(*map(F.lit, levels)).alias("level"), F.col("_q").alias("cents"))
    return found.select(*LEDGER, "trades", F.inline(points)).select(
        *LEDGER, "level", "trades", (F.col("cents") / 100).alias("drawdown"))


@F.pandas_udf(ArrayType(DoubleType()))
def _redrawn_totals(months: pd.Series, parts: pd.Series) -> pd.Series:
    """Totals of months drawn with replacement; rows of one part and length share their draws."""
    draws = {}

    def totals(values, part):
        n = len(values)
        if (n, part) not in draws:
            draws[n, part] = np.random.default_rng(part).multinomial(n, np.full(n, 1 / n), MONTH_DRAWS).astype(float)
        return draws[n, part] @ values

    return pd.Series([totals(v, p) for v, p in zip(months, parts)])


def sweep_luck_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that the luckiest of all runs, none of them better than nothing, does as well as each run.

    The months of all runs are redrawn 8,192 times, the same months for every
    run, so runs that win together stay together.  Each redraw's best surplus
    over all runs, in monthly standard deviations, is what a run has to beat
    (a reality check by bootstrap).  The chance is within about 0.02 of its
    exact value.  A run whose months are all equal has none.
    """
    month = month_start("exit_date")
    trades = load_trades(spark, data_dir, cluster_by=None).withColumn(
        "_month", (F.year(month) * 12 + F.month(month)).cast("int"))
    span = read_table(spark, data_dir, "trade_records").agg(F.min("exit_date"), F.max("exit_date")).first()
    first, last = (d.year * 12 + d.month if d else 0 for d in span)
    by_month = trades.groupBy("run_id", "_month").agg(F.round(F.coalesce(F.sum("pnl_dollars"), F.lit(0.0)), 6).alias("_pnl"))
    runs = by_month.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("_month", "_pnl"))).alias("_by_month"))
    runs = runs.select("run_id", F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(
        F.try_element_at("_by_month", m), F.lit(0.0))).alias("_months"))
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda total, v: total + v)
    runs = runs.withColumns({"months": F.size("_months").cast("long"), "total_pnl": add(F.col("_months"))})
    # The mean is bound once; inside the lambda over months its sum would be taken again for every month.
    spread = F.transform(F.array(F.col("total_pnl") / F.col("months")), lambda mean: F.sqrt(
        add(F.transform("_months", lambda v: F.pow(v - mean, F.lit(2)))) / F.col("months")))[0]
    runs = runs.withColumn("_spread", F.when(F.array_min("_months") < F.array_max("_months"), spread))
    parts = runs.where("_spread > 0").withColumn("_part", F.explode(F.sequence(F.lit(1), F.lit(MONTH_DRAW_PARTS))))
    best = parts.repartition("run_id", "_part").select(
        "_part", "total_pnl", "_spread", F.posexplode(_redrawn_totals("_months", "_part")).alias("_draw", "_total"))
    best = best.groupBy("_part", "_draw").agg(F.max((F.col("_total") - F.col("total_pnl")) / F.col("_spread")).alias("_luck")) \
        .groupBy("_part").agg(F.collect_list("_luck").alias("_luck"))
    reached = F.size(F.filter("_luck", lambda luck: luck >= F.col("total_pnl") / F.col("_spread")))
    chances = parts.join(best, "_part").groupBy("run_id").agg(
        (F.sum(reached) / F.lit(MONTH_DRAWS * MONTH_DRAW_PARTS)).alias("p_value"))
    return runs.join(chances, "run_id", "left").select("run_id", "months", "total_pnl", "p_value")
