"""Performance of closed-trade ledgers: equity, drawdown and ratios.

``p`` below is the trade's dollar P&L.  Winners have ``p > 0`` and losers
``p <= 0`` (break-even is a loss); a NULL ``p`` counts as a trade but as
neither.  Ratios are per trade and not annualised: Sharpe is the mean over
the sample deviation of all P&L, and this project's Sortino is the mean of
all trades over the sample deviation of the losers only.  A ratio is NULL
with fewer than two values and 0 when its values are all equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

INF = float("inf")
CLOSING_ORDER = ("exit_index", "entry_index")


def _p(col) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def with_equity(trades: DataFrame, keys=("run_id", "symbol"), pnl="pnl_dollars") -> DataFrame:
    """Adds trade_no (from 0 in closing order) and equity, peak, drawdown.

    Trades are ordered by ``(exit_index, entry_index)``; equity is the running
    sum of non-null P&L, so trades closing together each move it.  The peak
    starts at the first trade's equity, not at 0.
    """
    order = Window.partitionBy(*keys).orderBy(*CLOSING_ORDER)
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = trades.withColumns({
        "trade_no": (F.row_number().over(order) - 1).cast("long"),
        "equity": F.coalesce(F.sum(_p(pnl)).over(run), F.lit(0.0)),
    })
    df = df.withColumn("peak", F.max("equity").over(run))
    return df.withColumn("drawdown", F.col("equity") - F.col("peak"))


def _ratio(mean: Column, values: Column) -> Column:
    n = F.count(values)
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(F.min(values) == F.max(values), F.lit(0.0))
            .otherwise(mean / F.stddev_samp(values)))


def win_columns(pnl="pnl_dollars") -> list[Column]:
    p = _p(pnl)
    trades = F.count(F.lit(1))
    winners = F.count_if(p > 0)
    return [trades.alias("trades"), winners.alias("winners"), F.count_if(p <= 0).alias("losers"),
            (F.lit(100.0) * winners / trades).alias("win_rate")]


def pnl_columns(pnl="pnl_dollars") -> list[Column]:
    p = _p(pnl)
    return [F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0.0)).alias("gross_profit"),
            F.coalesce(F.sum(F.when(p <= 0, p)), F.lit(0.0)).alias("gross_loss"),
            F.coalesce(F.sum(p), F.lit(0.0)).alias("total_pnl"),
            F.avg(p).alias("avg_pnl")]


def profit_factor(pnl="pnl_dollars") -> Column:
    """abs(gross profit / gross loss); +Infinity when the loss is 0, even with no profit."""
    p = _p(pnl)
    gp = F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0.0))
    gl = F.coalesce(F.sum(F.when(p <= 0, p)), F.lit(0.0))
    return F.when(gl == 0, F.lit(INF)).otherwise(F.abs(gp / gl))


def extreme_columns(pnl="pnl_dollars") -> list[Column]:
    p = _p(pnl)
    win, lose = F.when(p > 0, p), F.when(p <= 0, p)
    return [F.coalesce(F.avg(win), F.lit(0.0)).alias("avg_winner"),
            F.coalesce(F.avg(lose), F.lit(0.0)).alias("avg_loser"),
            F.coalesce(F.max(win), F.lit(0.0)).alias("largest_winner"),
            F.coalesce(F.min(lose), F.lit(0.0)).alias("largest_loser")]


def sharpe(pnl="pnl_dollars") -> Column:
    p = _p(pnl)
    return _ratio(F.avg(p), p)


def sortino(pnl="pnl_dollars") -> Column:
    p = _p(pnl)
    return _ratio(F.avg(p), F.when(p <= 0, p))


def performance_summary(trades: DataFrame, keys=("run_id", "symbol"), pnl="pnl_dollars") -> DataFrame:
    """One row of metrics per ledger (the full summary report)."""
    eq = with_equity(trades, keys, pnl)
    p = _p(pnl)
    return eq.groupBy(*keys).agg(
        *win_columns(pnl), *pnl_columns(pnl), profit_factor(pnl).alias("profit_factor"),
        *extreme_columns(pnl),
        F.min("drawdown").alias("max_drawdown"),
        sharpe(pnl).alias("sharpe"), sortino(pnl).alias("sortino"),
        F.coalesce(F.sum(p), F.lit(0.0)).alias("long_pnl"), F.lit(0.0).alias("short_pnl"))


SUMMARY_COLUMNS = ("trades", "winners", "losers", "win_rate", "gross_profit", "gross_loss",
                   "total_pnl", "avg_pnl", "profit_factor", "avg_winner", "avg_loser",
                   "largest_winner", "largest_loser", "max_drawdown", "sharpe", "sortino",
                   "long_pnl", "short_pnl")


def yearly_performance(trades: DataFrame, keys=("run_id", "symbol"), pnl="pnl_dollars") -> DataFrame:
    """Metrics per ledger and UTC year of entry; years without trades are absent."""
    p = _p(pnl)
    trades_n = F.count(F.lit(1))
    return (trades.groupBy(*keys, F.year("entry_date").alias("year"))
            .agg(trades_n.alias("trades"), (F.lit(100.0) * F.count_if(p > 0) / trades_n).alias("win_rate"),
                 F.coalesce(F.sum(p), F.lit(0.0)).alias("total_pnl"), F.avg(p).alias("avg_pnl"),
                 profit_factor(pnl).alias("profit_factor"), sharpe(pnl).alias("sharpe"),
                 sortino(pnl).alias("sortino")))
