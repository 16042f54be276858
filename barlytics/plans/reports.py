"""Reports over saved trade ledgers, per run and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.functions.calendar import day_label
from barlytics.functions.rounding import CENTS, two_place_text, money_text
from barlytics.operators.ledger import ledger_totals as totals_of
from barlytics.operators.performance import (
    CLOSING_ORDER,
    with_equity, win_columns, pnl_columns, profit_factor as profit_factor_of, extreme_columns,
    sharpe, sortino, performance_summary, yearly_performance, SUMMARY_COLUMNS,
)
from barlytics.params import FALLBACK_POINT_VALUE
from barlytics.plans.common import finish
from barlytics.plans.indicators import explode_percentiles
from barlytics.sources.tables import read_table, instruments_by_symbol
from barlytics.sources.trade_records import saved_trades, flag_trades

LEDGER = ("run_id", "symbol")
PNL_PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
RECORD_COLUMNS = ("run_id", "symbol", "entry_date", "entry_price", "entry_index", "exit_date", "exit_price",
                  "exit_index", "pnl_points", "pnl_dollars", "result", "written_at")


def load_trades(spark: SparkSession, data_dir: str, cluster_by=LEDGER) -> DataFrame:
    """Saved trades, repeated rows collapsed, clustered by ledger."""
    return saved_trades(read_table(spark, data_dir, "trade_records"), cluster_by)


def read_trade_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Saved ledgers with a fixed schema, repeats collapsed, unusable trades flagged.

    With ``output_dir`` the invalid rows go to a quarantine table.
    """
    trades = flag_trades(load_trades(spark, data_dir, cluster_by=None)).select(*RECORD_COLUMNS, "valid")
    if output_dir:
        finish(trades.where(~F.col("valid")), output_dir, "quarantine")
    return trades


def summary_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All performance metrics of each saved ledger; an empty ledger gives no rows."""
    summary = performance_summary(load_trades(spark, data_dir)).select(*LEDGER, *SUMMARY_COLUMNS)
    return finish(summary, output_dir, "summary")


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each saved ledger per UTC year of entry."""
    return yearly_performance(load_trades(spark, data_dir)).select(
        *LEDGER, "year", "trades", "win_rate", "total_pnl", "avg_pnl", "profit_factor", "sharpe", "sortino")


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, total points and dollars, and wins and losses by the stored result."""
    return totals_of(load_trades(spark, data_dir), keys=LEDGER)


def trade_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display-ready trade list: dates, two-place prices, dollar text, result and class."""
    t = load_trades(spark, data_dir, cluster_by=None)
    return t.select(
        *LEDGER, "entry_index", day_label("entry_date").alias("entry_day"), day_label("exit_date").alias("exit_day"),
        two_place_text("entry_price").alias("entry_price_text"), two_place_text("exit_price").alias("exit_price_text"),
        two_place_text("pnl_points").alias("pnl_points_text"), money_text("pnl_dollars").alias("pnl_dollars_text"),
        F.upper("result").alias("result_text"),
        F.when(F.col("pnl_dollars") > 0, F.lit("profit")).otherwise(F.lit("loss")).alias("css_class"))


def trade_pnl_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trades whose P&L is missing or disagrees with prices times point value.

    The point value is the run's, else the instrument's, else 20.  Both
    lookups are small dimension joins on the trade rows.
    """
    t = load_trades(spark, data_dir, cluster_by=None)
    runs = read_table(spark, data_dir, "strategy_params").select("run_id", F.col("point_value").alias("_run_pv"))
    inst = instruments_by_symbol(read_table(spark, data_dir, "instruments")).select(
        "symbol", F.col("point_value").alias("_inst_pv"))
    t = (t.join(runs, "run_id", "left").join(inst, "symbol", "left")
         .withColumn("point_value", F.coalesce("_run_pv", "_inst_pv", F.lit(FALLBACK_POINT_VALUE))))
    move = F.col("exit_price") - F.col("entry_price")
    expected = move * F.col("point_value")
    bad = (F.col("pnl_dollars").isNull() | F.col("pnl_points").isNull()
           | F.coalesce(F.abs(F.col("pnl_points") - move) > 0.011, F.lit(False))
           | F.coalesce(F.abs(F.col("pnl_dollars") - expected) > 0.011 * F.col("point_value") + 0.006, F.lit(False)))
    return t.where(bad).select(*LEDGER, "entry_index", "point_value", expected.alias("expected_dollars"),
                               "pnl_dollars")


def win_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, winners, losers and win rate of each saved ledger, by dollars."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(*win_columns())


def pnl_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross profit, gross loss, total and mean dollar P&L of each saved ledger."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(*pnl_columns())


def profit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit factor of each saved ledger; +Infinity when nothing was lost."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(profit_factor_of().alias("profit_factor"))


def extreme_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and largest winner and loser of each saved ledger (0 for an empty side)."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(*extreme_columns()).select(
        *LEDGER, "avg_winner", "largest_winner", "avg_loser", "largest_loser")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative dollar equity of each saved ledger, trade by trade in closing order."""
    return with_equity(load_trades(spark, data_dir)).select(
        *LEDGER, "trade_no", "entry_index", "exit_index", "pnl_dollars", "equity")


def equity_by_run_symbol_trade_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each saved ledger's equity chart, marked by the stored result.

    Cents are summed as decimals, so a point is exact however long the ledger.
    """
    closing = Window.partitionBy(*LEDGER).orderBy(*CLOSING_ORDER)
    so_far = closing.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return load_trades(spark, data_dir).select(
        *LEDGER, (F.row_number().over(closing) - 1).cast("long").alias("trade_no"),
        F.coalesce(F.sum(F.col("pnl_dollars").cast(CENTS)).over(so_far).cast("double"), F.lit(0.0)).alias("equity"),
        F.when(F.col("result").isin("win", "loss"), F.col("result")).alias("marker"))


def drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown of each saved ledger's equity."""
    return with_equity(load_trades(spark, data_dir)).select(*LEDGER, "trade_no", "equity", "peak", "drawdown")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each saved ledger's trade equity."""
    return with_equity(load_trades(spark, data_dir)).groupBy(*LEDGER).agg(
        F.min("drawdown").alias("max_drawdown"))


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trade Sharpe ratio of each saved ledger, not annualised."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(sharpe().alias("sharpe"))


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all trades over the sample deviation of the losing trades."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(sortino().alias("sortino"))


def direction_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short dollar P&L of each saved ledger; the rule is long only."""
    return load_trades(spark, data_dir).groupBy(*LEDGER).agg(
        F.count(F.lit(1)).alias("long_trades"),
        F.coalesce(F.sum("pnl_dollars"), F.lit(0.0)).alias("long_pnl"),
        F.lit(0).cast("long").alias("short_trades"), F.lit(0.0).alias("short_pnl"))


def pnl_quantiles_approx(spark: SparkSession, data_dir: str, percentiles=PNL_PERCENTILES,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of dollar P&L per trade for each saved run."""
    t = load_trades(spark, data_dir, cluster_by=None).where(F.col("pnl_dollars").isNotNull())
    qs = t.groupBy("run_id").agg(F.percentile_approx("pnl_dollars", list(percentiles), accuracy).alias("_q"))
    return explode_percentiles(qs, ("run_id",), percentiles, "pnl_value")
