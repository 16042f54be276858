"""Jobs on prices adjusted for splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.operators.adjustments import adjust_bars, raw_bar_history, standing_actions
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.backtest import LEDGER_ORDER, ledger_from_bars
from barlytics.plans.common import finish
from barlytics.sources.history import PRICE_COLUMNS
from barlytics.sources.tables import read_table


def adjusted_bars(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bars as traded, turned into a history without jumps at splits and dividends.

    With ``output_dir`` it writes ``adjusted_bars`` and, as
    ``unusable_actions``, the actions whose terms make no sense.
    """
    bars, unusable = adjust_bars(raw_bar_history(read_table(spark, data_dir, "raw_bars")),
                                 standing_actions(read_table(spark, data_dir, "corporate_actions")))
    if output_dir:
        finish(unusable, output_dir, "unusable_actions")
    return finish(bars, output_dir, "adjusted_bars")


def adjusted_backtest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The rule's ledger on adjusted prices, so that a split is no signal and no loss.

    Adjusted prices are products whose last digits depend on the order of
    multiplication, and the rule tests prices for equality.  They are rounded
    to six decimals first.
    """
    bars = adjusted_bars(spark, data_dir, output_dir)
    bars = bars.withColumns({c: F.round(c, 6) for c in PRICE_COLUMNS}).withColumnRenamed("session_date", "ts")
    return finish(ledger_from_bars(bars, params), output_dir, "trade_ledger", sort_within=LEDGER_ORDER)
