"""Continuous price histories: bars adjusted for later splits and dividends.

Bars and corporate actions of a symbol share one timeline on the symbol's
partition.  Reading it forwards gives each dividend the close before its
ex-date; reading it backwards gives each bar the running product of the
factors of all later actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from barlytics.sources.history import PRICE_COLUMNS, clean_prices, shuffle_partitions


def latest_rows(rows: DataFrame, keys: tuple[str, ...], version: str) -> DataFrame:
    """Per key, the row with the latest ``version``; copies collapse before the shuffle."""
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), version).alias("_row"))
    return latest.select(*keys, "_row.*")


def raw_bar_history(raw_bars: DataFrame) -> DataFrame:
    """Current bars as traded, NaN prices as NULL."""
    return clean_prices(latest_rows(raw_bars, ("symbol", "session_date"), "received_at"))


def standing_actions(corporate_actions: DataFrame) -> DataFrame:
    """Current state of every action, cancelled ones removed."""
    return latest_rows(corporate_actions, ("action_id",), "announced_at").where(~F.col("status").eqNullSafe("cancelled"))


def action_factor(close_before: Column) -> Column:
    """What an action multiplies earlier prices by; NULL when it can't be used.

    A split divides them by its ratio.  A dividend takes its share of the last
    close before the ex-date off them.
    """
    factor = (F.when(F.col("action_type") == "split", F.try_divide(F.lit(1.0), "ratio"))
              .when(F.col("action_type") == "dividend", 1 - F.try_divide("amount", close_before)))
    sound = (factor > 0) & (factor < float("inf")) & (F.col("amount").isNull() | (F.col("amount") >= 0))
    return F.when(sound, factor)


def adjust_bars(bars: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Adjusted bars, and the actions that could not be used.

    Prices are multiplied by ``factor``, the product over the symbol's actions
    with a later ``ex_date``, and the volume by their split ratios.  Actions
    after the symbol's last bar wait until there is one, so the last bar keeps
    its prices.  Actions that share a day all count.
    """
    bar = F.struct(*bars.columns)
    action = F.struct(*actions.columns)
    timeline = bars.select("symbol", F.col("session_date").alias("_day"), F.lit(1).alias("_is_bar"), bar.alias("_bar"), "close") \
        .unionByName(actions.select("symbol", F.col("ex_date").alias("_day"), F.lit(0).alias("_is_bar"), action.alias("_action")),
                     allowMissingColumns=True)
    timeline = timeline.repartition(shuffle_partitions(bars), "symbol")
    # On an ex-date the action lies before the bar, which trades without the right.
    forwards = Window.partitionBy("symbol").orderBy("_day", "_is_bar").rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("symbol").orderBy(F.desc("_day"), F.desc("_is_bar")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = timeline.withColumn("_close_before", F.last("close", ignorenulls=True).over(forwards)) \
        .select("*", "_action.action_type", "_action.ratio", "_action.amount") \
        .withColumn("_factor", action_factor(F.col("_close_before")))
    unusable = timeline.where("_is_bar = 0 AND _factor IS NULL").select("_action.*")
    timeline = timeline.withColumn("_counts", (F.col("_is_bar") == 0) & (F.max("_is_bar").over(backwards) == 1))
    product = lambda value: F.coalesce(F.product(value).over(backwards), F.lit(1.0))
    timeline = timeline.withColumns({
        "factor": product(F.when(F.col("_counts"), F.col("_factor"))),
        "_shares": product(F.when(F.col("_counts") & F.col("_factor").isNotNull() & (F.col("action_type") == "split"), F.col("ratio")))})
    adjusted = timeline.where("_is_bar = 1").select(
        "symbol", F.col("_day").alias("session_date"), *((F.col(f"_bar.{c}") * F.col("factor")).alias(c) for c in PRICE_COLUMNS),
        (F.col("_bar.volume") * F.col("_shares")).alias("volume"), "factor")
    return adjusted, unusable
