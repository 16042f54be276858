"""Parameter sweeps: every parameter run on every symbol.

The parameter table is a short list of settings.  Everything that does not depend on a run is computed once per
symbol; only entry candidates meet the runs, so the work after the join
grows with the number of entries, not with bars times runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.functions.strength import strength_trading
from barlytics.operators.bars import rolling_low
from barlytics.operators.ledger import price_trades
from barlytics.operators.performance import with_equity, profit_factor
from barlytics.plans.common import load_current_bars, finish, instrument_point_values, with_point_value
from barlytics.sources.tables import read_table

RUN_KEYS = ("run_id", "symbol", "point_value")


def sweep_ledgers(spark: SparkSession, data_dir: str, honor_dates: bool = True,
                  in_dollars: bool = True) -> DataFrame:
    """Closed trades of every run on every symbol, with ``run_id`` and ``point_value``.

    Per run: history limited to ``[start_date, end_date)`` when
    ``honor_dates`` (bars indexed from 0 after that limit, so the rolling low
    warms up again at the start and no fill lies past the end), the run's
    thresholds, lookback and cap (NULL = no cap), and point value of the
    run, else of the instrument, else 20; without ``in_dollars`` it is 1 and
    no instrument is looked up.

    Work that does not depend on a run is done once per symbol, before the
    runs are joined: strength, the rolling low of each distinct lookback, the
    full-history ordinal and next-bar fill, the number of bars before each
    distinct start date, and, for each distinct exit threshold, the running
    count of exit signals (the episode) and the fill of the nearest later
    exit.  Exits depend only on their threshold, so after the join only
    entry rows remain: a run's entries are ranked inside their episode
    against its cap, and each admitted entry is closed by the precomputed
    exit fill when that fill lies inside the run's window.  A run's window
    is contiguous, so its ordinals are the full ones minus the bars before
    its start, its rolling low is the full-history one once it has seen
    ``lookback`` bars, and episode numbers differ from the run's own only by
    a constant.
    """
    params = read_table(spark, data_dir, "strategy_params")
    # One small job reads the settings the plan is shaped by.
    facts = params.agg(F.collect_set("lookback").alias("lookbacks"),
                       F.collect_set("exit_threshold").alias("exits"), F.collect_set("start_date").alias("starts"),
                       F.max("entry_threshold").alias("top_entry")).first()
    lookbacks = sorted(facts["lookbacks"])
    exit_levels = sorted(facts["exits"])
    starts = sorted(facts["starts"]) if honor_dates else []
    runs = params.select("run_id", "entry_threshold", "exit_threshold", "lookback", "max_open",
                         F.col("point_value").alias("_run_pv"),
                         *([F.col("start_date"), F.col("end_date")] if honor_dates
                           else [F.lit(None).cast("date").alias("start_date"),
                                 F.lit(None).cast("date").alias("end_date")]))
    series = Window.partitionBy("symbol").orderBy("ts")
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("symbol").orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("symbol")
    day = F.to_date("ts")
    bars = load_current_bars(spark, data_dir).select(
        "symbol", "ts", "open", "low", strength_trading().alias("strength"),
        (F.row_number().over(series) - 1).cast("long").alias("full_index"),
        *[rolling_low(n).alias(f"_low_{n}") for n in lookbacks],
        *[F.count_if(day < F.lit(s_)).over(whole).alias(f"_before_{i}") for i, s_ in enumerate(starts)])
    bars = bars.withColumn("fill", F.lead(F.struct(F.col("full_index").alias("index"), "ts", "open")).over(series))
    exit_flags = {i: F.coalesce(F.col("strength") > F.lit(x), F.lit(False)) for i, x in enumerate(exit_levels)}
    bars = bars.withColumns({f"_ep_{i}": F.sum(flag.cast("long")).over(running) for i, flag in exit_flags.items()})
    bars = bars.withColumns({f"_nx_{i}": F.last(F.when(flag, F.col("fill")), ignorenulls=True).over(later)
                             for i, flag in exit_flags.items()})
    per_lookback = F.array(*[F.struct(F.lit(n).cast("int").alias("lookback"), F.col(f"_low_{n}").alias("low_full"))
                             for n in lookbacks])
    keep = ["symbol", "ts", "strength", "low", "full_index", "fill",
            *[f"_before_{i}" for i in range(len(starts))],
            *[f"_ep_{i}" for i in exit_flags], *[f"_nx_{i}" for i in exit_flags]]
    # Only bars that can be an entry under some run go on to the join.
    top_entry = facts["top_entry"]
    candidates = (bars.where((F.col("strength") < F.lit(top_entry)) & F.col("fill").isNotNull())
                  .select(*keep, F.explode(per_lookback).alias("_lb"))
                  .select(*keep, "_lb.lookback", "_lb.low_full")
                  .where(F.col("low") <= F.col("low_full")))
    entries = candidates.join(runs, "lookback")
    first_index = F.lit(0).cast("long")
    for i, s_ in enumerate(starts):
        first_index = F.when(F.col("start_date") == F.lit(s_), F.col(f"_before_{i}")).otherwise(first_index)
    episode, next_exit = F.lit(None).cast("long"), F.lit(None)
    for i, x in enumerate(exit_levels):
        episode = F.when(F.col("exit_threshold") == F.lit(x), F.col(f"_ep_{i}")).otherwise(episode)
        next_exit = F.when(F.col("exit_threshold") == F.lit(x), F.col(f"_nx_{i}")).otherwise(next_exit)

    def inside(ts_col):
        return F.col("end_date").isNull() | (F.to_date(ts_col) < F.col("end_date"))

    entries = entries.where(
        (F.col("strength") < F.col("entry_threshold"))
        & (F.col("start_date").isNull() | (day >= F.col("start_date"))) & inside("ts") & inside("fill.ts"))
    entries = entries.withColumn("_first", first_index.cast("long")).where(
        F.col("full_index") - F.col("_first") >= F.col("lookback") - 1)
    entries = (with_point_value(entries, instrument_point_values(spark, data_dir), F.col("_run_pv")) if in_dollars
               else entries.withColumn("point_value", F.lit(1.0)))
    entries = entries.select("run_id", "symbol", "point_value", "ts", "fill", "_first", "max_open",
                             episode.alias("episode"), next_exit.alias("_exit"), F.col("end_date"))
    ranked = entries.withColumn("rank", F.row_number().over(
        Window.partitionBy(*RUN_KEYS, "episode").orderBy("ts")))
    admitted = ranked.where(F.col("max_open").isNull() | (F.col("rank") <= F.col("max_open")))
    exit_ok = F.col("_exit").isNotNull() & inside("_exit.ts")
    positions = admitted.select(
        *RUN_KEYS,
        (F.col("fill.index") - F.col("_first")).alias("fill_index"), F.col("fill.ts").alias("fill_ts"),
        F.col("fill.open").alias("fill_open"),
        F.when(exit_ok, F.col("_exit.index") - F.col("_first")).alias("exit_index"),
        F.when(exit_ok, F.col("_exit.ts")).alias("exit_ts"), F.when(exit_ok, F.col("_exit.open")).alias("exit_open"))
    return price_trades(positions, F.col("point_value"), RUN_KEYS)


def parameter_sweep(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backtest every parameter run on every symbol and summarise each pair.

    With ``output_dir`` the results are written partitioned by run.
    """
    ledgers = sweep_ledgers(spark, data_dir)
    eq = with_equity(ledgers, keys=("run_id", "symbol"))
    p = F.col("pnl_dollars").cast("double")
    summary = eq.groupBy("run_id", "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("pnl_points"), F.lit(0)).cast("double").alias("total_points"),
        F.coalesce(F.sum("pnl_dollars"), F.lit(0)).cast("double").alias("total_dollars"),
        (F.lit(100.0) * F.count_if(p > 0) / F.count(F.lit(1))).alias("win_rate"),
        profit_factor().alias("profit_factor"), F.min("drawdown").alias("max_drawdown"))
    return finish(summary, output_dir, "sweep", partition_by=["run_id"])


def sweep_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly P&L of every parameter run over all symbols."""
    ledgers = sweep_ledgers(spark, data_dir)
    per_symbol = ledgers.groupBy("run_id", "symbol", F.year("entry_date").alias("year")).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("pnl_dollars") > 0).alias("winners"),
        F.sum("pnl_points").alias("points"), F.sum("pnl_dollars").alias("dollars"))
    agg = per_symbol.groupBy("run_id", "year").agg(
        F.sum("trades").cast("long").alias("trades"), F.count(F.lit(1)).alias("symbols"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("double").alias("total_points"),
        F.coalesce(F.sum("dollars"), F.lit(0)).cast("double").alias("total_dollars"),
        F.sum("winners").alias("_winners"))
    return agg.select("run_id", F.col("year").cast("int").alias("year"), "trades", "symbols", "total_points",
                      "total_dollars", (F.lit(100.0) * F.col("_winners") / F.col("trades")).alias("win_rate"))


def walk_forward_selection(spark: SparkSession, data_dir: str, train_years: int = 5) -> DataFrame:
    """Each year, per symbol, the run that did best over the previous years, and its result.

    Ledgers use each symbol's whole history (run dates ignored).  A run's
    score for year Y is the sum of its cent-rounded points over entries in
    years Y - train_years to Y - 1; the best score wins, ties to the
    smallest run_id.  Every (run, symbol, year) total is exploded to the
    years it trains, so the selection is a grouped maximum, not a join of
    every year with every earlier year.
    """
    ledgers = sweep_ledgers(spark, data_dir, honor_dates=False, in_dollars=False)
    yearly = ledgers.groupBy("run_id", "symbol", F.year("entry_date").alias("year")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("pnl_points").alias("points"))
    targets = F.sequence(F.col("year") + 1, F.col("year") + train_years)
    scores = (yearly.select("run_id", "symbol", F.explode(targets).alias("target"), "points")
              .groupBy("run_id", "symbol", "target").agg(F.sum("points").alias("score")))
    # Every (symbol, ts) of the raw rows has a current bar, so the years with
    # a bar come straight from the raw rows, with a map-side distinct.
    bar_years = (read_table(spark, data_dir, "daily_bars").select("symbol", F.year("ts").alias("target"))
                 .distinct())
    candidates = scores.join(bar_years, ["symbol", "target"])
    best = candidates.groupBy("symbol", "target").agg(
        F.max_by(F.struct("run_id", "score"), F.struct(F.col("score"), -F.col("run_id"))).alias("_best"))
    chosen = best.select("symbol", F.col("target").alias("year"), F.col("_best.run_id").alias("chosen_run"),
                         F.col("_best.score").alias("train_points"))
    test = yearly.select(F.col("run_id").alias("chosen_run"), "symbol", "year",
                         F.col("trades").alias("test_trades"), F.col("points").alias("test_points"))
    out = chosen.join(test, ["chosen_run", "symbol", "year"], "left")
    return out.select("symbol", F.col("year").cast("int").alias("year"), "chosen_run",
                      F.col("train_points").cast("double").alias("train_points"),
                      F.coalesce("test_trades", F.lit(0)).cast("long").alias("test_trades"),
                      F.coalesce("test_points", F.lit(0)).cast("double").alias("test_points"))
