"""The parameter sweep against running each parameter set on its own."""

from pyspark.sql import functions as F

from barlytics.operators.ledger import admitted_positions, price_trades
from barlytics.operators.signals import with_signals
from barlytics.params import StrategyParams
from barlytics.plans.common import load_current_bars, instrument_point_values, with_point_value
from barlytics.plans.sweep import sweep_ledgers
from barlytics.sources.history import select_history
from barlytics.sources.tables import read_table


def single_run_ledger(spark, data_dir, run, honor_dates=True):
    params = StrategyParams(entry_threshold=run.entry_threshold, exit_threshold=run.exit_threshold,
                            lookback=run.lookback, max_open=run.max_open)
    bars = load_current_bars(spark, data_dir)
    if honor_dates:
        start = F.to_timestamp(F.lit(run.start_date)) if run.start_date else None
        end = F.to_timestamp(F.lit(run.end_date)) if run.end_date else None
        bars = select_history(bars, start, end)
    bars = with_point_value(bars, instrument_point_values(spark, data_dir), run.point_value)
    keys = ("symbol", "point_value")
    led = price_trades(admitted_positions(with_signals(bars, params, keys=keys), params.max_open, keys),
                       F.col("point_value"), keys)
    return led.withColumn("run_id", F.lit(run.run_id).cast("long"))


def pick_runs(params):
    rows = params.collect()
    wanted = []
    for pred in (lambda r: r.run_id == 1, lambda r: r.start_date is not None, lambda r: r.end_date is not None,
                 lambda r: r.max_open is None, lambda r: r.lookback == 1,
                 lambda r: r.entry_threshold > r.exit_threshold, lambda r: r.point_value is None and r.max_open == 1):
        match = [r for r in rows if pred(r)]
        if match and match[0] not in wanted:
            wanted.append(match[0])
    return wanted


def test_sweep_matches_single_runs(spark, sf_mid):
    params = read_table(spark, sf_mid, "strategy_params")
    runs = pick_runs(params)
    ids = [r.run_id for r in runs]
    cols = ["run_id", "symbol", "entry_index", "exit_index", "entry_date", "exit_date", "entry_price",
            "exit_price", "pnl_points", "pnl_dollars", "result", "point_value"]
    got = sweep_ledgers(spark, sf_mid).where(F.col("run_id").isin(ids)).select(*cols)
    want = single_run_ledger(spark, sf_mid, runs[0]).select(*cols)
    for r in runs[1:]:
        want = want.unionByName(single_run_ledger(spark, sf_mid, r).select(*cols))
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_sweep_without_dates_matches_single_runs(spark, sf_mid):
    params = read_table(spark, sf_mid, "strategy_params")
    runs = [r for r in pick_runs(params) if r.start_date is not None or r.end_date is not None]
    ids = [r.run_id for r in runs]
    cols = ["run_id", "symbol", "entry_index", "exit_index", "pnl_dollars", "result"]
    got = sweep_ledgers(spark, sf_mid, honor_dates=False).where(F.col("run_id").isin(ids)).select(*cols)
    want = single_run_ledger(spark, sf_mid, runs[0], honor_dates=False).select(*cols)
    for r in runs[1:]:
        want = want.unionByName(single_run_ledger(spark, sf_mid, r, honor_dates=False).select(*cols))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
