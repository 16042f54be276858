"""Plan shape checks and invariants of the rule."""

import datetime as dt
import random
import re

import pytest

from barlytics.operators.ledger import trade_ledger
from barlytics.operators.signals import with_signals
from barlytics.params import StrategyParams
from barlytics.plans import history, prints, reports
from tests.test_ledger import random_series, SCHEMA


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_window_filter_reaches_the_scan(spark, sf_small):
    plan = physical(history.select_history(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*ts", plan)


def bars_of(spark, rows, symbol="S"):
    data = [(symbol, dt.datetime.fromisoformat(d), o, h, l, c) for d, o, h, l, c in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_appending_bars_never_changes_a_closed_trade(spark):
    rng = random.Random(11)
    rows = random_series(rng, 150)
    params = StrategyParams(lookback=5, max_open=2)
    full = {(r.entry_index, r.exit_index, r.pnl_dollars) for r in
            trade_ledger(with_signals(bars_of(spark, rows), params), 2).collect()}
    for cut in (40, 90, 149):
        part = {(r.entry_index, r.exit_index, r.pnl_dollars) for r in
                trade_ledger(with_signals(bars_of(spark, rows[:cut]), params), 2).collect()}
        assert part <= full


def test_yearly_totals_add_up_to_the_summary(spark, sf_small):
    summary = {(r.run_id, r.symbol): r.total_pnl for r in reports.summary_report(spark, sf_small).collect()}
    yearly = {}
    for r in reports.yearly_report(spark, sf_small).collect():
        yearly[(r.run_id, r.symbol)] = yearly.get((r.run_id, r.symbol), 0.0) + r.total_pnl
    assert summary.keys() == yearly.keys()
    for k, v in summary.items():
        assert yearly[k] == pytest.approx(v, abs=1e-6)
