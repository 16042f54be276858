"""Jobs on tables small enough to work out by hand, and rank bounds of the approximate ones."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlytics.plans import history, indicators, portfolio, prints, reports, risk, studies
from barlytics.plans.common import load_current_bars
from barlytics.functions.strength import strength_trading

BAR = ("symbol string, ts timestamp, open double, high double, low double, close double, volume long, dividends double, "
       "stock_splits double, batch_id long, ingested_at timestamp")
TRADE = ("run_id long, symbol string, entry_date timestamp, entry_price double, entry_index long, exit_date timestamp, "
         "exit_price double, exit_index long, pnl_points double, pnl_dollars double, result string, written_at timestamp")
day = lambda d: dt.datetime(2024, 1, d)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """One falling series with a rebound, and six saved trades of one run."""
    folder = str(tmp_path_factory.mktemp("worked"))
    prices = [(40.0 - d, 41.0 - d, 30.0 - d, 30.0 - d) for d in range(1, 13)]
    prices += [(50.0, 51.0, 20.0, 51.0), (60.0, 61.0, 20.0, 20.0), (15.0, 16.0, 5.0, 5.0), (8.0, 9.0, 4.0, 4.0)]
    bars = [("A", day(d), *p, 10, 0.0, 0.0, 2, day(20)) for d, p in enumerate(prices, 1)]
    # The rebound was first published with a close at its low, which is no exit.
    bars.append(("A", day(13), 50.0, 51.0, 20.0, 20.0, 10, 0.0, 0.0, 1, day(19)))
    spark.createDataFrame(bars + bars[:2], BAR).write.parquet(f"{folder}/daily_bars.parquet")
    trades = [("A", 1, 3, 10.0), ("A", 2, 3, -4.0), ("B", 1, 2, 6.0), ("B", 4, 5, None), ("C", 1, 5, -12.0)]
    rows = [(1, s, day(i), 1.0, i, day(o), None if p is None else 1.0 + p / 20, o, None if p is None else p / 20, p,
             "win" if p and p > 0 else "loss", day(20)) for s, i, o, p in trades]
    spark.createDataFrame(rows + rows[:1], TRADE).write.parquet(f"{folder}/trade_records.parquet")
    spark.createDataFrame([(1, "A", "etf", 20.0, day(1)), (2, "B", "etf", None, day(1))],
                          "instrument_id long, symbol string, asset_class string, point_value double, updated_at timestamp"
                          ).write.parquet(f"{folder}/instruments.parquet")
    spark.createDataFrame([(1, None)], "run_id long, point_value double").write.parquet(f"{folder}/strategy_params.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_positions_are_valued_at_every_close(spark, tables):
    got = {r.bar_index: (r.positions, *(float(r[c]) for c in ("realised_pnl", "open_pnl", "equity", "peak", "drawdown")))
           for r in risk.mark_to_market_daily(spark, tables).collect()}
    assert len(got) == 16 and got[9] == (0, 0, 0, 0, 0, 0)
    assert got[10] == (1, 0, -200, -200, 0, -200) and got[11] == (2, 0, -420, -420, 0, -420)
    assert got[12] == (3, 0, 920, 920, 920, 0) and got[13] == got[14] == (0, 1460, 0, 1460, 1460, 0)
    assert got[15] == (1, 1460, -80, 1380, 1460, -80)


def test_a_revision_brings_trades_about(spark, tables):
    impact = studies.ledger_revision_impact(spark, tables)
    assert rows(impact.withColumn("p", F.col("current_pnl_dollars").cast("int")), "entry_index", "status", "first_exit_date", "p") == [
        (10, "only_current", None, 620), (11, "only_current", None, 640), (12, "only_current", None, 200)]
    assert [r.ts for r in history.bar_revision_log(spark, tables).collect()] == [day(13)]


def test_returns_after_signals(spark, tables):
    got = {(r.signal, r.horizon): r for r in studies.signal_forward_returns(spark, tables).collect()}
    entry = got["entry", 1]
    # Entries on bars 9, 10, 11 and 14 buy at 29, 28, 50 and 8, and close at 19, 18, 51 and 4.
    moves = [19 / 29 - 1, 18 / 28 - 1, 51 / 50 - 1, 4 / 8 - 1]
    assert (entry.returns, entry.up_share) == (4, 0.25) and entry.mean_return == pytest.approx(sum(moves) / 4)
    exit_ = got["exit", 1]
    assert (exit_.returns, exit_.std_return) == (1, None) and exit_.mean_return == pytest.approx(20 / 60 - 1)
    assert got["all", 10].returns == 6 and ("exit", 5) not in got


def test_week_bars(spark, tables):
    week = history.period_bars(spark, tables).where("period = 'week' AND period_start = DATE'2024-01-08'").first()
    assert (week.open, week.high, week.low, week.close, week.volume, week.bars) == (32.0, 61.0, 18.0, 20.0, 70, 7)


def test_run_level_views(spark, tables):
    curve = portfolio.portfolio_equity_curve(spark, tables)
    assert rows(curve, "day", "exits", "equity", "drawdown") == [
        (day(2).date(), 1, 6.0, 0.0), (day(3).date(), 2, 12.0, 0.0), (day(5).date(), 2, 0.0, -12.0)]
    held = {r.day.day: (r.positions, r.symbols) for r in portfolio.open_positions_daily(spark, tables).collect()}
    assert held == {1: (3, 3), 2: (3, 2), 3: (1, 1), 4: (2, 2), 5: (0, 0)}
    classes = portfolio.asset_class_summary(spark, tables)
    assert rows(classes, "asset_class", "symbols", "trades", "total_pnl") == [("etf", 2, 4, 12.0), (None, 1, 1, -12.0)]
    assert rows(reports.trade_pnl_check(spark, tables), "symbol", "entry_index") == [("B", 4)]
    chart = reports.equity_by_run_symbol_trade_chart(spark, tables)
    assert rows(chart.where("symbol = 'B'"), "trade_no", "equity", "marker") == [(0, 6.0, "win"), (1, 6.0, "loss")]


def within_rank(value, ordered, p):
    """Whether a place of ``value`` in ``ordered``, counted from 1, lies within 1% and one place of ``p``."""
    n = len(ordered)
    return any(v == value and abs(k - p * n) <= 0.01 * n + 1 for k, v in enumerate(ordered, 1))


def test_approximate_quantiles_keep_their_rank(spark, sf_mid):
    strengths = defaultdict(list)
    for r in load_current_bars(spark, sf_mid).select("symbol", strength_trading().alias("s")).collect():
        strengths[r.symbol].append(r.s)
    got = indicators.strength_quantiles_approx(spark, sf_mid).collect()
    assert len(got) == 11 * len(strengths)
    assert all(within_rank(r.strength_value, sorted(strengths[r.symbol]), r.p) for r in got)
    pnl = defaultdict(list)
    for r in reports.load_trades(spark, sf_mid).where("pnl_dollars IS NOT NULL").collect():
        pnl[r.run_id].append(r.pnl_dollars)
    got = reports.pnl_quantiles_approx(spark, sf_mid).collect()
    assert len(got) == 5 * len(pnl) and all(within_rank(r.pnl_value, sorted(pnl[r.run_id]), r.p) for r in got)


def test_approximate_symbol_counts_are_close(spark, sf_mid):
    exact = {r.day: r for r in prints.load_prints(spark, sf_mid).groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("symbol").alias("symbols"), F.count("*").alias("prints")).collect()}
    got = prints.active_symbols_approx(spark, sf_mid).collect()
    assert len(got) == len(exact)
    assert all(r.prints == exact[r.day].prints and abs(r.symbols - exact[r.day].symbols) <= 0.05 * exact[r.day].symbols
               for r in got)
