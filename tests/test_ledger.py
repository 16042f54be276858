import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barlytics.operators.ledger import trade_ledger, admitted_positions
from barlytics.operators.performance import with_equity, performance_summary, yearly_performance
from barlytics.operators.signals import with_signals
from barlytics.params import StrategyParams
from tests import sequential

# A hand-worked series: lookback 3, cap 2, entry 0.2, exit 0.6, 20 dollars a point.
HAND = [
    ("2023-12-20", 100, 102, 98, 98.5), ("2023-12-21", 99, 101, 97, 100),
    ("2023-12-22", 100, 100, 95, 95.5), ("2023-12-26", 96, 97, 93, 93),
    ("2023-12-27", 92, 92, 92, 92), ("2023-12-28", 93, 98, 93, 96),
    ("2023-12-29", 96, 97, 93, 97), ("2024-01-02", 95, 96, 91, 92),
    ("2024-01-03", 92, 95, 91, 91.5), ("2024-01-04", 90, 94, 90, 93.5),
    ("2024-01-05", 90, 91, 87, 87.5), ("2024-01-08", 88, 90, 86, 89.5),
    ("2024-01-09", 85.5, 86, 82, 82), ("2024-01-10", 83, 88, 83, 88),
]
HAND_PARAMS = StrategyParams(lookback=3, max_open=2)
SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double"


def bars_df(spark, rows, symbol="AAA"):
    data = [(symbol, dt.datetime.fromisoformat(d) + dt.timedelta(hours=5), float(o), float(h), float(l), float(c))
            for d, o, h, l, c in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_hand_worked_signals(spark):
    sig = with_signals(bars_df(spark, HAND), HAND_PARAMS).orderBy("bar_index").collect()
    assert [r.bar_index for r in sig] == list(range(14))
    assert [round(r.strength, 6) for r in sig] == [0.125, 0.75, 0.1, 0.0, 0.0, 0.6, 1.0, 0.2, 0.125,
                                                  0.875, 0.125, 0.875, 0.0, 1.0]
    assert [r.rolling_low for r in sig[:4]] == [None, None, 95.0, 93.0]
    entries = [r.bar_index for r in sig if r.signal_entry]
    exits = [r.bar_index for r in sig if r.signal_exit]
    assert entries == [2, 3, 4, 8, 10, 12]
    assert exits == [1, 6, 9, 11, 13]


def test_hand_worked_ledger(spark):
    sig = with_signals(bars_df(spark, HAND), HAND_PARAMS)
    led = trade_ledger(sig, max_open=2, point_value=20.0).orderBy("exit_index", "entry_index").collect()
    got = [(r.entry_index, r.exit_index, r.entry_price, r.exit_price, r.pnl_points, r.pnl_dollars, r.result)
           for r in led]
    D = Decimal
    assert got == [
        (3, 7, D("96.00"), D("95.00"), D("-1.00"), D("-20.00"), "loss"),
        (4, 7, D("92.00"), D("95.00"), D("3.00"), D("60.00"), "win"),
        (9, 10, D("90.00"), D("90.00"), D("0.00"), D("0.00"), "loss"),
        (11, 12, D("88.00"), D("85.50"), D("-2.50"), D("-50.00"), "loss"),
    ]
    assert str(led[0].entry_date) == "2023-12-26 05:00:00"


def test_hand_worked_equity_and_summary(spark):
    sig = with_signals(bars_df(spark, HAND), HAND_PARAMS)
    led = trade_ledger(sig, max_open=2).withColumn("run_id", F.lit(1))
    eq = with_equity(led).orderBy("trade_no").collect()
    assert [r.equity for r in eq] == [-20.0, 40.0, 40.0, -10.0]
    assert [r.peak for r in eq] == [-20.0, 40.0, 40.0, 40.0]
    assert [r.drawdown for r in eq] == [0.0, 0.0, 0.0, -50.0]
    s = performance_summary(led).collect()[0]
    assert (s.trades, s.winners, s.losers, s.win_rate) == (4, 1, 3, 25.0)
    assert (s.gross_profit, s.gross_loss, s.total_pnl, s.avg_pnl) == (60.0, -70.0, -10.0, -2.5)
    assert s.profit_factor == pytest.approx(0.857143, abs=1e-6)
    assert s.sharpe == pytest.approx(-0.053812, abs=1e-6)
    assert s.sortino == pytest.approx(-0.099340, abs=1e-6)
    assert (s.avg_winner, s.largest_winner, s.largest_loser, s.max_drawdown) == (60.0, 60.0, -50.0, -50.0)
    assert s.avg_loser == pytest.approx(-23.333333, abs=1e-6)
    years = {r.year: r for r in yearly_performance(led).collect()}
    assert (years[2023].trades, years[2023].win_rate, years[2023].total_pnl) == (2, 50.0, 40.0)
    assert years[2023].profit_factor == 3.0 and years[2023].sortino is None
    assert years[2023].sharpe == pytest.approx(0.353553, abs=1e-6)
    assert (years[2024].trades, years[2024].profit_factor) == (2, 0.0)
    assert years[2024].sharpe == pytest.approx(-0.707107, abs=1e-6)
    assert years[2024].sortino == pytest.approx(-0.707107, abs=1e-6)


def random_series(rng, n):
    rows, price = [], 100.0
    day = dt.date(2020, 1, 1)
    for _ in range(n):
        day += dt.timedelta(days=rng.choice([1, 1, 1, 3]))
        o = round(price + rng.uniform(-2, 2), 2)
        lo = round(min(o, price) - rng.choice([0, 0.5, 1, 2]), 2)
        hi = round(max(o, price) + rng.choice([0, 0.5, 1, 2]), 2)
        c = round(rng.choice([lo, hi, rng.uniform(lo, hi)]), 2)
        if rng.random() < 0.05:
            hi = lo  # flat bar, close possibly off the range
        if rng.random() < 0.03:
            lo = None  # a missing low
        rows.append((day.isoformat(), o, hi, lo, c))
        price = c
    return rows


@pytest.mark.parametrize("cap,entry,exit_,lookback", [(3, 0.2, 0.6, 10), (1, 0.3, 0.5, 3), (None, 0.4, 0.6, 2),
                                                     (2, 0.7, 0.3, 1), (0, 0.2, 0.6, 5)])
def test_ledger_matches_sequential_model(spark, cap, entry, exit_, lookback):
    rng = random.Random(hash((cap, entry, exit_, lookback)) & 0xFFFF)
    series = {f"S{k}": random_series(rng, rng.choice([1, 2, 15, 60, 120])) for k in range(12)}
    data = []
    for sym, rows in series.items():
        for d, o, h, l, c in rows:
            data.append((sym, dt.datetime.fromisoformat(d), o, None if h is None else float(h),
                         None if l is None else float(l), c))
    bars = spark.createDataFrame(data, SCHEMA)
    params = StrategyParams(entry_threshold=entry, exit_threshold=exit_, lookback=lookback, max_open=cap)
    got = {}
    for r in trade_ledger(with_signals(bars, params), max_open=cap).collect():
        got[(r.symbol, r.entry_index)] = (r.exit_index, float(r.entry_price), float(r.exit_price),
                                          float(r.pnl_points), float(r.pnl_dollars), r.result)
    want = {}
    for sym, rows in series.items():
        ohlc = [(o, h, l, c) for _, o, h, l, c in rows]
        trades, _ = sequential.ledger(ohlc, entry, exit_, lookback, cap)
        for ei, eo, xi, xo, pts, dollars, res in trades:
            want[(sym, ei)] = (xi, sequential.cents(eo), sequential.cents(xo), sequential.cents(pts),
                               sequential.cents(dollars), res)
    assert got == want


def test_open_positions_and_admission(spark):
    sig = with_signals(bars_df(spark, HAND), HAND_PARAMS)
    adm = admitted_positions(sig, 2).orderBy("signal_index").collect()
    assert [(r.signal_index, r.episode, r.rank, r.fill_index) for r in adm] == [
        (2, 1, 1, 3), (3, 1, 2, 4), (8, 2, 1, 9), (10, 3, 1, 11), (12, 4, 1, 13)]
    assert [r.exit_index for r in adm] == [7, 7, 10, 12, None]


def test_same_bar_exit_then_entry(spark):
    # entry 0.7 above exit 0.3: a bar with strength 0.5 on a new low both exits and enters.
    rows = [("2024-01-01", 10, 11, 9, 9.2), ("2024-01-02", 9, 10, 8, 9.0), ("2024-01-03", 9, 9.5, 7, 8.25),
            ("2024-01-04", 8, 9, 7.5, 8.75), ("2024-01-05", 8.5, 9, 8, 8.5)]
    params = StrategyParams(entry_threshold=0.7, exit_threshold=0.3, lookback=1, max_open=3)
    led = trade_ledger(with_signals(bars_df(spark, rows), params), 3).orderBy("entry_index").collect()
    trades, _ = sequential.ledger([r[1:] for r in rows], 0.7, 0.3, 1, 3)
    assert [(r.entry_index, r.exit_index) for r in led] == [(t[0], t[2]) for t in trades]
    assert any(r.exit_index == r2.entry_index for r in led for r2 in led)


def test_empty_ledger_keeps_schema(spark):
    one = bars_df(spark, HAND[:1])
    led = trade_ledger(with_signals(one, HAND_PARAMS), 2)
    assert led.count() == 0
    assert led.columns == ["symbol", "entry_date", "entry_price", "entry_index", "exit_date", "exit_price",
                           "exit_index", "pnl_points", "pnl_dollars", "result"]
