import datetime as dt
import math

from pyspark.sql import functions as F

from barlytics.functions import (
    round_cents, two_place_text, money_text, strength_trading, strength_indicator, strength_signal_log,
)
from barlytics.operators.bars import with_rolling_low, edge_rows
from barlytics.operators.signals import signal_log, with_signals
from barlytics.params import StrategyParams


def test_cent_rounding_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,), (0.375,), (-2.5,), (None,), (1e-4,)], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert [None if v is None else str(v) for v in got] == ["2.67", "2.67", "0.12", "0.38", "-2.50", None, "0.00"]
    for x, v in zip([2.675, 2.665, 0.125, 0.375, -2.5], got):
        assert str(v) == f"{x:.2f}"


def test_display_text(spark):
    df = spark.createDataFrame([(1234.5,), (-20.0,), (16000.25,), (None,), (1234567.891,)], "x double")
    rows = df.select(two_place_text("x").alias("t"), money_text("x").alias("m")).collect()
    assert [r.t for r in rows] == ["1234.50", "-20.00", "16000.25", None, "1234567.89"]
    assert [r.m for r in rows] == ["$1,234.50", "$-20.00", "$16,000.25", None, "$1,234,567.89"]


def test_strength_policies_on_edge_bars(spark):
    rows = [(10.0, 10.0, 11.0), (10.0, 10.0, 9.0), (10.0, 10.0, 10.0), (12.0, 10.0, None),
            (None, 10.0, 11.0), (12.0, 10.0, 11.0), (9.0, 10.0, 9.5)]
    df = spark.createDataFrame(rows, "high double, low double, close double")
    got = df.select(strength_trading().alias("t"), strength_indicator().alias("i"),
                    strength_signal_log().alias("s")).collect()
    assert [r.t for r in got] == [0.0, 0.0, 0.0, 0.0, 0.0, 0.5, 0.5]
    assert [r.i for r in got] == [math.inf, -math.inf, 0.0, 0.0, 0.0, 0.5, 0.5]
    assert [r.s for r in got] == [0.0, 0.0, 0.0, None, None, 0.5, 0.5]


def series(spark, lows, symbol="S"):
    start = dt.datetime(2024, 1, 1, 5)
    data = [(symbol, start + dt.timedelta(days=i), 10.0, 12.0, lo, 11.0) for i, lo in enumerate(lows)]
    return spark.createDataFrame(data, "symbol string, ts timestamp, open double, high double, low double, close double")


def test_rolling_low_needs_a_full_frame_of_lows(spark):
    lows = [5.0, 4.0, 6.0, None, 7.0, 3.0, 8.0, 9.0]
    got = [r.rolling_low for r in with_rolling_low(series(spark, lows), 3).orderBy("ts").collect()]
    assert got == [None, None, 4.0, None, None, None, 3.0, 3.0]
    one = [r.rolling_low for r in with_rolling_low(series(spark, lows), 1).orderBy("ts").collect()]
    assert one == lows


def test_symbols_do_not_affect_each_other(spark):
    a = series(spark, [5.0, 4.0, 3.0, 2.0, 1.0], "A")
    b = series(spark, [1.0, 2.0, 3.0, 4.0, 5.0], "B")
    both = {(r.symbol, r.ts): r.rolling_low for r in with_rolling_low(a.unionByName(b), 2).collect()}
    alone = {(r.symbol, r.ts): r.rolling_low for r in with_rolling_low(a, 2).collect()}
    assert all(both[k] == v for k, v in alone.items())


def test_edge_rows_short_series_shows_bars_on_both_sides(spark):
    df = edge_rows(series(spark, [1.0, 2.0, 3.0]), n=5)
    got = sorted((r.side, r.position, r.low) for r in df.collect())
    assert got == [("first", 1, 1.0), ("first", 2, 2.0), ("first", 3, 3.0),
                   ("last", 1, 3.0), ("last", 2, 2.0), ("last", 3, 1.0)]


def test_signal_log_lists_a_bar_once_per_tag(spark):
    start = dt.datetime(2024, 1, 1, 5)
    rows = [("S", start + dt.timedelta(days=i), 10.0, float(h), float(l), float(c))
            for i, (h, l, c) in enumerate([(12, 10, 11), (12, 9, 9.5), (11, 8, 10.5), (9, 7, 7.1)])]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double")
    params = StrategyParams(entry_threshold=0.7, exit_threshold=0.3, lookback=1)
    log = signal_log(bars, params).orderBy("ts", "tag").collect()
    tags = [(r.ts.day, r.tag) for r in log]
    assert (1, "entry") in tags and (1, "exit") in tags
    assert len(log) == sum(2 if 0.3 < s < 0.7 else 1 for s in (0.5, 0.1667, 0.8333, 0.05))


def test_signals_ignore_row_order_and_partitioning(spark):
    df = series(spark, [5.0, 4.0, 6.0, 3.0, 7.0, 2.0, 8.0, 1.0, 9.0, 0.5] * 3)
    base = sorted(map(tuple, with_signals(df, StrategyParams(lookback=3)).collect()))
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    again = sorted(map(tuple, with_signals(shuffled, StrategyParams(lookback=3)).collect()))
    assert base == again
