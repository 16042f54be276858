"""Redrawn drawdowns, suspect prints and the file-to-file backtest on small hand-made tables."""

import bisect
import datetime as dt
import itertools
import os

from barlytics.plans import  prints, risk

TRADE = "run_id long, symbol string, entry_index long, exit_index long, pnl_dollars double, written_at timestamp"


def test_redrawn_drawdowns_lie_near_their_exact_quantiles(spark, tmp_path):
    ledgers = {"MIX": [5.0, -3.0, 2.5, -4.0, 1.0], "ONE": [-7.0], "GAINS": [1.0, 2.0, 0.0], "GAP": [4.0, None, -4.0],
               "NONE": [None]}
    rows = [(1, s, i, i + 1, p, dt.datetime(2024, 1, 1)) for s, ps in ledgers.items() for i, p in enumerate(ps)]
    spark.createDataFrame(rows + rows[:3], TRADE).write.parquet(str(tmp_path / "trade_records.parquet"))
    got = risk.drawdown_bootstrap(spark, str(tmp_path)).collect()
    assert {r.symbol for r in got} == {"MIX", "ONE", "GAINS", "GAP"} and len(got) == 12
    for r in got:
        values = [p for p in ledgers[r.symbol] if p is not None]
        assert r.trades == len(values)
        falls = []
        for draw in itertools.product(values, repeat=len(values)):
            equity = list(itertools.accumulate(draw))
            falls.append(min(e - p for e, p in zip(equity, itertools.accumulate(equity, max))))
        falls.sort()
        below, up_to = (f(falls, r.drawdown) / len(falls) for f in (bisect.bisect_left, bisect.bisect_right))
        assert below - 0.08 <= r.level <= up_to + 0.08
    assert all(r.drawdown == 0 for r in got if r.symbol in ("ONE", "GAINS"))


def test_long_ledgers_carry_their_equity_from_chunk_to_chunk(spark, tmp_path):
    rows = [(1, "A", i, i + 1, -1.0, dt.datetime(2024, 1, 1)) for i in range(2 * risk.STEPS_AT_ONCE + 5)]
    spark.createDataFrame(rows, TRADE).write.parquet(str(tmp_path / "trade_records.parquet"))
    assert {r.drawdown for r in risk.drawdown_bootstrap(spark, str(tmp_path)).collect()} == {1.0 - len(rows)}


PRINT = ("trade_id long, symbol string, ts timestamp, price double, size long, venue string, trade_condition string, "
         "received_at timestamp")


def test_suspect_prints_find_neighbours_across_hours(spark, tmp_path, out_dir):
    # Minute of the day and price: single-print hours, an hour's last print, zero, negative and NaN neighbours.
    series = [(5, 10.0), (70, 100.0), (130, 10.0), (185, 10.0), (239, 1.0), (240, 10.0), (300, -1.0), (301, 90.0),
              (302, 10.0), (303, float("nan")), (304, 99.0), (305, 1.0), (306, 0.0), (307, 1.0), (500, 100.0)]
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "A", start + dt.timedelta(minutes=m), p, 1, None, None, start) for i, (m, p) in enumerate(series)]
    spark.createDataFrame(rows[::-1], PRINT).write.parquet(str(tmp_path / "ticks.parquet"))
    got = prints.suspect_prints(spark, str(tmp_path), output_dir=out_dir)
    assert sorted((r.trade_id, r.direction, r.previous_price, r.next_price) for r in got.collect()) == [
        (1, "high", 10.0, 10.0), (4, "low", 10.0, 10.0), (12, "low", 1.0, 1.0)]
    clean = spark.read.parquet(f"{out_dir}/clean_prints")
    assert {r.trade_id for r in clean.collect()} == set(range(len(series))) - {1, 4, 12}


def csv_files(spark, folder, bodies):
    rows = [(i, path, body, dt.datetime(2024, 1, 1 + i)) for i, (path, body) in enumerate(bodies)]
    spark.createDataFrame(rows, "file_id long, path string, body string, downloaded_at timestamp").write.mode(
        "overwrite").parquet(f"{folder}/bar_files.parquet")
