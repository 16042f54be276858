"""Jobs that write tables, and metric edge cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlytics.operators.performance import performance_summary
from barlytics.plans import indicators, prints, reports, sweep
from barlytics.streaming.snapshots import write_epoch, read_current


def test_report_and_print_jobs_write_tables(spark, sf_small, out_dir):
    reports.read_trade_records(spark, sf_small, output_dir=out_dir)
    assert os.path.isdir(f"{out_dir}/quarantine")
    prints.ticks_to_daily_bars(spark, sf_small, output_dir=out_dir)
    assert any(d.startswith("day=") for d in os.listdir(f"{out_dir}/daily_bars"))
    sweep.parameter_sweep(spark, sf_small, output_dir=out_dir)
    assert any(d.startswith("run_id=") for d in os.listdir(f"{out_dir}/sweep"))
    summary = reports.summary_report(spark, sf_small, output_dir=out_dir)
    assert summary.count() == spark.read.parquet(f"{out_dir}/summary").count()


def test_signal_log_is_written_sorted(spark, sf_small, out_dir):
    log = indicators.signal_log_export(spark, sf_small, output_dir=out_dir)
    rows = [(r.symbol, r.ts, r.tag) for r in spark.read.option("header", "true").csv(f"{out_dir}/signal_log")
            .select("symbol", F.col("ts").cast("timestamp").alias("ts"), "tag").collect()]
    assert len(rows) == log.count()
    files = sorted(f for f in os.listdir(f"{out_dir}/signal_log") if f.endswith(".csv"))
    ordered = []
    for f in files:
        part = spark.read.option("header", "true").csv(f"{out_dir}/signal_log/{f}").collect()
        ordered += [(r.symbol, r.ts, r.tag) for r in part]
    assert ordered == sorted(ordered)


TRADES = "run_id long, symbol string, entry_index long, exit_index long, entry_date timestamp, pnl_dollars double"


def test_single_trade_and_equal_winners(spark):
    d = dt.datetime(2024, 1, 2)
    one = spark.createDataFrame([(1, "A", 0, 1, d, -5.0)], TRADES)
    s = performance_summary(one).first()
    assert s.sharpe is None and s.sortino is None and s.max_drawdown == 0.0 and s.profit_factor == 0.0
    two = spark.createDataFrame([(1, "A", 0, 1, d, 7.5), (1, "A", 1, 2, d, 7.5)], TRADES)
    s = performance_summary(two).first()
    assert s.sharpe == 0.0 and s.sortino is None and s.profit_factor == float("inf")
    none = spark.createDataFrame([(1, "A", 0, 1, d, None), (1, "A", 1, 2, d, 3.0)], TRADES)
    s = performance_summary(none).first()
    assert (s.trades, s.winners, s.losers, s.total_pnl) == (2, 1, 0, 3.0)


def test_epoch_snapshots_retract_vanished_rows(spark, tmp_path):
    root = str(tmp_path / "snap")
    rows = "symbol string, v long"
    write_epoch(spark.createDataFrame([("A", 1), ("A", 2), ("B", 9)], rows),
                spark.createDataFrame([("A",), ("B",)], "symbol string"), root, 0)
    write_epoch(spark.createDataFrame([], rows), spark.createDataFrame([("A",)], "symbol string"), root, 1)
    assert sorted(map(tuple, read_current(spark, root, ("symbol",)).collect())) == [("B", 9)]
    write_epoch(spark.createDataFrame([("A", 3)], rows), spark.createDataFrame([("A",)], "symbol string"), root, 1)
    assert sorted(map(tuple, read_current(spark, root, ("symbol",)).collect())) == [("A", 3), ("B", 9)]


def test_equal_totals_rank_by_symbol(spark, tmp_path):
    from barlytics.plans.portfolio import symbol_leaderboard
    trade = ("run_id long, symbol string, entry_date timestamp, entry_price double, entry_index long, exit_date timestamp, "
             "exit_price double, exit_index long, pnl_points double, pnl_dollars double, result string, written_at timestamp")
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, s, day(d), 1.0, d, day(d + 1), 1.0, d + 1, p, p, "win", day(20))
            for s, d, p in (("A", 1, 0.3), ("B", 1, 0.1), ("B", 3, 0.2))]
    spark.createDataFrame(rows, trade).write.parquet(str(tmp_path / "trade_records.parquet"))
    assert [r.symbol for r in symbol_leaderboard(spark, str(tmp_path)).orderBy("rank").collect()] == ["A", "B"]
