"""Worked cases of adjusted bars, order fills, sessions and price profiles; all rows are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from barlytics.operators.adjustments import adjust_bars
from barlytics.operators.order_fills import fill_day_orders
from barlytics.plans import adjusted, print_studies
from barlytics.plans.prints import load_prints
from tests.conftest import data_root

DAY = lambda n: dt.date(2024, 1, n)
ACTION = "action_id long, symbol string, action_type string, ex_date date, ratio double, amount double, status string, announced_at timestamp"


def test_a_split_and_a_dividend_leave_returns_unbroken(spark):
    """100 -> 110, then a 2-for-1 split at 55, then a dividend of 5.5 off a close of 55."""
    closes = {1: 100.0, 2: 110.0, 3: 55.0, 4: 49.5, 5: 60.0}
    bars = spark.createDataFrame([("A", DAY(d), c, c, c, c, 10) for d, c in closes.items()],
                                 "symbol string, session_date date, open double, high double, low double, close double, volume long")
    actions = spark.createDataFrame([
        (1, "A", "split", DAY(3), 2.0, None, "announced", None), (2, "A", "dividend", DAY(4), None, 5.5, "announced", None),
        (3, "A", "split", DAY(9), 4.0, None, "announced", None),  # no bar yet on or after this day
        (4, "A", "split", DAY(4), 0.0, None, "announced", None), (5, "A", "dividend", DAY(4), None, -1.0, "announced", None),
        (6, "A", "dividend", DAY(1), None, 1.0, "announced", None), (7, "A", "merger", DAY(4), 2.0, None, "announced", None),
        (8, "A", "dividend", DAY(5), None, 49.5, "announced", None)], ACTION)
    rows, unusable = adjust_bars(bars, actions)
    got = {r.session_date.day: r for r in rows.collect()}
    assert [round(got[d].close, 9) for d in closes] == [45.0, 49.5, 49.5, 49.5, 60.0]
    assert [got[d].volume for d in closes] == [20, 20, 10, 10, 10]
    assert sorted(r.action_id for r in unusable.collect()) == [4, 5, 6, 7, 8]


def test_adjusted_tables_are_written(spark, sf_small, out_dir):
    ledger = adjusted.adjusted_backtest(spark, sf_small, out_dir)
    assert ledger.count() and os.path.isdir(f"{out_dir}/unusable_actions")
    assert spark.read.parquet(f"{out_dir}/adjusted_bars").count() == adjusted.adjusted_bars(spark, sf_small).count()


def plain_fill(prints, symbol, day, units):
    """Search print by print."""
    left, paid, at = units, 0.0, None
    for trade_id, s, ts, price, size in sorted(prints, key=lambda p: (p[2], p[0])):
        if s == symbol and ts.date() >= day and size and size > 0 and left:
            take = min(left, size)
            left, paid, at = left - take, paid + take * price, ts
    return units - left, paid / (units - left) if at else None, at


def test_orders_fill_like_a_search_print_by_print(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    prints = [(k, rng.choice("ABBB"), start + dt.timedelta(seconds=rng.randrange(0, 20 * 86400, 600)), float(rng.randint(50, 60)),
               rng.choice([None, 0, -5, 1, 3, 7, 40, 100, 101, 5000] if rng.random() < 0.3 else [1, 2, 3])) for k in range(900)]
    orders = [(s, DAY(d)) for s in "ABC" for d in range(1, 25)] * 2
    got = fill_day_orders(spark.createDataFrame(prints, "trade_id long, symbol string, ts timestamp, price double, size long"),
                          spark.createDataFrame(orders, "symbol string, day date")).collect()
    assert len(got) == len(orders)
    for r in got:
        units, price, at = plain_fill(prints, r.symbol, r.day, 100)
        assert (r.filled_units, r.filled_at) == (units, at) and r.fill_price == pytest.approx(price)


def test_a_gap_of_exactly_the_limit_joins(spark):
    start = dt.datetime(2024, 1, 1, 23, 45)
    at = [0, 1800, 3600.000001, 5400.000002, 90000]
    prints = spark.createDataFrame([("A", start + dt.timedelta(seconds=s), 5) for s in at] + [("B", start, None)],
                                   "symbol string, ts timestamp, size long")
    got = sorted((r.symbol, r.prints, r.volume, r.silent_seconds) for r in print_studies.sessions_of(prints).collect())
    assert got == [("A", 1, 5, pytest.approx(1800.000001)), ("A", 1, 5, pytest.approx(1800.000001)),
                   ("A", 1, 5, pytest.approx(84599.999998)), ("A", 2, 10, None), ("B", 1, 0, None)]


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_price_profiles_keep_their_rank_bound(spark, folder, out_dir):
    data = os.path.join(data_root(), folder)
    profiles = print_studies.price_profile_by_period(spark, data, out_dir)
    prints = load_prints(spark, data).where(~F.isnan("price"))
    start = F.when(F.col("period") == "day", F.to_date("ts")).when(F.col("period") == "month", F.trunc("ts", "month")).otherwise(F.trunc("ts", "year"))
    each = prints.withColumn("period", F.explode(F.array(*map(F.lit, ("day", "month", "year"))))).withColumn("period_start", start)
    ranks = each.join(profiles.drop("prints"), ["symbol", "period", "period_start"]).groupBy("symbol", "period", "period_start").agg(
        F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("price") < F.col(c)).alias(f"{c}_below") for c in print_studies.PROFILE),
        *(F.count_if(F.col("price") <= F.col(c)).alias(f"{c}_upto") for c in print_studies.PROFILE)).collect()
    assert len(ranks) == profiles.count()
    for r in ranks:
        for c, q in print_studies.PROFILE.items():
            assert r[f"{c}_below"] < (q + 0.02) * r.n + 1 and r[f"{c}_upto"] > (q - 0.02) * r.n - 1
