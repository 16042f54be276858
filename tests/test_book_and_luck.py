"""One account for all symbols, peers and the test of runs against luck, on small random tables."""

import datetime as dt
import itertools
import random
import statistics

import pytest

from barlytics.plans import book, risk
from tests.sequential import cents, signals

BAR = ("symbol string, ts timestamp, open double, high double, low double, close double, volume long, dividends double, "
       "stock_splits double, batch_id long, ingested_at timestamp")
START = dt.datetime(2020, 1, 1)


def random_series(symbols, bars, seed):
    """Per symbol, (day, open, high, low, close) with gaps, missing prices and different first and last days."""
    rng = random.Random(seed)
    out = {}
    for s in range(symbols):
        days = sorted(rng.sample(range(bars + 20), rng.randint(bars // 2, bars)))
        price, out[f"S{s}"] = 100.0, []
        for d in days:
            price = max(5.0, price + rng.choice([-3, -2, -1, 0, 1, 2]))
            low, high = price - 2, price + 2
            close = rng.choice([low, low, low + 0.4, price, high])
            out[f"S{s}"].append((d, None if rng.random() < 0.03 else price, high, low, close))
    return out


def save_bars(spark, folder, series):
    rows = [(s, START + dt.timedelta(days=d), *prices, 1, 0.0, 0.0, 1, START) for s, bars in series.items() for d, *prices in bars]
    spark.createDataFrame(rows, BAR).write.parquet(f"{folder}/daily_bars.parquet")


def walk_book(series, max_open=3):
    """The shared account day by day: (symbol, entry index, exit index, points)."""
    flags = {s: signals([b[1:] for b in bars]) for s, bars in series.items()}
    place = {s: {b[0]: i for i, b in enumerate(bars)} for s, bars in series.items()}
    held, closed = [], []
    for day in sorted({b[0] for bars in series.values() for b in bars}):
        held = [h for h in held if series[h[0]][-1][0] >= day]
        filled = [(s, i) for s in series if (i := place[s].get(day))]
        for s, i in filled:
            if flags[s][i - 1][3]:
                out = series[s][i][1]
                closed += [(s, e, i, None if out is None or p is None else cents(out - p)) for t, e, p in held if t == s]
                held = [h for h in held if h[0] != s]
        for _, s, i in sorted((flags[s][i - 1][0], s, i) for s, i in filled if flags[s][i - 1][2]):
            if len(held) < max_open:
                held.append((s, i, series[s][i][1]))
    return sorted(closed, key=lambda t: t[:2])


def test_peers_are_the_same_for_any_tile_size(spark, tmp_path, monkeypatch):
    series = random_series(9, 120, 5)
    series["FLAT"] = [(d, 9.0, 9.0, 9.0, 9.0) for d in range(140)]
    series["TWIN"] = series["S1"]
    save_bars(spark, tmp_path, series)
    peers = lambda: sorted(map(tuple, book.correlated_peers(spark, str(tmp_path), top=4, min_days=30).collect()))
    whole = peers()
    assert ("S1", 1, "TWIN", 1.0, len(series["S1"]) - 1) in whole and "FLAT" not in {r[0] for r in whole} | {r[2] for r in whole}
    monkeypatch.setattr(book, "TILE_SYMBOLS", 3)
    assert peers() == whole


TRADE = "run_id long, symbol string, entry_index long, exit_date timestamp, pnl_dollars double"


def test_chances_of_luck_lie_near_their_exact_values(spark, tmp_path):
    runs = {1: [5.0, -1.0, 2.0, 3.0, 0.0], 2: [-4.0, 1.0, 0.0, 2.0, -3.0], 3: [1.0, 1.0, 1.0, 1.0, 1.0], 4: [9.0, 0.0, 0.0, 0.0, 0.0]}
    rows = [(run, "A", m, dt.datetime(2023, 11, 30) + dt.timedelta(days=30 * m), p)
            for run, months in runs.items() for m, p in enumerate(months) if p or run != 4]
    rows += [(5, "A", 1, dt.datetime(2024, 1, 5), None), rows[0]]
    spark.createDataFrame(rows, TRADE).write.parquet(str(tmp_path / "trade_records.parquet"))
    got = {r.run_id: r for r in risk.sweep_luck_test(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 3, 4, 5} and got[3].p_value is got[5].p_value is None and got[5].total_pnl == 0
    spread = {r: statistics.pstdev(m) for r, m in runs.items() if r != 3}
    luck = [max((sum(runs[r][k] for k in draw) - sum(runs[r])) / d for r, d in spread.items())
            for draw in itertools.product(range(5), repeat=5)]
    for r, d in spread.items():
        score = sum(runs[r]) / d
        assert got[r].months == 5 and got[r].total_pnl == sum(runs[r])
        assert sum(m > score + 1e-9 for m in luck) / len(luck) - 0.03 <= got[r].p_value
        assert got[r].p_value <= sum(m >= score - 1e-9 for m in luck) / len(luck) + 0.03


def test_no_saved_trades_and_no_bars(spark, tmp_path):
    spark.createDataFrame([], TRADE).write.parquet(str(tmp_path / "trade_records.parquet"))
    save_bars(spark, tmp_path, {"A": [(1, 1.0, 1.0, 1.0, 1.0)]})
    assert risk.sweep_luck_test(spark, str(tmp_path)).count() == 0
    assert book.one_account_ledger(spark, str(tmp_path)).count() == 0
    assert book.correlated_peers(spark, str(tmp_path)).count() == 0
