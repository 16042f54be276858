"""Merging of epoch folders: nothing is lost at any stop, and readers open few folders.  All rows are made up."""

import datetime as dt

import pytest

from barlytics.sources import epochs, history
from barlytics.streaming.snapshots import merge_epochs, read_current, write_epoch

BAR = "symbol string, ts timestamp, open double, high double, low double, close double, batch_id long, ingested_at timestamp"
DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def batch(spark, n):
    """Two new bars, and a revision of an earlier one."""
    return spark.createDataFrame([(s, DAY(d), 1.0, 2.0, 0.5, float(n), n, DAY(n)) for s, d in (("A", n), ("B", n), ("A", n // 2))], BAR)


def bars(spark, path):
    rows = history.read_history_table(spark, path, batch(spark, 0).schema)
    return sorted((r.symbol, r.ts, r.close) for r in rows.collect())


@pytest.mark.parametrize("numbered", [True, False])
def test_history_stays_whole_while_epochs_merge(spark, tmp_path, monkeypatch, numbered):
    monkeypatch.setattr(epochs, "FANOUT", 3)
    path, current = str(tmp_path / "history"), {}
    for n in range(14):
        history.upsert_history_table(spark, path, batch(spark, n), n if numbered else None)
        current |= {(s, DAY(d)): float(n) for s, d in (("A", n), ("B", n), ("A", n // 2))}
    assert bars(spark, path) == sorted((s, t, c) for (s, t), c in current.items())
    live = epochs.live_epochs(spark, path)
    assert [(e.first, e.last) for e in live] == [(0, 8), (9, 11), (12, 12), (13, 13)]
    assert len(epochs.superseded_folders(spark, path)) == 12 + 3


def test_a_merge_stopped_before_its_switch_is_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(epochs, "FANOUT", 3)
    path = str(tmp_path / "history")
    for n in range(4):
        history.upsert_history_table(spark, path, batch(spark, n), n)
    before = bars(spark, path)
    history.write_table(batch(spark, 99).limit(0).withColumn("bucket", history._bucket()), f"{path}/epoch=0-2")
    (tmp_path / "history" / "epoch=0-2" / "_SUCCESS").unlink()
    assert bars(spark, path) == before and len(epochs.live_epochs(spark, path)) == 4
    history.upsert_history_table(spark, path, batch(spark, 3), 3)
    assert bars(spark, path) == before and len(epochs.live_epochs(spark, path)) == 2


def test_retracted_scopes_stay_retracted_after_merging(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(epochs, "FANOUT", 3)
    root = str(tmp_path / "signals")
    for n in range(8):
        merge_epochs(spark, root, ("symbol",))
        scope = spark.createDataFrame([("A",), (f"S{n}",)], "symbol string")
        data = spark.createDataFrame([(f"S{n}", n)] + [("A", n)] * (n % 2), "symbol string, n long")
        write_epoch(data, scope, root, n)
        earlier = read_current(spark, root, ("symbol",), before_epoch=n)
        assert (earlier is None) == (n == 0)
    want = [("A", 7)] + [(f"S{n}", n) for n in range(8)]
    assert sorted(map(tuple, read_current(spark, root, ("symbol",)).collect())) == want
    write_epoch(data.limit(0), scope, root, 8)
    assert sorted(map(tuple, read_current(spark, root, ("symbol",)).collect())) == want[1:-1]
    assert len(epochs.live_epochs(spark, f"{root}/scope")) == 5
