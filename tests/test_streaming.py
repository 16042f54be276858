"""Micro-batch steps of the stream jobs: replays and stops change nothing."""

from pyspark.sql import functions as F

from barlytics.operators.ledger import trade_ledger
from barlytics.operators.signals import with_signals
from barlytics.plans.common import load_current_bars
from barlytics.sources.history import upsert_history_table
from barlytics.sources.tables import read_table
from barlytics.streaming.history import apply_ledger_batch, current_ledger


def test_ledger_batches_survive_replay_and_mid_batch_stop(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "daily_bars")
    cuts = raw.approxQuantile("batch_id", [1 / 3, 2 / 3], 0.0)
    part = lambda k: raw.where(
        (F.col("batch_id") > (cuts[k - 1] if k else -1)) & (F.col("batch_id") <= (cuts[k] if k < 2 else 1 << 62)))
    root = str(tmp_path / "ledger")
    apply_ledger_batch(spark, root, part(0), 0, raw.schema)
    apply_ledger_batch(spark, root, part(1), 1, raw.schema)
    # A stop while batch 2 writes its history: some of its rows are there, and no ledger epoch.
    upsert_history_table(spark, f"{root}/history", part(2).where("symbol < 'M'"), 2)
    # The restart replays batch 2, and a duplicate delivery replays batch 1 as well.
    apply_ledger_batch(spark, root, part(2), 2, raw.schema)
    apply_ledger_batch(spark, root, part(1), 1, raw.schema)
    got = current_ledger(spark, root)
    want = trade_ledger(with_signals(load_current_bars(spark, sf_small)), 3)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_signal_batches_match_the_whole_table_in_any_order(spark, sf_small, tmp_path):
    from barlytics.streaming.history import apply_signal_batch, current_signals
    raw = read_table(spark, sf_small, "daily_bars")
    cut = raw.approxQuantile("batch_id", [0.5], 0.0)[0]
    first, second = raw.where(F.col("batch_id") <= cut), raw.where(F.col("batch_id") > cut)
    root = str(tmp_path / "signals")
    # Later batches land first, then the earlier ones arrive late.
    apply_signal_batch(spark, root, second, 0, raw.schema)
    apply_signal_batch(spark, root, first, 1, raw.schema)
    got = current_signals(spark, root)
    want = (with_signals(load_current_bars(spark, sf_small)).where("signal_entry or signal_exit")
            .select(*got.columns))
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_print_batches_apply_corrections_cancels_and_replays(spark, tmp_path):
    import datetime as dt
    from barlytics.plans.prints import minute_print_bars
    from barlytics.sources.prints import current_prints
    from barlytics.streaming.prints import apply_print_batch, current_print_table, current_minute_bars
    schema = ("trade_id long, symbol string, ts timestamp, price double, size long, venue string, "
              "trade_condition string, received_at timestamp")
    t = dt.datetime(2024, 3, 1, 14, 30, 5)
    at = lambda m: t + dt.timedelta(minutes=m)
    first = [(1, "A", at(0), 10.0, 5, "V", None, at(0)), (2, "A", at(0), 11.0, 5, "V", None, at(0)),
             (3, "A", at(1), 12.0, 5, "V", None, at(1)), (4, "B", at(0), 50.0, None, None, None, at(1))]
    # Later arrivals: a correction that moves print 2 to the next day, a cancel of print 3,
    # a redelivery of print 1 and a late print for an already emitted minute.
    second = [(2, "A", at(1440), 11.5, 7, "V", "C", at(2)), (3, "A", at(1), 12.0, 5, "V", "X", at(3)),
              (1, "A", at(0), 10.0, 5, "V", None, at(0)), (5, "A", at(0), 9.0, 1, "V", None, at(600))]
    root = str(tmp_path / "feed")
    b1, b2 = spark.createDataFrame(first, schema), spark.createDataFrame(second, schema)
    apply_print_batch(spark, root, b1, 0)
    apply_print_batch(spark, root, b2, 1)
    apply_print_batch(spark, root, b2, 1)
    everything = b1.unionByName(b2)
    want_prints = current_prints(everything)
    got_prints = current_print_table(spark, root)
    assert got_prints.exceptAll(want_prints.select(*got_prints.columns)).count() == 0
    assert want_prints.count() == got_prints.count() == 4
    want_bars = minute_print_bars(current_prints(everything))
    got_bars = current_minute_bars(spark, root)
    assert got_bars.exceptAll(want_bars.select(*got_bars.columns)).count() == 0
    assert want_bars.count() == got_bars.count()


def test_watermarked_minute_bars_apply_corrections_and_emit_closed_minutes_once(spark, tmp_path):
    import datetime as dt
    import time
    from barlytics.streaming.feeds import run_to_completion
    from barlytics.streaming.prints import start_late_tolerant_bars
    schema = ("trade_id long, symbol string, ts timestamp, price double, size long, venue string, "
              "trade_condition string, received_at timestamp")
    t = lambda h, m, s=0: dt.datetime(2024, 3, 1, h, m, s)
    # Made-up prints arriving in three files.
    files = [
        [(1, "A", t(14, 0, 10), 10.0, 1, "V", None, t(14, 0, 10)), (2, "A", t(14, 0, 20), 11.0, 1, "V", None, t(14, 0, 20)),
         (3, "A", t(14, 1, 5), 12.0, 1, "V", None, t(14, 1, 5))],
        [(2, "A", t(14, 0, 20), 11.5, 2, "V", "C", t(14, 2)), (4, "A", t(14, 30), 13.0, 1, "V", None, t(14, 30))],
        [(5, "A", t(14, 0, 30), 9.0, 1, "V", None, t(14, 40)), (6, "A", t(14, 45), 14.0, 1, "V", None, t(14, 45))],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "bars")
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
    query = start_late_tolerant_bars(spark, landing, out, str(tmp_path / "checkpoint"),
                                     spark.createDataFrame([], schema).schema, lateness="10 minutes",
                                     max_files_per_trigger=1)
    run_to_completion(query)
    rows = spark.read.parquet(out).collect()
    bars = {r.minute.strftime("%H:%M"): r for r in rows}
    assert len(bars) == len(rows)
    # The correction arrived within the watermark, so it replaced the print.
    assert bars["14:00"].open == 10.0 and bars["14:00"].high == 11.5
    # Print 5 arrived after its minute closed: Spark may or may not count it.
    assert bars["14:00"].prints in (2, 3)
    assert bars["14:01"].prints == 1 and bars["14:01"].close == 12.0
    # 14:45 is past the final watermark, so it is not emitted yet.
    assert "14:45" not in bars


PRINT = ("trade_id long, symbol string, ts timestamp, price double, size long, venue string, "
         "trade_condition string, received_at timestamp")


def _made_up_prints(spark, minutes):
    """One made-up print a minute."""
    import datetime as dt
    at = lambda m: dt.datetime(2024, 3, 1, 14) + dt.timedelta(minutes=m)
    return spark.createDataFrame([(m, "A", at(m), 10.0 + m, 1, "V", None, at(m)) for m in minutes], PRINT)


def test_current_tables_are_read_without_a_broadcast(spark, tmp_path):
    from barlytics.streaming.snapshots import read_current, write_epoch
    root, rows = str(tmp_path / "table"), spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, n long")
    write_epoch(rows, rows.select("symbol"), root, 0)
    write_epoch(rows.where("n = 2"), rows.select("symbol"), root, 1)
    current = read_current(spark, root, ("symbol",))
    assert [tuple(r) for r in current.collect()] == [("B", 2)]
    assert "BroadcastExchange" not in current._jdf.queryExecution().executedPlan().toString()


def test_print_batches_match_earlier_prints_without_a_broadcast(spark, tmp_path, monkeypatch):
    from barlytics.streaming import prints
    root, written = str(tmp_path / "feed"), []
    write = prints.write_epoch
    monkeypatch.setattr(prints, "write_epoch", lambda data, *rest: (written.append(data), write(data, *rest)))
    prints.apply_print_batch(spark, root, _made_up_prints(spark, range(3)), 0)
    prints.apply_print_batch(spark, root, _made_up_prints(spark, range(2, 5)), 1)
    assert prints.current_print_table(spark, root).count() == 5
    for data in written:
        data.collect()
        assert "BroadcastExchange" not in data._jdf.queryExecution().executedPlan().toString()


def test_late_tolerant_bars_keep_only_prints_of_open_minutes(spark, tmp_path):
    from barlytics.streaming.prints import apply_late_tolerant_batch, final_minute_bars
    out = str(tmp_path / "bars")
    batches = [range(100), [], range(95, 200)]
    # The last batch is replayed after a stop.
    for number, minutes in [*enumerate(batches), (2, batches[2])]:
        apply_late_tolerant_batch(spark, out, _made_up_prints(spark, minutes), number)
        assert spark.read.parquet(f"{out}/_open/batch={number}").count() == 11
    bars = final_minute_bars(spark, out).collect()
    assert sorted(b.open for b in bars) == [10.0 + m for m in range(189)] and {b.prints for b in bars} == {1}


def test_late_prints_make_a_bar_only_if_their_minute_has_none(spark, tmp_path):
    from barlytics.streaming.prints import apply_late_tolerant_batch, final_minute_bars
    out = str(tmp_path / "bars")
    apply_late_tolerant_batch(spark, out, _made_up_prints(spark, [m for m in range(60) if m != 20]), 0)
    apply_late_tolerant_batch(spark, out, _made_up_prints(spark, [20, 21, 100]), 1)
    bars = final_minute_bars(spark, out).collect()
    assert sorted(b.open for b in bars) == [10.0 + m for m in range(60)] and {b.prints for b in bars} == {1}


def test_a_ledger_batch_reads_only_bars_it_can_change(spark, tmp_path, monkeypatch):
    """Later, revised and late bars of made-up series give the ledger of the whole table."""
    import barlytics.streaming.history as streams
    from barlytics.sources.history import current_bars
    rows = spark.range(1200).selectExpr(
        "if(id % 2 = 0, 'A', 'B') AS symbol", "timestamp_seconds(86400 * (id div 2)) AS ts",
        "100 + hash(id, 1) % 9 AS mid", "pmod(hash(id, 2), 100) / 100D AS part", "id AS batch_id").selectExpr(
        "symbol", "ts", "mid + 0.5D AS open", "mid + 1D AS high", "mid + 0D AS low", "mid + part AS close",
        "batch_id", "timestamp_seconds(batch_id) AS ingested_at")
    day = F.col("batch_id") / 2
    again = rows.withColumns({"close": F.col("low"), "batch_id": F.col("batch_id") + 5000,
                              "ingested_at": F.timestamp_seconds(F.col("batch_id") + 5000)})
    batches = [rows.where((day < 500) & (day != 300)), rows.where((day >= 500) & (day < 550)),
               again.where("symbol = 'A'").where(day == 420),  # a revised bar
               rows.where((day >= 300) & (day < 301)).unionByName(rows.where(day >= 550))]  # a late bar, and one sent again
    seen = []
    with_signals_of = streams.with_signals
    monkeypatch.setattr(streams, "with_signals", lambda bars, params: seen.append(bars.count()) or with_signals_of(bars, params))
    root, landed = str(tmp_path / "ledger"), None
    for k, batch in enumerate(batches):
        apply_ledger_batch(spark, root, batch, k, rows.schema)
        landed = batch if landed is None else landed.unionByName(batch)
        want = trade_ledger(with_signals(current_bars(landed)), 3)
        got = current_ledger(spark, root)
        assert want.count() > 20
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert seen[1] < 250 and seen[2] < 300
