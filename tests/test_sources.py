import datetime as dt

import pytest
from barlytics.sources.history import merge_history, bars_as_of, read_history_table, upsert_history_table
from barlytics.sources.prints import current_prints
from barlytics.sources.trade_records import saved_trades, flag_trades

FILES_SCHEMA = "file_id long, path string, body string, downloaded_at timestamp"

# Made-up CSV downloads for the test: padded headers, lower case, a Datetime
# column, an empty first header, another column order, a missing Low column,
# blank lines, empty fields and a repeated time.
PADDED = ("Date, Open, High, Low, Close, Volume\n"
          "2021-09-02 00:00:00-04:00, 10.5, 11.0, 10.0, 10.75, 100\n"
          "\n"
          "2021-09-03 00:00:00-04:00, 10.6, 11.2, , 11.0, 200\n")
LOWER = "date,open,high,low,close,volume\n2005-12-14,1,2,0.5,1.5,7\n2005-12-15,1.5,2.5,1,2,8\n2005-12-14,9,9,9,9,9\n"
DATETIME = "Datetime,Close,Low,High,Open\n2024-01-02 09:30:00+00:00,5,4,6,4.5\n"
NO_NAME = ",Open,High,Low,Close\n2023-05-01,1,2,0.5,1\n"
NO_LOW = "Date,Open,High,Close\n2023-05-01,1,2,1\n"
OLD = "Date,Open,High,Low,Close\n2020-01-01,1,1,1,1\n2020-01-02,2,2,2,2\n"


def files(spark):
    t = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    rows = [(1, "data/PAD.csv", PADDED, t(1)), (2, "data/low.csv", LOWER, t(2)), (3, "data/DT=F.csv", DATETIME, t(3)),
            (4, "data/^NN.csv", NO_NAME, t(4)), (5, "data/BAD.csv", NO_LOW, t(5)), (6, "data/PAD.csv", OLD, t(0))]
    return spark.createDataFrame(rows, FILES_SCHEMA)


BARS_SCHEMA = ("symbol string, ts timestamp, open double, high double, low double, close double, volume long, "
               "dividends double, stock_splits double, batch_id long, ingested_at timestamp")


def batch(spark, batch_id, day, rows):
    at = dt.datetime(2024, 2, day)
    data = [(s, dt.datetime(2024, 1, d, 5), o, o + 1, o - 1, c, 10, 0.0, 0.0, batch_id, at) for s, d, o, c in rows]
    return spark.createDataFrame(data, BARS_SCHEMA)


def test_history_merge_is_idempotent_and_order_free(spark, out_dir):
    b1 = batch(spark, 1, 1, [("A", 1, 10.0, 10.5), ("A", 2, 11.0, 11.5)])
    b2 = batch(spark, 2, 2, [("A", 2, 11.0, float("nan")), ("B", 1, 5.0, 5.5)])
    whole = sorted(map(tuple, merge_history(None, b1.unionByName(b2)).collect()))
    stepwise = sorted(map(tuple, merge_history(merge_history(None, b2), b1).collect()))
    assert whole == stepwise
    table = f"{out_dir}/history"
    upsert_history_table(spark, table, b1)
    upsert_history_table(spark, table, b2)
    upsert_history_table(spark, table, b2)
    written = read_history_table(spark, table, b1.schema).select(*b1.columns)
    assert sorted(map(tuple, written.collect())) == whole
    a2 = [r for r in written.collect() if r.symbol == "A" and r.ts.day == 2][0]
    assert a2.close is None and a2.batch_id == 2
    assert bars_as_of(b1.unionByName(b2), "2024-02-01 12:00:00").count() == 2


PRINTS_SCHEMA = ("trade_id long, symbol string, ts timestamp, price double, size long, venue string, "
                 "trade_condition string, received_at timestamp")


def test_current_prints_apply_corrections_and_cancels(spark):
    t = dt.datetime(2024, 3, 1, 14)
    later = lambda m: t + dt.timedelta(minutes=m)
    rows = [(1, "A", t, 10.0, 5, "V", None, later(0)), (1, "A", t, 10.0, 5, "V", None, later(0)),
            (2, "A", t, 11.0, 5, "V", None, later(0)), (2, "A", t, 12.0, 5, "V", "C", later(5)),
            (3, "A", t, 13.0, 5, "V", None, later(0)), (3, "A", t, 13.0, 5, "V", "X", later(9))]
    cur = {r.trade_id: r.price for r in current_prints(spark.createDataFrame(rows, PRINTS_SCHEMA)).collect()}
    assert cur == {1: 10.0, 2: 12.0}


TRADES_SCHEMA = ("run_id long, symbol string, entry_date timestamp, entry_price double, entry_index long, "
                 "exit_date timestamp, exit_price double, exit_index long, pnl_points double, pnl_dollars double, "
                 "result string, written_at timestamp")


def test_saved_trades_collapse_copies_and_flag_bad_rows(spark):
    d = lambda k: dt.datetime(2024, 1, k)
    rows = [(1, "A", d(1), 10.0, 0, d(2), 11.0, 1, 1.0, 20.0, "win", d(9)),
            (1, "A", d(1), 10.0, 0, d(2), 11.0, 1, 1.0, 20.0, "win", d(9)),
            (1, "A", d(3), 10.0, 2, d(4), None, 3, None, None, "loss", d(9)),
            (1, "A", d(5), 10.0, 4, d(4), 9.0, 4, -1.0, -20.0, "loss", d(9)),
            (1, "A", d(6), 10.0, 5, d(7), 9.0, 6, -1.0, -20.0, "LOSS", d(9))]
    got = {r.entry_index: r.valid for r in flag_trades(saved_trades(spark.createDataFrame(rows, TRADES_SCHEMA))).collect()}
    assert got == {0: True, 2: False, 4: False, 5: False}


def test_select_history_by_period(spark):
    from barlytics.sources.history import select_history
    rows = [("A", dt.datetime(2024, m, 1, 5), 1.0) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    assert select_history(df, period="3mo", as_of="2024-12-01 00:00:00").count() == 3
    assert select_history(df, period="max").count() == 12
    assert select_history(df, "2024-03-01", "2024-05-01").count() == 2
    with pytest.raises(ValueError):
        select_history(df, period="1y")


def test_interval_bars_of_prints(spark):
    from barlytics.operators.bars import prints_to_interval_bars
    t = dt.datetime(2024, 3, 1, 14, 0, 30)
    rows = [(k, "A", t + dt.timedelta(minutes=7 * k), 10.0 + k, 1, "V", None, t) for k in range(10)]
    prints = spark.createDataFrame(rows, PRINTS_SCHEMA)
    hourly = {r.bucket.hour: (r.open, r.close, r.prints) for r in prints_to_interval_bars(prints, "1h").collect()}
    assert hourly == {14: (10.0, 18.0, 9), 15: (19.0, 19.0, 1)}
    assert prints_to_interval_bars(prints, "1d").count() == 1
    with pytest.raises(ValueError):
        prints_to_interval_bars(prints, "7x")
