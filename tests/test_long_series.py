"""The chunked rule equals the plain window form on random series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barlytics.operators.ledger import admitted_positions, trade_ledger
from barlytics.operators.long_series import chunked_positions, chunked_ledger
from barlytics.operators.signals import with_signals
from barlytics.params import StrategyParams
from tests.test_ledger import random_series, SCHEMA

POSITION_COLUMNS = ["symbol", "signal_index", "episode", "rank", "fill_index", "fill_ts", "fill_open",
                    "exit_index", "exit_ts", "exit_open"]


def random_bars(spark, seed, symbols=6):
    rng = random.Random(seed)
    data = []
    for k in range(symbols):
        for d, o, h, l, c in random_series(rng, rng.choice([1, 3, 25, 80, 160])):
            data.append((f"S{k}", dt.datetime.fromisoformat(d), o, None if h is None else float(h),
                         None if l is None else float(l), c))
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("days_per_chunk", [1, 3, 45])
@pytest.mark.parametrize("params", [StrategyParams(lookback=10, max_open=3), StrategyParams(lookback=1, max_open=1),
                                    StrategyParams(entry_threshold=0.4, exit_threshold=0.6, lookback=5, max_open=None),
                                    StrategyParams(entry_threshold=0.7, exit_threshold=0.3, lookback=2, max_open=2),
                                    StrategyParams(lookback=3, max_open=0)],
                         ids=["default", "n1c1", "uncapped", "entry_above_exit", "cap0"])
def test_chunked_positions_equal_plain_windows(spark, days_per_chunk, params):
    bars = random_bars(spark, hash((days_per_chunk, params.lookback, params.max_open)) & 0xFFFF)
    chunk = F.floor(F.datediff(F.to_date("ts"), F.lit("2020-01-01")) / days_per_chunk)
    got = chunked_positions(bars, chunk, params).select(*POSITION_COLUMNS)
    want = admitted_positions(with_signals(bars, params), params.max_open).select(*POSITION_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    led = chunked_ledger(bars, chunk, params)
    plain = trade_ledger(with_signals(bars, params), params.max_open)
    assert led.exceptAll(plain).count() == 0 and plain.exceptAll(led).count() == 0
