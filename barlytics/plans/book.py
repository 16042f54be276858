"""All symbols as one book: a shared cap on open positions, and symbols that move together."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics.functions.calendar import bar_date
from barlytics.operators.ledger import admitted_positions, price_trades
from barlytics.operators.signals import with_signals
from barlytics.params import DEFAULT_PARAMS, StrategyParams
from barlytics.plans.backtest import LEDGER_ORDER
from barlytics.plans.common import finish, load_current_bars
from barlytics.sources.tables import read_table

TILE_SYMBOLS = 256
"""Symbols on each side of one tile of the correlation matrix."""


def admit_to_book(candidates: DataFrame, max_open: int) -> DataFrame:
    """The positions that find a free slot in a book of ``max_open``.

    ``candidates`` has, besides the columns of a position, ``last_ts`` (its
    symbol's last bar) and ``strength``.  When a position closes does not
    depend on the book, so each one is a span of time.  Of the entries at one
    moment only the ``max_open`` first in line can get in; what is left is a
    few rows per bar time, however many symbols there are, and one task walks
    through them.
    """
    line = Window.partitionBy("fill_ts").orderBy("strength", "symbol")
    first = candidates.withColumn("_turn", F.row_number().over(line)).where(F.col("_turn") <= max_open)
    first = first.withColumns({
        "_from": F.unix_micros("fill_ts"),
        "_until": F.coalesce(F.unix_micros("exit_ts"), F.unix_micros("last_ts") + 1)})

    def walk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_from", "ascending"), ("_turn", "ascending")])
        slots, admitted = [-2 ** 63] * max_open, []
        for begin, end in zip(rows["_from"].to_pylist(), rows["_until"].to_pylist()):
            admitted.append(slots[0] <= begin)
            if admitted[-1]:
                heapq.heapreplace(slots, end)
        return rows.filter(pa.array(admitted, pa.bool_()))

    return first.groupBy().applyInArrow(walk, first.schema).select(*candidates.columns)


def one_account_ledger(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """The closed-trade ledger of one account that trades all symbols.

    At most ``max_open`` positions are open in the whole book.  At each moment
    exits act first; then the weakest signal bars enter first, ties by symbol,
    and entries without a free slot are dropped.  With ``output_dir`` it writes
    ``one_account_ledger``.
    """
    signals = with_signals(load_current_bars(spark, data_dir), params) \
        .withColumn("last_ts", F.max("ts").over(Window.partitionBy("symbol")))
    wanted = admitted_positions(signals, None, also=("strength", "last_ts"))
    admitted = wanted if params.max_open is None else admit_to_book(wanted, params.max_open)
    return finish(price_trades(admitted, params.point_value), output_dir, "one_account_ledger", sort_within=LEDGER_ORDER)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per symbol and UTC date the last return from one bar's close to the next; non-finite ones are left out."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts"))
    returns = bars.select("symbol", "ts", F.when(before > 0, F.col("close") / before - 1).alias("_return"))
    return returns.where(F.abs("_return") < float("inf")).groupBy("symbol", bar_date("ts").alias("day")) \
        .agg(F.max_by("_return", "ts").alias("return"))


def correlated_peers(spark: SparkSession, data_dir: str, top: int = 10, min_days: int = 250) -> DataFrame:
    """The ``top`` symbols whose daily returns correlate most with each symbol's.

    Every pair of symbols is compared on the dates that both have, if there are
    at least ``min_days`` and both vary on them.  A symbol's returns travel as
    one row, a few hundred values a year.  The matrix of all pairs is cut into
    tiles of at most about 256 by 256 symbols; each tile keeps its best peers
    of each symbol, and the best of those are the result.
    """
    blocks = 1 + read_table(spark, data_dir, "daily_bars").select("symbol").distinct().count() // TILE_SYMBOLS
    series = daily_returns(load_current_bars(spark, data_dir)).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "return"))).alias("_returns"))
    series = series.select("symbol", F.col("_returns.day").alias("days"), F.col("_returns.return").alias("returns"),
                           F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    tiles = series.withColumn("_other", other).withColumns({
        "_low": F.least("block", "_other"), "_high": F.greatest("block", "_other")})
    found = tiles.groupBy("_low", "_high").applyInPandas(
        lambda rows: _tile_peers(rows, top, min_days), "symbol string, peer string, correlation double, common_days long")
    best = Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "peer")
    return found.withColumn("peer_rank", F.row_number().over(best)).where(F.col("peer_rank") <= top) \
        .select("symbol", "peer_rank", "peer", "correlation", "common_days")


def _tile_peers(rows: pd.DataFrame, top: int, min_days: int) -> pd.DataFrame:
    """Best peers, within one tile, of each of its symbols."""
    rows = rows.sort_values("symbol", ignore_index=True)
    days = np.unique(np.concatenate(rows["days"].to_list()))
    known = np.zeros((len(rows), len(days)))
    values = np.zeros_like(known)
    for k, (at, returns) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, at)
        known[k, at] = 1
        # Scaled returns correlate alike, and their sums lose fewer digits.
        values[k, at] = (returns - returns.mean()) / (returns.std() or 1) if np.ptp(returns) else 0
    names, block = rows["symbol"].to_numpy(), rows["block"].to_numpy()
    a, b = np.flatnonzero(block == rows["_low"][0]), np.flatnonzero(block == rows["_high"][0])
    if not len(a) or not len(b):
        return pd.DataFrame({"symbol": [], "peer": [], "correlation": [], "common_days": []})
    common = known[a] @ known[b].T
    n = np.maximum(common, 1)
    sum_a, sum_b = values[a] @ known[b].T, known[a] @ values[b].T
    square_a, square_b = values[a] ** 2 @ known[b].T, known[a] @ (values[b] ** 2).T
    vary_a, vary_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
    together = values[a] @ values[b].T - sum_a * sum_b / n
    counts = (common >= min_days) & (a[:, None] != b) & (square_a > 0) & (square_b > 0)
    r = together / np.sqrt(np.where(counts & (vary_a > 0) & (vary_b > 0), vary_a * vary_b, 1))
    # Where little variation is left on the common dates, sums are too coarse.
    for i, j in np.argwhere(counts & ((vary_a < 1e-6 * square_a) | (vary_b < 1e-6 * square_b))):
        both = (known[a[i]] * known[b[j]]).astype(bool)
        x, y = values[a[i], both], values[b[j], both]
        counts[i, j] = np.ptp(x) > 0 and np.ptp(y) > 0
        r[i, j] = np.corrcoef(x, y)[0, 1] if counts[i, j] else 0
    r = np.where(counts, np.round(r.clip(-1, 1), 6), -np.inf)
    if rows["_low"][0] == rows["_high"][0]:
        r = np.where(a[:, None] < b, r, r.T)

    def best(r, common, mine, others):
        order = np.argsort(-r, axis=1, kind="stable")[:, :top]
        i = np.repeat(np.arange(len(mine)), order.shape[1])
        j = order.ravel()
        i, j = i[r[i, j] > -np.inf], j[r[i, j] > -np.inf]
        return pd.DataFrame({"symbol": names[mine[i]], "peer": names[others[j]], "correlation": r[i, j],
                             "common_days": common[i, j].astype(np.int64)})

    found = [best(r, common, a, b)]
    if rows["_low"][0] != rows["_high"][0]:
        found.append(best(r.T, common.T, b, a))
    return pd.concat(found)
