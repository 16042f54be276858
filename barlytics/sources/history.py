"""Daily bar history: current versions, point-in-time views and upserts.

``daily_bars`` arrives as overlapping download batches.  The current version
of a bar ``(symbol, ts)`` is the row of the latest ``ingested_at``; rows that
share symbol, ts and batch are copies.  NaN prices are mapped to NULL once,
here, so that no later comparison treats NaN as a large number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from barlytics.functions.strength import nan_to_null
from barlytics.sources.epochs import Epoch, live_epochs, merge_due, read_epochs
from barlytics.sources.sinks import write_table

PRICE_COLUMNS = ("open", "high", "low", "close")


def clean_prices(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in the price columns that are present."""
    return df.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS if c in df.columns})


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count.

    Series shuffles name it explicitly: the rows of a symbol are few, but
    later steps (parameter runs, windows) multiply the work per row, so the
    partitions must not be merged on the size of the bars alone.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def current_bars(raw: DataFrame, cluster_by_symbol: bool = True, columns=None) -> DataFrame:
    """The latest-ingested row of every ``(symbol, ts)``, prices NaN-free, with all columns or those in ``columns``.

    The version pick is an aggregate on ``(symbol, ts)`` with a map-side
    partial step, so repeated copies of a bar collapse before any shuffle
    and no symbol's raw copies gather in one task.  With
    ``cluster_by_symbol`` the one-row-per-bar result is then hash-partitioned
    by symbol for the per-series windows; a daily series is bounded by the
    calendar (about 250 bars a year), whatever the table's size.
    """
    values = [c for c in columns or raw.columns if c not in ("symbol", "ts")]
    picked = (raw.groupBy("symbol", "ts")
              .agg(F.max_by(F.struct(*values), F.struct("ingested_at", "batch_id")).alias("_v"))
              .select("symbol", "ts", *[F.col(f"_v.{c}").alias(c) for c in values]))
    picked = clean_prices(picked)
    return picked.repartition(shuffle_partitions(picked), "symbol") if cluster_by_symbol else picked


def first_and_current_bars(raw: DataFrame) -> DataFrame:
    """Every bar twice: as first published and as it is now, told apart by ``version``.

    Both versions come from one aggregate on ``(symbol, ts)``, then the rows
    are hash-partitioned by symbol.
    """
    prices, order = F.struct(*PRICE_COLUMNS), F.struct("ingested_at", "batch_id")
    both = raw.groupBy("symbol", "ts").agg(F.min_by(prices, order).alias("first"),
                                           F.max_by(prices, order).alias("current"))
    versions = F.array(*(F.struct(F.lit(v).alias("version"), F.col(v).alias("_p"))
                         for v in ("first", "current")))
    bars = (both.repartition(shuffle_partitions(both), "symbol").select("symbol", "ts", F.inline(versions))
            .select("symbol", "ts", "version", "_p.*"))
    return clean_prices(bars)


def bars_as_of(raw: DataFrame, as_of, cluster_by_symbol: bool = True) -> DataFrame:
    """The bar history exactly as it was known at ``as_of``.

    Only rows ingested at or before ``as_of`` count; a bar first ingested
    later is absent even if its ``ts`` is earlier.
    """
    known = raw.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    return current_bars(known, cluster_by_symbol)


PERIODS = {"1d": "1 day", "5d": "5 days", "1mo": "1 month", "3mo": "3 months", "6mo": "6 months",
           "1y": "1 year", "2y": "2 years", "5y": "5 years", "10y": "10 years"}


def select_history(bars: DataFrame, start=None, end=None, symbols=None, period: str | None = None,
                   as_of=None) -> DataFrame:
    """Bars with ``start <= ts < end`` (each bound optional), before indicators.

    A ``period`` ('1mo', '1y', ..., or 'max' for everything) wins over the
    dates and counts back from ``as_of`` (exclusive end, required with a
    period other than 'max').  With neither a period nor both dates the
    window is one year back from ``as_of`` when it is given.  Apply this
    before any window: indicators computed afterwards start their warm-up at
    the first bar of the window.
    """
    if period is not None or (as_of is not None and (start is None or end is None)):
        period = period or "1y"
        if period == "max":
            start = end = None
        else:
            if as_of is None:
                raise ValueError("a period needs an explicit as_of time")
            end = F.lit(as_of).cast("timestamp")
            start = end - F.expr(f"INTERVAL {PERIODS[period]}")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return bars.where(cond)


def merge_history(history: DataFrame | None, batches: DataFrame) -> DataFrame:
    """Upsert download batches into a history keyed by ``(symbol, ts)``.

    Each key takes the values of its latest-ingested version.  The merge is
    idempotent and order-free: applying a batch twice, or applying batches in
    any grouping, gives the same history.
    """
    incoming = clean_prices(batches)
    merged = incoming if history is None else history.unionByName(incoming)
    return current_bars(merged, cluster_by_symbol=False)


HISTORY_BUCKETS = 64
"""Folders that a history batch is spread over by symbol."""


def _bucket() -> F.Column:
    return F.pmod(F.hash("symbol"), F.lit(HISTORY_BUCKETS))


def upsert_history_table(spark, table_path: str, batches: DataFrame, epoch: int | None = None) -> None:
    """Add download batches to the history table at ``table_path``.

    Each call writes a folder of its own, named by ``epoch`` or else by the
    next free number, and touches no other file.  A stop at any moment
    therefore leaves earlier batches whole, and repeating an epoch replaces
    only that epoch.  Versions of a bar are settled by
    :func:`read_history_table`.  Earlier folders are merged when enough have
    gathered, keeping the current version of each bar.
    """
    def merge(epochs: list[Epoch], name: str) -> None:
        rows = current_bars(_stored_rows(spark, table_path, epochs, batches.schema).drop("epoch", "bucket"), cluster_by_symbol=False)
        write_table(rows.withColumn("bucket", _bucket()), f"{table_path}/epoch={name}", partition_by=["bucket"])

    merge_due(spark, table_path, merge)
    name, mode = epoch, "overwrite"
    if epoch is None:
        numbers = [e.last for e in live_epochs(spark, table_path) if e.series == "run"]
        # Two runs that pick one number at once must not replace each other: the later one fails.
        name, mode = f"run{max(numbers, default=-1) + 1}", "errorifexists"
    write_table(clean_prices(batches).withColumn("bucket", _bucket()), f"{table_path}/epoch={name}",
                partition_by=["bucket"], mode=mode)


def _stored_rows(spark, table_path: str, epochs: list[Epoch], schema) -> DataFrame:
    stored = StructType([*schema.fields, StructField("epoch", StringType()), StructField("bucket", IntegerType())])
    return read_epochs(spark, table_path, epochs, stored)


def symbols_of_batch(spark, table_path: str, schema, epoch: int) -> DataFrame:
    """Symbols of the batch stored as ``epoch``, each with the time of its earliest bar there as ``changed_from``."""
    rows = _stored_rows(spark, table_path, [Epoch("", epoch, epoch)], schema)
    return rows.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.min("ts").alias("changed_from"))


def read_history_table(spark, table_path: str, schema, symbols: DataFrame | None = None, columns=None) -> DataFrame:
    """Current bars of a history table, of all symbols or those in ``symbols``, with all columns or some.

    ``symbols`` has one row per symbol.  Its other columns can be asked for in
    ``columns``, and with a ``from_ts`` only the bars at or after it are read.
    Only the buckets of the wanted symbols are read.  Whole series are matched
    by a shuffle on symbol, which the version pick and the series windows
    after it use again.  With ``from_ts`` few rows are left, so the short list
    of symbols goes to the rows instead and only those few are shuffled.
    """
    rows = _stored_rows(spark, table_path, live_epochs(spark, table_path), schema).drop("epoch")
    if symbols is not None:
        buckets = [r[0] for r in symbols.select(_bucket()).distinct().collect()]
        by_time = "from_ts" in symbols.columns
        wanted = symbols.hint("broadcast" if by_time else "shuffle_hash")
        rows = rows.where(F.col("bucket").isin(buckets)).join(wanted, "symbol")
        if by_time:
            rows = rows.where(F.col("from_ts").isNull() | (F.col("ts") >= F.col("from_ts")))
    return current_bars(rows.drop("bucket"), columns=columns)
