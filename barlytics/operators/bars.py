"""Bar-level operators: ordinals, rolling lows, edge rows and bar roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barlytics.functions.calendar import week_start, month_start


def series_window(keys=("symbol",), order="ts") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def with_bar_index(bars: DataFrame, keys=("symbol",), order="ts", out="bar_index") -> DataFrame:
    """Gap-free 0-based ordinal of each bar within its series.

    Calendar gaps do not matter; only rows count.
    """
    return bars.withColumn(out, (F.row_number().over(series_window(keys, order)) - 1).cast("long"))


def rolling_low(n: int, keys=("symbol",), order="ts", low="low") -> F.Column:
    """Minimum low of this bar and the ``n - 1`` before it.

    NULL until the frame holds ``n`` bars, and whenever one of them has no
    low: the frame must be full for the test "this bar ties or sets the low".
    """
    frame = series_window(keys, order).rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(low).over(frame) == n, F.min(low).over(frame))


def with_rolling_low(bars: DataFrame, n: int, keys=("symbol",), order="ts",
                     out="rolling_low") -> DataFrame:
    return bars.withColumn(out, rolling_low(n, keys, order))


def edge_rows(bars: DataFrame, n: int = 5, keys=("symbol",), order="ts") -> DataFrame:
    """The first and last ``n`` rows of every series, tagged by side.

    ``position`` 1 is the earliest bar on side 'first' and the latest bar on
    side 'last'.  A short series shows the same bars on both sides.
    """
    asc = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = (bars.withColumn("_first", F.row_number().over(asc))
              .withColumn("_last", F.row_number().over(desc))
              .where((F.col("_first") <= n) | (F.col("_last") <= n)))
    sides = F.array(
        F.when(F.col("_first") <= n, F.struct(F.lit("first").alias("side"), F.col("_first").alias("position"))),
        F.when(F.col("_last") <= n, F.struct(F.lit("last").alias("side"), F.col("_last").alias("position"))))
    return (ranked.withColumn("_side", F.explode(F.array_compact(sides)))
            .select("*", "_side.side", F.col("_side.position").cast("int").alias("position"))
            .drop("_first", "_last", "_side"))


def prints_to_bars(prints: DataFrame, bucket: F.Column, bucket_name: str) -> DataFrame:
    """OHLC bars of trade prints per symbol and time bucket.

    open is the price of the earliest print and close of the latest, ties
    broken by the smallest and the largest ``trade_id``; volume sums non-null
    sizes (0 if none).  The aggregate is partial before the shuffle, so a hot
    symbol spreads over its buckets and each bucket is combined map-side.
    """
    order_key = F.struct("ts", "trade_id")
    return (prints.groupBy("symbol", bucket.alias(bucket_name))
            .agg(F.min_by("price", order_key).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order_key).alias("close"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("prints")))


INTERVALS = {"1m": "1 minute", "2m": "2 minutes", "5m": "5 minutes", "15m": "15 minutes", "30m": "30 minutes",
             "60m": "60 minutes", "90m": "90 minutes", "1h": "1 hour"}


def interval_bucket_start(interval: str, ts: str = "ts") -> F.Column:
    """Start of the minute or hour interval that a time lies in, as arithmetic on its seconds."""
    count, unit = INTERVALS[interval].split()
    size = int(count) * (3600 if unit.startswith("hour") else 60)
    return F.timestamp_seconds(F.floor(F.unix_timestamp(ts) / size) * size)


def interval_bucket(interval: str, ts: str = "ts") -> F.Column:
    """Bucket of a bar interval: minutes and hours from the epoch, days and
    longer as calendar dates ('1d' day, '1wk' Monday week, '1mo' month, '3mo'
    quarter), all in UTC."""
    if interval in INTERVALS:
        return F.window(ts, INTERVALS[interval]).start
    calendar = {"1d": F.to_date(ts), "1wk": week_start(ts), "1mo": month_start(ts),
                "3mo": F.trunc(F.to_date(ts), "quarter")}
    if interval not in calendar:
        raise ValueError(f"unsupported bar interval {interval!r}")
    return calendar[interval]


def prints_to_interval_bars(prints: DataFrame, interval: str) -> DataFrame:
    """OHLC bars of prints for a bar interval such as '1m', '1h', '1d' or '1wk'."""
    return prints_to_bars(prints, interval_bucket(interval), "bucket")
