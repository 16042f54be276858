"""Jobs over the bar history: ingest, upsert, point-in-time views, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.functions.strength import nan_to_null
from barlytics.operators.bars import with_bar_index, with_rolling_low, rolling_low, edge_rows
from barlytics.functions.calendar import week_start, month_start
from barlytics.plans.common import load_current_bars, finish
from barlytics.sources.bar_files import parse_bar_files, audit_bar_files
from barlytics.sources.history import (
    bars_as_of, select_history as select_window, merge_history, read_history_table, upsert_history_table,
)
from barlytics.sources.tables import read_table

HISTORY_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "dividends", "stock_splits",
                   "batch_id", "ingested_at")


def ingest_bar_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Downloaded CSV files of many instruments into one typed daily bar table.

    Only the latest download of each path counts, and files lacking an open,
    high, low or close column are rejected whole.  With ``output_dir`` it
    writes the rejected files with path and reason, and the bar table
    partitioned by symbol.
    """
    bars, rejected = parse_bar_files(read_table(spark, data_dir, "bar_files"))
    if output_dir:
        finish(rejected, output_dir, "rejected_files")
        bars = finish(bars, output_dir, "bars", partition_by=["symbol"])
    return bars


def bar_file_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Layout, time column, line count and supersession of every downloaded file.

    With ``output_dir`` the rejected files go to a quarantine table with
    their reason.
    """
    audit = audit_bar_files(read_table(spark, data_dir, "bar_files"))
    if output_dir:
        quarantine = audit.where(F.col("status") == "rejected").withColumn(
            "reason", F.concat(F.lit("missing columns: "), F.col("missing")))
        finish(quarantine, output_dir, "quarantine")
    return audit


def bar_history_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge all download batches into a history of the current version of each bar.

    With ``output_dir`` the batches are upserted into the history table
    ``<output_dir>/history`` (keyed by symbol and ts);
    re-running changes nothing.
    """
    raw = read_table(spark, data_dir, "daily_bars")
    if output_dir:
        path = f"{output_dir.rstrip('/')}/history"
        upsert_history_table(spark, path, raw)
        return read_history_table(spark, path, raw.schema).select(*HISTORY_COLUMNS)
    return merge_history(None, raw).select(*HISTORY_COLUMNS)


def history_as_of(spark: SparkSession, data_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """The bar history exactly as known at ``as_of`` (UTC), for repeatable backtests."""
    return bars_as_of(read_table(spark, data_dir, "daily_bars"), as_of, cluster_by_symbol=False).select(
        "symbol", "ts", "open", "high", "low", "close", "volume", "batch_id")


def select_history(spark: SparkSession, data_dir: str, start: str = "2010-01-04 00:00:00",
                   end: str = "2020-01-02 00:00:00") -> DataFrame:
    """Current bars with ``start <= ts < end``, as a backtest over a period uses them."""
    bars = load_current_bars(spark, data_dir, cluster_by_symbol=False)
    return select_window(bars, start, end).select("symbol", "ts", "open", "high", "low", "close", "volume")


def history_period(spark: SparkSession, data_dir: str, period: str = "1y",
                   as_of: str = "2026-02-15 00:00:00") -> DataFrame:
    """Current bars of the last ``period`` before ``as_of`` (UTC, exclusive).

    The downloader's period argument ('1mo', '1y', ..., 'max') applied to the
    history: a backtest over "the last year" sees exactly these bars, and
    its indicators warm up from the first of them.
    """
    bars = load_current_bars(spark, data_dir, cluster_by_symbol=False)
    return select_window(bars, period=period, as_of=as_of).select(
        "symbol", "ts", "open", "high", "low", "close", "volume")


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars the vendor revised: versions, first and last ingest, first and current close.

    A version is a distinct (open, high, low, close, volume); NULL equals
    NULL and NaN equals NaN (grouping normalises NaN).  Rows are first
    aggregated per version, so repeated copies collapse map-side, and only
    one row per version meets the per-bar aggregate.
    """
    raw = read_table(spark, data_dir, "daily_bars")
    close = nan_to_null("close")
    versions = raw.groupBy("symbol", "ts", "open", "high", "low", "close", "volume").agg(
        F.min("ingested_at").alias("_first_at"), F.max("ingested_at").alias("_last_at"),
        F.min_by(close, "ingested_at").alias("_first_close"), F.max_by(close, "ingested_at").alias("_last_close"))
    return (versions.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first_at").alias("first_ingested_at"), F.max("_last_at").alias("last_ingested_at"),
        F.min_by("_first_close", "_first_at").alias("first_close"),
        F.max_by("_last_close", "_last_at").alias("last_close"))
        .where(F.col("versions") >= 2))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol data quality counts of daily bars before backtesting.

    Nested aggregates, each with a map-side partial step: distinct raw rows
    with their copy counts, then versions per bar, then bars, then symbols.
    Repeated copies collapse before any shuffle, so no symbol's raw rows
    gather in one task.
    """
    raw = read_table(spark, data_dir, "daily_bars")
    prices = ("open", "high", "low", "close")
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    versions = rows.groupBy("symbol", "ts", "open", "high", "low", "close", "volume").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.max(F.struct("ingested_at", "batch_id")).alias("_seen"))
    per_bar = versions.groupBy("symbol", "ts").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max_by(F.struct(*[nan_to_null(c).alias(c) for c in prices]), "_seen").alias("_cur"))
    o, h, l, c = (F.col(f"_cur.{p}") for p in prices)
    complete = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    return per_bar.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(~complete).alias("null_price_bars"),
        F.count_if(complete & (h == l)).alias("flat_bars"),
        F.count_if(complete & (h < l)).alias("inverted_bars"),
        F.count_if(complete & ((c < l) | (c > h))).alias("close_outside"),
        F.sum(F.col("_rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("revised_bars"))


def bar_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based ordinal of every current bar within its symbol."""
    return with_bar_index(load_current_bars(spark, data_dir)).select("symbol", "ts", "bar_index")


def rolling_low_table(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      lookback: int = 10) -> DataFrame:
    """The rolling low (this bar and the ``lookback - 1`` before) of every current bar."""
    table = with_rolling_low(load_current_bars(spark, data_dir), lookback).select(
        "symbol", "ts", "low", "rolling_low")
    return finish(table, output_dir, "rolling_low")


def run_lookbacks(strategy_params: DataFrame) -> list[int]:
    """Distinct lookbacks of the parameter runs (a short list of settings)."""
    return sorted(r.lookback for r in strategy_params.select("lookback").distinct().collect())


def rolling_low_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling low of every bar for each lookback used by the parameter runs.

    Each lookback is its own fixed-size frame over one sorted pass; the
    values are then exploded to one row per bar and lookback.
    """
    lookbacks = run_lookbacks(read_table(spark, data_dir, "strategy_params"))
    bars = load_current_bars(spark, data_dir).select(
        "symbol", "ts", *[rolling_low(n).alias(f"_low_{n}") for n in lookbacks])
    per_lb = F.array(*[F.struct(F.lit(n).cast("int").alias("lookback"), F.col(f"_low_{n}").alias("rolling_low"))
                       for n in lookbacks])
    return (bars.select("symbol", "ts", F.explode(per_lb).alias("_lb"))
            .select("symbol", "ts", "_lb.lookback", "_lb.rolling_low"))


def edge_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` bars of every symbol's history, for spot checks."""
    return edge_rows(load_current_bars(spark, data_dir), n).select(
        "symbol", "side", "position", "ts", "open", "high", "low", "close")


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily bars rolled up into weekly (from Monday) and monthly bars.

    Each bar is exploded into its week and its month and one aggregate
    builds both; it runs on the symbol partitioning of the current bars.
    """
    bars = load_current_bars(spark, data_dir)
    periods = F.array(F.struct(F.lit("week").alias("period"), week_start("ts").alias("period_start")),
                      F.struct(F.lit("month").alias("period"), month_start("ts").alias("period_start")))
    exploded = bars.select("*", F.explode(periods).alias("_p")).select("*", "_p.period", "_p.period_start")
    return (exploded.groupBy("symbol", "period", "period_start")
            .agg(F.min_by("open", "ts").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "ts").alias("close"),
                 F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def unknown_symbol_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each source whose symbol is missing from the security master.

    Each source is counted per symbol first (partial aggregation), and only
    those counts meet the known symbols in an anti-join.
    """
    known = read_table(spark, data_dir, "instruments").select("symbol").where(F.col("symbol").isNotNull())
    path_symbol = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"(?i)\.csv$", "")
    sources = {
        "daily_bars": read_table(spark, data_dir, "daily_bars").select("symbol"),
        "ticks": read_table(spark, data_dir, "ticks").select("symbol"),
        "trade_records": read_table(spark, data_dir, "trade_records").select("symbol"),
        "bar_files": read_table(spark, data_dir, "bar_files").select(path_symbol.alias("symbol")),
    }
    parts = [df.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))
             for name, df in sources.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(known.distinct(), "symbol", "left_anti").select("source", "symbol", "rows")
