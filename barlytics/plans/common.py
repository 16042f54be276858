"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.params import FALLBACK_POINT_VALUE
from barlytics.sources.history import current_bars
from barlytics.sources.sinks import write_table
from barlytics.sources.tables import read_table, instruments_by_symbol


def load_current_bars(spark: SparkSession, data_dir: str, cluster_by_symbol: bool = True) -> DataFrame:
    """Current daily bars: latest-ingested row per (symbol, ts), NaN as NULL."""
    return current_bars(read_table(spark, data_dir, "daily_bars"), cluster_by_symbol)


def finish(df: DataFrame, output_dir: str | None, name: str, **write_options) -> DataFrame:
    """Write ``df`` as ``<output_dir>/<name>`` when asked and return the table read back."""
    if not output_dir:
        return df
    path = write_table(df, f"{output_dir.rstrip('/')}/{name}", **write_options)
    fmt = write_options.get("fmt", "parquet")
    reader = df.sparkSession.read.schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path).select(*df.columns)


def instrument_point_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """symbol -> point_value of the security master (NULLs kept)."""
    return instruments_by_symbol(read_table(spark, data_dir, "instruments")).select("symbol", "point_value")


def with_point_value(df: DataFrame, instruments_pv: DataFrame, run_value=None,
                     out: str = "point_value") -> DataFrame:
    """Adds the point value: the run's, else the instrument's, else 20.

    The join is on the exact symbol string.  The security master is one row
    per instrument; the join is left as a plain equi-join so that the
    planner broadcasts it when its measured size is small and shuffles
    otherwise.
    """
    pv = instruments_pv.select("symbol", F.col("point_value").alias("_instrument_pv"))
    joined = df.join(pv, on="symbol", how="left")
    run = run_value if isinstance(run_value, F.Column) else F.lit(run_value).cast("double")
    return joined.withColumn(out, F.coalesce(run, F.col("_instrument_pv"),
                                             F.lit(FALLBACK_POINT_VALUE))).drop("_instrument_pv")
