"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Every day, year and minute the library derives is a UTC one, so reading
    a table pins the session time zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def instruments_by_symbol(instruments: DataFrame) -> DataFrame:
    """One security-master row per exact symbol string.

    ``instrument_id`` is the table's unique key; should a symbol occur under
    several ids, the most recently updated row describes it.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("updated_at").desc(), F.col("instrument_id").desc())
    return (instruments.where(F.col("symbol").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def strategy_runs(strategy_params: DataFrame, run_ids=None) -> DataFrame:
    """Backtest parameter sets, optionally limited to some run ids."""
    runs = strategy_params
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(list(run_ids)))
    return runs
