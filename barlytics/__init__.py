"""barlytics: price-bar analytics and rule backtests as Spark DataFrame jobs.

The library turns raw price data of many instruments (download batches of
daily bars, raw trade prints, downloaded CSV files) into indicator tables,
signal logs, closed-trade ledgers and performance reports.  Every step is a
``DataFrame -> DataFrame`` transformation built from Spark's own window
functions, joins and aggregates, so the work partitions by symbol and scales
with the number of instruments.

Subpackages:

- ``functions``: column expressions (bar strength, cent rounding, labels).
- ``sources``: readers for the input tables and CSV bodies, and sinks.
- ``operators``: reusable transformations (bar ordinals, rolling lows,
  signals, episodes, fills, the ledger, equity curves and metrics).
- ``plans``: end-to-end jobs, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs that keep tables current.
"""

from barlytics.params import StrategyParams, DEFAULT_PARAMS

__all__ = ["StrategyParams", "DEFAULT_PARAMS"]
