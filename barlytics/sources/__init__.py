"""Readers for the input tables, CSV bar downloads, and table sinks."""

from barlytics.sources.tables import read_table, instruments_by_symbol, strategy_runs
from barlytics.sources.history import (
    PRICE_COLUMNS, clean_prices, current_bars, bars_as_of, select_history, merge_history,
)
from barlytics.sources.prints import current_prints
from barlytics.sources.trade_records import saved_trades, flag_trades, read_ledger_csv
from barlytics.sources.sinks import write_table

__all__ = [
    "read_table", "instruments_by_symbol", "strategy_runs", "PRICE_COLUMNS", "clean_prices", "current_bars",
    "bars_as_of", "select_history", "merge_history", "current_prints",
    
    
    "read_ledger_csv", "saved_trades", "flag_trades", "write_table",
]
