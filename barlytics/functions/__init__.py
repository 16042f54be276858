"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from barlytics.functions.strength import (
    strength_trading, strength_indicator, strength_signal_log, threshold_tag,
    nan_to_null,
)
from barlytics.functions.rounding import round_cents, two_place_text, money_text
from barlytics.functions.calendar import bar_date, bar_year, day_label, week_start, month_start

__all__ = [
    "strength_trading", "strength_indicator", "strength_signal_log", "threshold_tag",
    "nan_to_null", "round_cents", "two_place_text", "money_text",
    "bar_date", "bar_year", "day_label", "week_start", "month_start",
]
