"""Internal bar strength, ``(close - low) / (high - low)``, and its tags.

Three edge-case policies exist because three parts of the workflow treat a
zero range and missing inputs differently.  On bars with all inputs present
and a non-zero range they are equal.  No policy clamps the value to [0, 1];
a bar whose high is below its low scores outside that range.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def nan_to_null(col) -> Column:
    """Map NaN to NULL so that NaN never compares above a threshold."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def strength_trading(close="close", high="high", low="low") -> Column:
    """Policy of the trade ledger: 0 when the range is 0 or any input is null."""
    c, h, l = _c(close), _c(high), _c(low)
    rng = h - l
    return F.coalesce(F.when(rng != 0, (c - l) / rng), F.lit(0.0))


def strength_indicator(close="close", high="high", low="low") -> Column:
    """Policy of the indicator table.

    0 when an input is null or the bar is flat with close = low; +Infinity or
    -Infinity when the range is 0 but the close lies above or below the low.
    """
    c, h, l = _c(close), _c(high), _c(low)
    rng = h - l
    return (
        F.when(c.isNull() | h.isNull() | l.isNull(), F.lit(0.0))
        .when(rng != 0, (c - l) / rng)
        .when(c > l, F.lit(float("inf")))
        .when(c < l, F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )


def strength_signal_log(close="close", high="high", low="low") -> Column:
    """Policy of the signal log: 0 on a zero range, else NULL when an input is null."""
    c, h, l = _c(close), _c(high), _c(low)
    rng = h - l
    return F.when(rng == 0, F.lit(0.0)).otherwise((c - l) / rng)


def threshold_tag(strength, entry_threshold: float, exit_threshold: float) -> Column:
    """'entry' below the entry threshold, else 'exit' above the exit threshold, else NULL."""
    s = _c(strength)
    return (F.when(s < F.lit(entry_threshold), F.lit("entry"))
            .when(s > F.lit(exit_threshold), F.lit("exit")))
