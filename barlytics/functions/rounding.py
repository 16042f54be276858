"""Cent rounding and display text for prices and money.

Ledger values are rounded on the exact binary value of the double with ties
to even, as Python's ``'%.2f'`` does: 2.675 is stored as 2.67499999... and
gives 2.67, while the exact tie 0.125 gives 0.12.  Spark's ``round`` and
``bround`` round the shortest decimal representation instead, so the library
formats with ``format_number`` (Java's DecimalFormat, exact and half-even)
and casts the text to a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

CENTS = "decimal(18,2)"


def _c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def two_place_text(col) -> Column:
    """Two decimals, no thousands separator: '16000.25', '-2.50'."""
    return F.call_function("format_number", _c(col), F.lit("0.00"))


def round_cents(col) -> Column:
    """Round a double to cents as ``decimal(18,2)``; NULL stays NULL."""
    return two_place_text(col).try_cast(CENTS)


def money_text(col) -> Column:
    """Dollar text with comma separators: '$1,234.50', '$-20.00'."""
    c = _c(col)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 2)))
