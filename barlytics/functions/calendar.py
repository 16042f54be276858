"""Calendar keys of bar times; the session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def bar_date(col) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_c(col))


def bar_year(col) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(_c(col))


def day_label(col) -> Column:
    """'YYYY-MM-DD' label of the UTC date."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def week_start(col) -> Column:
    """Monday of the ISO week holding the UTC date."""
    return F.to_date(F.date_trunc("week", _c(col)))


def month_start(col) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(F.to_date(_c(col)), "month")
