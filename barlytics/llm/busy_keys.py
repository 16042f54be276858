"""Join facts to rows when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BUSY_KEYS = 1000
"""A key is busy when more than one in this many rows has it, so there are fewer busy keys than this."""


def join_fact(rows: DataFrame, facts: DataFrame, key: str, held: str) -> DataFrame:
    """``rows`` with the one row of ``facts`` for their key; ``held`` is the number of rows that have it.

    The facts of busy keys are sent to the rows, so no task gathers the rows
    of such a key.  All others meet in an ordinary join.
    """
    busy = facts.where(F.col(held) > rows.count() // BUSY_KEYS)
    rest = rows.join(F.broadcast(busy.select(key)), key, "left_anti").join(facts, key)
    return rows.join(F.broadcast(busy), key).unionByName(rest)
