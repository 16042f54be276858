"""Epoch folders of a growing table, and merging them so that readers open few.

Every batch writes a folder ``epoch=<number>`` of its own.  When ``FANOUT``
neighbours of one size have gathered, they are merged into ``epoch=<first>-<last>``,
which readers use in their place as soon as it is complete: Spark creates a
folder's ``_SUCCESS`` file last, and that one file is the switch.  A stop
before it leaves the old folders in use, and a stop after it changes nothing.
With ``n`` batches, readers open about ``FANOUT * log(n)`` folders.

Merging deletes nothing, so running readers keep their files.  What a
retention job may delete is listed by :func:`superseded_folders`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

FANOUT = 8
"""Folders of one size that are merged into one."""

_NAME = re.compile(r"epoch=(.*?)(\d+)(?:-(\d+))?")


class Epoch(NamedTuple):
    """A folder with the batches ``first`` to ``last`` of a series; batches of one writer are a series."""

    series: str
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.series}{self.first}" + (f"-{self.last}" if self.last > self.first else "")

    def within(self, other: Epoch) -> bool:
        return self.series == other.series and other.first <= self.first and self.last <= other.last


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def _all_epochs(spark: SparkSession, root: str) -> list[Epoch]:
    files, place = _file_system(spark, root)
    names = [status.getPath().getName() for status in files.listStatus(place)] if files.exists(place) else []
    found = [match for match in map(_NAME.fullmatch, names) if match]
    return sorted(Epoch(m[1], int(m[2]), int(m[3] or m[2])) for m in found)


def live_epochs(spark: SparkSession, root: str) -> list[Epoch]:
    """The folders to read: complete merged ones, and all that no such folder replaces."""
    live: list[Epoch] = []
    for epoch in sorted(_all_epochs(spark, root), key=lambda e: e.first - e.last):
        merged = epoch.last > epoch.first
        if not any(epoch.within(wider) for wider in live) and (
                not merged or path_exists(spark, f"{root}/epoch={epoch.name}/_SUCCESS")):
            live.append(epoch)
    return sorted(live)


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders whose rows are in a merged one; no new reader opens them."""
    live = live_epochs(spark, root)
    return [f"{root}/epoch={e.name}" for e in _all_epochs(spark, root) if any(e.within(w) and e != w for w in live)]


def read_epochs(spark: SparkSession, root: str, epochs: list[Epoch], schema=None) -> DataFrame:
    """Rows of some epochs, with their folder's name as ``epoch``."""
    reader = spark.read.option("basePath", root)
    rows = (reader.schema(schema) if schema else reader).parquet(*(f"{root}/epoch={e.name}" for e in epochs))
    return rows.withColumn("epoch", F.col("epoch").cast("string"))


def last_batch(epoch: str = "epoch") -> Column:
    """The number of the latest batch in an epoch."""
    return F.regexp_extract(epoch, r"(\d+)$", 1).cast("long")


def merge_due(spark: SparkSession, root: str, merge: Callable[[list[Epoch], str], None]) -> None:
    """Call ``merge`` with epochs and the name of their merged folder while enough of one size have gathered.

    The latest batch of a series is left alone: its writer may repeat it.
    """
    while True:
        live = live_epochs(spark, root)
        level = lambda e: (e.series, int(math.log(e.last - e.first + 1.5, FANOUT)))
        settled = [e for e, after in zip(live, live[1:]) if e.series == after.series
                   and (e.last > e.first or path_exists(spark, f"{root}/epoch={e.name}/_SUCCESS"))]
        for size in sorted(set(map(level, settled))):
            some = [e for e in settled if level(e) == size][:FANOUT]
            if len(some) == FANOUT:
                whole = Epoch(some[0].series, some[0].first, some[-1].last)
                inside = [e for e in live if e.within(whole)]
                if all(e in settled for e in inside):
                    merge(inside, whole.name)
                    break
        else:
            return
