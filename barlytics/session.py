"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "barlytics",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the library expects.

    The session time zone is pinned to UTC because every bar time, day and
    year in the library is a UTC one.  Adaptive query execution stays on so
    that shuffle partitions coalesce and skewed joins split at run time.
    ``shuffle_partitions`` should be a few times the cluster's cores; by
    default it is Spark's own.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; when that is unset the
    SparkContext's checkpoint folder, and then the SQL warehouse folder, are
    used instead.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jsc_dir.isDefined():
        return jsc_dir.get().rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/barlytics-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used where a plan is reused many times or grows long; the checkpoint
    survives the loss of executors, unlike a local checkpoint.
    """
    spark = spark or df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{shared_dir(spark)}/barlytics-checkpoints")
    # Persisting first lets the checkpoint write reuse the computed rows
    # instead of computing them a second time.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    cut = kept.checkpoint(eager=True)
    kept.unpersist()
    return cut
