"""Turn raw documents into a training mix.

Each stage takes the documents that the one before it kept and returns those
that go on.  Stages are written as tables in the cluster's shared folder, so
a lost executor costs one task and a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics.llm import decontaminate, mixing, near_copies, quality, secret_scan
from barlytics.session import new_work_dir
from barlytics.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count characters again."""
    return secret_scan.redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents for balanced shares of source, language and topic."""
    return mixing.draw(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("mix", draw_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
