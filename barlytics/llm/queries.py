"""Corpus jobs over the tables of a data folder.

Each job reads ``<data_dir>/<table>.parquet``, applies one operator of this
package to every row and returns a digest of the operator's output that is
easy to store and compare.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from . import decontaminate, fingerprints, language_model, licenses, mixing, near_copies, near_vectors, prefix_trie, quality, resampling, secret_scan, substrings, warc


def _sha256(text) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found, and whether it is contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_words(docs, read_table(spark, data_dir, "benchmark"))
    hits = F.col("hits")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), decontaminate.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        _sha256(F.array_join(hits["items"], ",")).alias("items_sha256"),
        decontaminate.is_contaminated(hits).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: a quality score and whether it passes.

    A quarter of the documents, by a checksum of their id, is held out from
    learning, so their scores show how the model does on new text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.learn(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return model.with_scores(docs).select("doc_id", held_out.alias("held_out"), "score",
                                          (F.col("score") >= model.accept).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the license notices in its text, with coverage and word ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs)
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its record, after all pages were archived, rewritten record by record, and read back."""
    work = new_work_dir(spark, "archives")
    warc.write_streams(warc.with_first_copy(read_table(spark, data_dir, "pages")), f"{work}/streams")
    warc.normalise(spark, f"{work}/streams", f"{work}/records")
    return warc.read_archives(spark, f"{work}/records")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by kind, and all their places in the text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs).select("doc_id", F.transform("secrets", lambda s: F.struct(
        s["kind"].alias("kind"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("place"))).alias("spans"))
    places = lambda keep: F.array_join(F.transform(F.filter("spans", keep), lambda s: s["place"]), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.SHAPES),
                        _sha256(places(lambda s: s["kind"] != "random")).alias("base_sha256"),
                        places(lambda s: F.lit(True)).alias("spans"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, and how like it an edited half and the next document are.

    The edit puts the beginning of the next document in place of the second
    half, so the likeness shows how a fingerprint follows a partial copy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    rows = fingerprints.beside_next(docs, "doc_id", ["text", "fingerprint"])
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint",
                       F.col("next.fingerprint").alias("next")) \
        .withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    like = lambda other: fingerprints.likeness(F.col("fingerprint"), F.col(other))
    return rows.select("doc_id", "n_chars", _sha256("edited").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                       like("edited_fingerprint").alias("near_edited"), like("next").alias("near_next"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its topic, tokens, chance to be drawn for a balanced mix, and whether it is drawn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.with_chances(docs).select("doc_id", "source", "lang", "mix.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words that an earlier document has in the same passage, and a digest of the rest."""
    found = substrings.repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256("kept").alias("kept_sha256"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability under a plain count model and under the backoff automaton.

    A fifth of the documents, by a checksum of their id, is held out from
    learning, so their scores are those of new text.
    """
    held_out = lambda key: zlib.crc32(str(key).encode()) % 5 == 1
    scored = language_model.score(read_table(spark, data_dir, "documents"), learns=lambda key: not held_out(key))
    return scored.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class of near copies and the number of documents that it is linked to."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its weight for looking like the benchmark texts, and its rank if it is among the 5% drawn."""
    ranked = resampling.with_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node of the prefix trie of conversations: members, children, leaves and the words that sharing saves.

    Real logs share system prompts and openings, so each conversation first
    gets up to three opening turns of the first one of its twenty.
    """
    conversations = read_table(spark, data_dir, "conversations")
    turns = prefix_trie.in_order(prefix_trie.hashed_turns(conversations))
    convs = conversations.select("conv_id").distinct()
    shared = F.crc32(F.col("conv_id").cast("string")) % 4
    openings = turns.where("conv_id % 20 = 0 AND place <= 3").withColumnRenamed("conv_id", "opener")
    opened = convs.join(openings, (F.col("conv_id") - F.col("conv_id") % 20 == F.col("opener")) & (F.col("place") <= shared))
    rebuilt = turns.where(F.col("place") > shared).unionByName(opened.drop("opener"))
    trie, ends = prefix_trie.prefix_trie(rebuilt.drop("turn").withColumnRenamed("place", "turn"), convs)
    return trie.join(prefix_trie.id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", _sha256(F.lit(""))).alias("ends_sha256"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others are near copies of it, and the one of its group that is kept."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
