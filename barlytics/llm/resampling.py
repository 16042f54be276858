"""Draw documents that look like a target set, by importance resampling.

Texts are compared by how often their word n-grams fall into hashed buckets.
A document weighs more the more its n-grams belong to buckets that the target
texts use and the corpus does not.  Random noise from each document's id turns
"take the highest" into a draw without replacement in proportion to weight.

The hash is CRC-32.  Each text is scanned once, with its words lower-cased and
set one space apart, and the running CRC is kept at every word.  The CRC of
any n-gram then follows from two of these: that before its first word, moved
on by the n-gram's length, cancels out of that after its last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import new_work_dir
from .words import ALPHANUMERIC, LOWER, slices

LONGEST = 3
"""Most words in an n-gram."""

BUCKETS = 10_000

MIN_WORDS = 20
"""Shorter documents are scored but never drawn."""

_FOLD = bytes(np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8))


@cache
def _moves() -> np.ndarray:
    """For each of five base-64 digits of a length, what each byte of a CRC becomes that many zero bytes later."""
    def one_byte(crc: np.ndarray) -> np.ndarray:
        for _ in range(8):
            crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
        return crc

    unmoved = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    levels, step = [], one_byte
    for _ in range(5):
        level = list(accumulate(range(63), lambda table, _: step(table), initial=unmoved))
        whole = step(level[-1])
        levels.append(np.concatenate(level))
        step = lambda crc, whole=whole: _look_up(whole, crc, 0)
    return np.stack(levels)


def _look_up(table: np.ndarray, crc: np.ndarray, at: np.ndarray | int) -> np.ndarray:
    out = np.zeros_like(crc)
    for byte in range(4):
        out ^= table[at + 256 * byte + ((crc >> np.uint32(8 * byte)) & np.uint32(255)).astype(np.int64)]
    return out


def moved(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC after ``length`` more zero bytes: a product with a power of x over GF(2)."""
    crc = _look_up(_moves()[0], crc, (length & 63) << 10)
    for level in range(1, 5):
        far = np.flatnonzero(length >> (6 * level))
        if not len(far):
            break
        crc[far] = _look_up(_moves()[level], crc[far], ((length[far] >> (6 * level)) & 63) << 10)
    return crc


def ngram_crcs(texts: pa.Array, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and text number of every n-gram, and the number of words of each text; a null text has none."""
    parts = [(t or b"").translate(_FOLD).split() for t in texts.cast(pa.binary()).to_pylist()]
    first = np.cumsum([0, *map(len, parts)])
    words = [word for part in parts for word in part]
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1)
    before = moved(running[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    text = np.repeat(np.arange(len(parts)), np.diff(first))
    crcs, owners = [], []
    for more in range(longest):
        at = np.flatnonzero(text[more:] == text[:len(text) - more])
        last = at + more
        crcs.append(running[1:][last] ^ moved(before[at], end[last] - end[at] + length[at]))
        owners.append(text[at])
    return np.concatenate(crcs), np.concatenate(owners), np.diff(first)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Tasks send one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(ngram_crcs(part.column(text))[0] % np.uint32(buckets), minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total).astype(np.int32), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What an n-gram of each bucket adds to a weight: thousandths of the smoothed log ratio, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def with_ranks(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
               seed: int = 42, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` sums the gains of a document's n-grams, and ``score`` adds the
    noise.  Of all documents with ``min_words`` words, the ``percent`` percent
    with the highest scores are drawn and ranked from 1; ties go to the smaller
    key, a null key last.  The others have a null rank.  Words are runs of
    digits, letters and non-ASCII characters.  A null text has no words, and
    each repeated row is a document of its own.
    """
    spark = docs.sparkSession
    corpus = bucket_counts(docs, text)
    gain = gains(corpus, bucket_counts(target, text))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                crcs, owner, n_words = ngram_crcs(part.column(1))
                order = np.argsort(owner, kind="stable")
                sums = np.r_[0, np.cumsum(gain[crcs % np.uint32(BUCKETS)][order])]
                n = np.bincount(owner, minlength=len(part))
                end = np.cumsum(n)
                yield pa.record_batch({"key": part.column(0), "n_words": n_words.astype(np.int64),
                                       "n_features": n.astype(np.int64), "weight": sums[end] - sums[end - n]})

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("null"))), 256),
                                  1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    work = new_work_dir(spark, "resampling")
    docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInArrow(weigh, f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")

    # Ranks over the whole corpus: sort ranges of scores apart, then add the rows of the ranges before.
    order = [F.col("n_words") < min_words, F.col("score").desc(), F.col("key").asc_nulls_last()]
    scored.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{work}/sorted")
    ranges = F.shiftright("place", 33).alias("range")
    placed = spark.read.parquet(f"{work}/sorted")
    sizes = placed.groupBy(ranges).agg(F.count(F.lit(1)), F.count_if(F.col("n_words") >= min_words)).sort("range").collect()
    before = accumulate((n for _, n, _ in sizes), initial=0)
    starts = spark.createDataFrame([(r, b) for (r, *_), b in zip(sizes, before)], "range long, before long")
    drawn = percent * sum(n for *_, n in sizes) // 100
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("range", ranges).join(F.broadcast(starts), "range") \
        .select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def draw(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
         seed: int = 42) -> DataFrame:
    """The drawn documents with their own columns; all rows that share a drawn key stay."""
    drawn = with_ranks(docs, target, key, text, percent, seed).where("rank IS NOT NULL").select(F.col(key).alias("_drawn")).distinct()
    return docs.join(drawn, F.col(key).eqNullSafe(F.col("_drawn")), "left_semi")
