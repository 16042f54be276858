"""Document quality from preference pairs.

A Bradley-Terry model gives each document a strength that is linear in its
text features.  A pair of a preferred and a rejected document should have a
positive difference in strength, so the weights minimise the logistic loss of
feature differences.  A quantile of the strengths then sets the cut.

The features are the shape of the text and its vocabulary: how much more often
its words occur in preferred documents than in rejected ones.  Each half of the
labelled texts gives the word odds with which the other half is compared, so
that no text vouches for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import cut_lineage
from .names import unused_name
from .words import ALPHANUMERIC, Words, slices, with_column

FEATURES = ("few_words", "word_length", "upper", "symbols", "digits", "non_ascii", "bars", "marks_after_words",
            "doubled_marks", "repeated_next", "repeated_words", "ends_of_sentences", "lines", "longest_word", "empty")
"""Shares of a text's characters or words, all near 0 to 1."""

WORD_BITS = 16
"""Words are hashed to this many bits for their odds, so a model has a fixed size."""

MAX_PER_CLASS = 20_000
"""Labelled documents of each class that a model learns from."""

_KIND = np.zeros(256, np.uint8)
_KIND[0x41:0x5B] = 1
_KIND[list(b"!#$%&*+<=>?@\\^_`{}~")] = 2
_KIND[0x30:0x3A] = 3
_KIND[0x80:] = 4
_KIND[0x7C] = 5


def _buckets(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def word_odds(labelled: DataFrame, text: str = "text") -> np.ndarray:
    """Log odds of each word bucket: its share of preferred documents against its share of rejected ones.

    ``labelled`` has the text and ``label`` (1 preferred, 0 rejected).  A word
    counts once a document; a bucket that neither class has gets 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), ALPHANUMERIC, fold=True)
                found = np.unique(words.owner() << WORD_BITS | _buckets(words))
                label = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                mine = np.r_[label[found >> WORD_BITS] << WORD_BITS | found & ((1 << WORD_BITS) - 1), (2 << WORD_BITS) + label]
                bucket, n = np.unique(mine, return_counts=True)
                yield pa.record_batch({"bucket": bucket, "n": n})

    counts = np.zeros(3 << WORD_BITS)
    for bucket, n in labelled.select(F.col(text).alias("text"), F.col("label").cast("long")) \
            .mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    rejected, preferred, total = counts.reshape(3, -1)
    if not total[:2].all():
        return np.zeros(1 << WORD_BITS)
    rare = 1 / total[:2].min()
    return np.log((preferred / total[1] + rare) / (rejected / total[0] + rare))


def text_features(batch: pa.RecordBatch, text: str, odds: np.ndarray | None = None) -> pa.Array:
    """One feature vector per row; null and empty texts get the same one."""
    words = Words(batch.column(text))
    n, data = len(words), words.data[:words.bounds[-1]]
    size, count = np.diff(words.bounds), np.diff(words.first)
    per_char, per_word = np.maximum(size, 1), np.maximum(count, 1)

    def in_words(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[words.first[1:]] - total[words.first[:-1]]

    def in_chars(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[words.bounds[1:]] - total[words.bounds[:-1]]

    kind = _KIND[data]
    last = kind[words.end - 1]
    before_last = kind[np.maximum(words.end - 2, words.start)]
    owner = words.owner()
    same_next = np.zeros(len(owner), bool)
    same_next[1:] = (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((words.hash, owner))
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    longest = np.zeros(n)
    np.maximum.at(longest, owner, words.end - words.start)
    shares = np.stack([
        1 / (1 + count / 10), (size / per_word).clip(0, 50) / 10, in_chars(kind == 1) / per_char,
        in_chars(kind == 2) / per_char, in_chars(kind == 3) / per_char, in_chars(kind == 4) / per_char,
        in_chars(kind == 5) / per_char, in_words(last == 2) / per_word, in_words((last == 2) & (before_last == 2)) / per_word,
        in_words(same_next) / per_word, in_words(again) / per_word, in_chars(data == 0x2E) / per_word,
        in_chars(data == 0x0A) / per_word, np.log1p(longest) / 10, (count == 0).astype(float)], axis=1)
    # Roots separate a text with a little junk from one with none.
    values = np.concatenate([shares, np.sqrt(shares)], axis=1)
    if odds is not None:
        plain = Words(batch.column(text), ALPHANUMERIC, fold=True)
        total = np.concatenate([[0], np.cumsum(odds[_buckets(plain)])])
        values = np.c_[values, (total[plain.first[1:]] - total[plain.first[:-1]]) / np.maximum(np.diff(plain.first), 1)]
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * values.shape[1], values.ravel())


def with_features(docs: DataFrame, text: str = "text", out: str = "features", odds: np.ndarray | None = None) -> DataFrame:
    """``docs`` with their feature vectors in column ``out``, which is replaced if it exists.

    With ``odds``, the mean log odds of a text's words is the last feature.
    """
    known = None if odds is None else docs.sparkSession.sparkContext.broadcast(odds)
    return with_column(docs, out, ArrayType(DoubleType()), text,
                       lambda batch: text_features(batch, text, known and known.value))


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of a text's strength, and the strength at which documents are accepted."""

    weights: tuple[float, ...]
    cut: float
    accept: float
    odds: np.ndarray | None = None

    def with_scores(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """``docs`` with their scores in column ``out``, which is replaced if it exists."""
        return with_features(docs, text, out, self.odds).withColumn(out, self.score(F.col(out)))

    def score(self, features: Column) -> Column:
        """Score from 0 to 1; it equals ``accept`` at the cut."""
        strength = sum((features[k] * w for k, w in enumerate(self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(F.lit(self.cut - float(np.log(self.accept / (1 - self.accept)))) - strength))


def fit_preferences(features: DataFrame, accept: float = 0.7, max_per_class: int = MAX_PER_CLASS, pairs_each: int = 8,
                    ridge: float = 1e-4, seed: int = 7, totals: dict[int, int] | None = None) -> PreferenceModel:
    """Fit on rows of ``doc_id``, ``features`` and ``label`` (1 preferred, 0 rejected).

    At most ``max_per_class`` documents of each label are drawn, by the order
    of a hash of doc_id, and each takes part in at least ``pairs_each`` random
    pairs.  The cut is the quantile of strengths whose level best parts the
    two labels, each weighted by its share of all labelled rows (``totals``
    where ``features`` holds only some of them).  Rows with a
    null label are left out; without rows of both labels every text scores
    ``accept``.
    """
    rng = np.random.default_rng(seed)
    counts = {r["label"]: r["count"] for r in features.where("label IN (0, 1)").groupBy("label").count().collect()}
    if len(counts) < 2:
        return PreferenceModel((), 0.0, accept)
    low, high = (np.array([r.features for r in features.where(F.col("label") == k)
                           .orderBy(F.xxhash64("doc_id"), "features").limit(max_per_class).select("features").collect()])
                 for k in (0, 1))
    n = pairs_each * max(len(low), len(high))
    draw = lambda rows: rows[np.concatenate([rng.permutation(len(rows)) for _ in range(-(-n // len(rows)))])[:n]]
    difference = draw(high) - draw(low)
    weights = np.zeros(difference.shape[1])
    for _ in range(30):
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        slope = ridge * weights - difference.T @ wrong / n
        curve = (difference * (wrong * (1 - wrong))[:, None]).T @ difference / n + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    strengths = np.concatenate([low @ weights, high @ weights])
    counts = totals or counts
    mass = np.repeat([counts[0] / len(low), counts[1] / len(high)], [len(low), len(high)])
    order = np.argsort(strengths, kind="stable")
    gain = np.cumsum(np.where(order < len(low), mass[order], -mass[order]))
    level = int(np.argmax(gain[:-1]))
    cut = float(strengths[order[level:level + 2]].mean())
    return PreferenceModel(tuple(map(float, weights)), cut, accept)


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", accept: float = 0.7,
          max_per_class: int = MAX_PER_CLASS) -> PreferenceModel:
    """The model of the documents that ``labels`` (``doc_id`` and ``quality``) marks as good (1) or bad (0).

    It learns from at most ``max_per_class`` documents of each class, drawn by
    a hash of their id, so only these texts are read for it.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label")).distinct() \
        .join(docs.select("doc_id").distinct(), "doc_id")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for k in (0, 1)]
    # At most two times max_per_class ids, whatever the size of the corpus.
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    # Equal texts fall into the same half.
    half = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(2))
    odds = [word_odds(labelled.where(half == k)) for k in (0, 1)]
    features = [with_features(labelled.where(half == k), odds=odds[1 - k]).select("doc_id", "features", "label") for k in (0, 1)]
    model = fit_preferences(cut_lineage(features[0].unionByName(features[1])), accept, max_per_class, totals=totals)
    return replace(model, odds=(odds[0] + odds[1]) / 2)


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", accept: float = 0.7) -> DataFrame:
    """The documents that score at least ``accept``, with their own columns, after learning from ``labels``.

    ``labels`` has ``doc_id`` and ``quality``.  Null and empty texts are scored
    like any other.  Without documents of both qualities all are kept.
    """
    model = learn(docs, labels, text, accept)
    if not model.weights:
        return docs
    score = unused_name(docs, "score")
    return model.with_scores(docs, text, score).where(F.col(score) >= accept).drop(score)
