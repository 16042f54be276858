"""Score texts with a weighted backoff automaton.

States are words, arcs are word pairs, and every state has a failure arc to
the root, which holds single words.  A text is read once from left to right:
the state follows the last token, an arc gives the next token's probability,
and a missing arc takes the failure arc's weight and the root's probability.
Every word and pair that learning saw is part of the automaton, so it grows
with the corpus.  It is never held in one place: blocks of documents ask for
the counts of their own words and pairs.  All weights are smoothed so that
each state's probabilities sum to 1, with one share for words never seen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .blocks import BLOCK_BYTES, ask_all
from .words import Words, mix, slices

FAILURE = 0.75
"""Weight of the failure arc of a word seen once."""

_END = np.uint64(1)
_AFTER = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Totals:
    """What the weights need to know of the whole corpus: tokens, distinct words, and words seen once and twice."""

    tokens: int
    types: int
    once: int
    twice: int

    def root(self, count: np.ndarray) -> np.ndarray:
        """Probability of a token with this training count; 0 stands for all unseen words together."""
        off = self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5
        return np.where(count > 0, count - off, off * max(self.types, 1)) / max(self.tokens, 1)

    def failure(self, before: np.ndarray) -> np.ndarray:
        """Weight of the failure arc of a state with this training count; an unseen word always fails.

        New words follow a state ever more rarely the more often it was seen.
        The rate is that at which the corpus itself gains new words.
        """
        growth = math.log(max(self.types, 1)) / math.log(max(self.tokens, 2))
        return np.where(before > 0, FAILURE * np.maximum(before, 1) ** (growth - 1.0), 1.0)

    def chance(self, count: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Probability of a token after a state, from the counts of the token, the state and the pair."""
        failure = self.failure(before)
        return (1 - failure) * pair / np.maximum(before, 1) + failure * self.root(count)


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by an end token, and the first token of each text."""
    n = len(words)
    first = words.first + np.arange(n + 1)
    hashes = np.full(len(words.hash) + n, _END)
    hashes[np.arange(len(words.hash)) + words.owner()] = words.hash
    return hashes, first


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text",
          learns: Callable[[int | None], bool] = lambda key: True) -> Totals:
    """Totals over all texts whose key ``learns`` accepts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array([learns(k) for k in batch.column(0).to_pylist()], pa.bool_())), "text"):
                items, counts = np.unique(tokens_of(Words(part.column(1), fold=True))[0], return_counts=True)
                yield pa.record_batch({"item": items.view(np.int64), "n": counts})

    words = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, "item long, n long") \
        .groupBy("item").agg(F.sum("n").alias("n"))
    return Totals(*(x or 0 for x in words.agg(
        F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()))


def score(docs: DataFrame, key: str = "doc_id", text: str = "text",
          learns: Callable[[int | None], bool] = lambda key: True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text after learning from those whose key ``learns`` accepts.

    A-Z count as lower case, words end at ASCII white space, and each text has
    one end token.  ``base_score`` is the plain count model with half a count
    added to every word.  ``n_known`` counts tokens that learning saw, and
    ``train_tokens`` is all it saw.  Null texts are empty, repeated rows count
    each time, and with nothing to learn from every word is unseen.
    """
    model = learn(docs, key, text, learns)

    def counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words and pairs, how often this block learns each, the place of every token's and pair's, and first tokens."""
        hashes, first = tokens_of(Words(table["text"].combine_chunks(), fold=True))
        seen = np.repeat(np.array([learns(k) for k in table["key"].to_pylist()], bool), np.diff(first))
        # A pair ends at its token; the first token of a text has none and stands for itself.
        pairs = hashes.copy()
        pairs[1:] = mix(hashes[:-1] * _AFTER + hashes[1:])
        pairs[first[:-1]] = hashes[first[:-1]]
        inner = np.ones(len(hashes), bool)
        inner[first[:-1]] = False
        distinct, place = np.unique(np.r_[hashes, pairs], return_inverse=True)
        return distinct, np.bincount(place[np.r_[seen, seen & inner]], minlength=len(distinct)), place, first

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return counted(table)[:2]

    def answer(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
        sums = np.repeat(np.add.reduceat(counts, starts) if len(starts) else counts, np.diff(np.r_[starts, len(hashes)]))
        # A block knows its own counts, so it only needs those that others add to.
        more = np.flatnonzero(sums != counts)
        return more, sums[more]

    def finish(table: pa.Table, answered: np.ndarray, sums: np.ndarray) -> pa.Table:
        distinct, counts, place, first = counted(table)
        counts[np.searchsorted(distinct, answered)] = sums
        count, pair = np.split(counts[place], 2)
        before = np.r_[0, count[:-1]][:len(count)]
        before[first[:-1]] = 0
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
        chance = model.chance(count, before, pair * (before > 0)) if model.tokens else np.ones(len(count))
        total = lambda values: np.add.reduceat(values, first[:-1]) if len(table) else values
        return pa.table({"doc_id": table["key"], "n_tokens": np.diff(first), "n_known": total((count > 0).astype(np.int64)),
                         "train_tokens": np.full(len(table), model.tokens, np.int64), "base_score": total(base),
                         "score": total(np.log10(chance))})

    return ask_all(docs, key, text, ask, answer, finish, SCHEMA, block_bytes, ask_again=True)
