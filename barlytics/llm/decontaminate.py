"""Find and remove passages of benchmark items in a training corpus.

The normalised word windows of the benchmark form a hash set that every task
holds.  Each document's own windows are looked up in it, hits are verified
word by word, and hit words are marked.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..session import cut_lineage
from .names import unused_name
from .words import ALPHANUMERIC, Words, with_column

WINDOW = 13
"""Consecutive words that make a match; a shorter item matches as a whole."""

PART_BYTES = 64 << 20
"""Benchmark text in one broadcast hash set, which takes some six times as much; a larger benchmark takes several passes."""

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("spans", ArrayType(ArrayType(LongType()))),
    StructField("items", ArrayType(StringType())),
])


class WindowSet:
    """Word windows of benchmark items, as sorted hashes that point into the items' texts.

    It takes a few times the memory of the texts.  ``by_length`` holds for each
    window length the hashes, the first word of each window, and a table of
    hash endings that turns most other windows away.
    """

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.names = [item for item, _ in items]
        words = Words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC, fold=True)
        lengths = np.minimum(np.diff(words.first), window)
        per_word = np.repeat(lengths, np.diff(words.first))
        self.by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            hashes, at = words.windows(length)
            mine = np.flatnonzero(per_word[at] == length)
            order = mine[np.argsort(hashes[mine], kind="stable")]
            bits = max(16, (4 * len(order)).bit_length())
            endings = np.zeros(1 << bits, bool)
            endings[hashes[order] & np.uint64((1 << bits) - 1)] = True
            self.by_length[length] = hashes[order], at[order].astype(np.uint32), endings
        # Word hashes are not needed any more, and positions of a part fit 32 bits.
        self.data, self.first = words.data, words.first
        self.start, self.end = words.start.astype(np.uint32), words.end.astype(np.uint32)

    def nbytes(self) -> int:
        """Memory of all arrays."""
        return sum(a.nbytes for a in (self.data, self.first, self.start, self.end, *(a for t in self.by_length.values() for a in t)))

    def _items(self, passage: bytes, length: int, begin: int, end: int) -> frozenset[str]:
        """Items whose windows ``begin`` to ``end`` (exclusive) of this length read like the passage."""
        at = self.by_length[length][1][begin:end].astype(np.int64)
        same = [k for k in at.tolist() if b" ".join(
            self.data[a:b].tobytes() for a, b in zip(self.start[k:k + length].tolist(), self.end[k:k + length].tolist())) == passage]
        return frozenset(self.names[d] for d in np.searchsorted(self.first, same, "right") - 1)

    def find(self, batch: pa.RecordBatch, text: str) -> pa.Array:
        """Word count, hit spans (word numbers, end exclusive) and items of each document."""
        words = Words(batch.column(text), ALPHANUMERIC, fold=True)
        spans, items, seen = defaultdict(list), defaultdict(set), {}
        for length, (known, _, endings) in self.by_length.items():
            hashes, at = words.windows(length)
            near = np.flatnonzero(endings[hashes & np.uint64(len(endings) - 1)])
            begin = np.searchsorted(known, hashes[near])
            hit = known[np.minimum(begin, len(known) - 1)] == hashes[near]
            near, begin = near[hit], begin[hit]
            end = np.searchsorted(known, hashes[near], "right")
            docs = np.searchsorted(words.first, at[near], "right") - 1
            for first, doc, low, high in zip(at[near].tolist(), docs.tolist(), begin.tolist(), end.tolist()):
                passage = words.joined(first, first + length)
                if (length, passage) not in seen:
                    seen[length, passage] = self._items(passage, length, low, high)
                if found := seen[length, passage]:
                    place = first - int(words.first[doc])
                    spans[doc].append((place, place + length))
                    items[doc] |= found
        return pa.array([{"n_words": n, "spans": merged(spans[d]) if d in spans else [],
                          "items": sorted(items[d]) if d in items else []}
                         for d, n in enumerate(np.diff(words.first).tolist())],
                        pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                                   ("items", pa.list_(pa.string()))]))


def merged(spans: list) -> list[list[int]]:
    """Sorted spans with overlapping and touching ones joined."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                         item_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES,
                         out: str = "hits") -> DataFrame:
    """``docs`` with a struct column ``out``: ``n_words``, hit ``spans`` and ``items``.

    Words are runs of digits, letters and non-ASCII characters with A-Z in
    lower case.  A span covers whole windows, in word numbers from 0 with the
    end exclusive.  Null and empty texts have no words; a null or wordless
    item matches nothing; repeated items count once.  The benchmark's size is
    summed first: beyond ``part_bytes`` it is split by item into sets of at
    most about that size.  Documents pass through one after the other, and are
    written to the shared folder in between, so only one set is held at a time.
    A column called ``out`` is replaced.
    """
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")) \
        .where("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    found = docs.drop(out)
    names = []
    for part in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else rows
        known = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in mine.distinct().collect()], window))
        names.append(out if parts == 1 else unused_name(found, f"{out}_{part}"))
        found = with_column(found, names[-1], HITS, text, lambda batch, known=known: known.value.find(batch, text))
        if part < parts - 1:
            found = cut_lineage(found)
            known.unpersist()
    if parts > 1:
        found = found.withColumn(out, F.struct(
            F.col(names[0])["n_words"].alias("n_words"),
            _union_of_spans(F.array_sort(F.concat(*(F.col(n)["spans"] for n in names)))).alias("spans"),
            F.array_sort(F.array_distinct(F.concat(*(F.col(n)["items"] for n in names)))).alias("items"))).drop(*names)
    return found


def _union_of_spans(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    last = lambda done: F.element_at(done, -1)
    return F.aggregate(spans, F.array().cast("array<array<bigint>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (s[0] <= F.coalesce(F.try_element_at(F.try_element_at(done, F.lit(-1)), F.lit(2)), F.lit(-1))),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                 F.array(F.array(last(done)[0], F.greatest(last(done)[1], s[1]))))).otherwise(F.concat(done, F.array(s))))


def hit_words(hits: Column) -> Column:
    """Number of words inside any span."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(hits: Column, share: int = 20) -> Column:
    """True when at least one word in ``share`` lies inside a benchmark window."""
    return (hit_words(hits) > 0) & (hit_words(hits) * share >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged and with their own columns."""
    hits = unused_name(docs, "hits")
    found = find_benchmark_words(docs, benchmark, text, out=hits)
    return found.where(~is_contaminated(F.col(hits))).drop(hits)


def cut_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, without the stretches of text from the first to the last word of each hit span."""
    found_in = unused_name(docs, "hits")
    found = find_benchmark_words(docs, benchmark, text, out=found_in)

    def cut(batch: pa.RecordBatch) -> pa.Array:
        words = Words(batch.column(text), ALPHANUMERIC)
        out = []
        for d, (whole, hits) in enumerate(zip(batch.column(text).to_pylist(), batch.column(found_in).to_pylist())):
            if whole is not None and hits["spans"]:
                at, kept = int(words.bounds[d]), []
                for begin, end in hits["spans"]:
                    kept.append(words.data[at:words.start[words.first[d] + begin]].tobytes())
                    at = int(words.end[words.first[d] + end - 1])
                whole = b"".join([*kept, words.data[at:words.bounds[d + 1]].tobytes()]).decode()
            out.append(whole)
        return pa.array(out, pa.string())

    cut_text = unused_name(found, "cut_text")
    cleaned = with_column(found, cut_text, StringType(), text, cut)
    return cleaned.select(*(F.col(cut_text).alias(text) if c == text else F.col(c) for c in docs.columns))
