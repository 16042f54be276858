"""Remove passages that an earlier document has.

Every window of words is looked up in an index of all documents, split by
hash, for the first document that has it.  Neighbouring windows with the same
source are joined into a factor, and factors are duplicate spans.  A factor is
split where a still earlier document has a window, so it is not always the
longest match with one source, and its windows may lie apart there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .blocks import BLOCK_BYTES, ask_all
from .words import Words

WINDOW = 13
"""Consecutive words that make a duplicate."""

SCHEMA = ("doc_id long, n_words long, n_removed long, factors array<struct<first_word:long,end_word:long,source:long>>, "
          "kept string")

_NONE = np.iinfo(np.int64).max


def _keys(table: pa.Table) -> np.ndarray:
    return table["key"].fill_null(_NONE).to_numpy()


def factors(source: np.ndarray, at: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Factors (first word, end word, source) of one document.

    ``at`` are the first words of windows that an earlier document has, and
    ``source`` is that document.  A factor ends where the next window is new
    or has another source.
    """
    if not len(at):
        return []
    starts = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(source) != 0)])
    ends = np.r_[starts[1:], len(at)] - 1
    return list(zip(at[starts].tolist(), (at[ends] + window).tolist(), source[starts].tolist()))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_removed``, its ``factors`` and the ``kept`` text.

    Words end at ASCII white space.  A word is removed when a window of
    ``window`` words that covers it also starts in a document with a smaller
    key; a passage that repeats inside one document stays.  Kept words are
    joined by one space.  Null texts have no words, rows that share a key
    don't remove each other's words, and a null key comes last.  Windows are
    compared by 64-bit hashes.
    """
    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words(table["text"].combine_chunks())
        hashes, at = words.windows(window)
        hashes, first = np.unique(hashes, return_index=True)
        return hashes, _keys(table)[np.searchsorted(words.first, at[first], "right") - 1]

    def answer(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
        first = keys[np.flatnonzero(new)][np.cumsum(new) - 1]
        which = np.flatnonzero(first < keys)
        return which, first[which]

    def finish(table: pa.Table, known: np.ndarray, sources: np.ndarray) -> pa.Table:
        words, keys = Words(table["text"].combine_chunks()), _keys(table)
        hashes, at = words.windows(window)
        owner = np.searchsorted(words.first, at, "right") - 1
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        source = keys[owner[first]]
        if len(known):
            source[np.searchsorted(distinct, known)] = sources
        source = source[place]
        copied = source < keys[owner]
        at, source = at[copied], source[copied]
        bounds = np.searchsorted(at, words.first)
        out = []
        for d, name in enumerate(table["key"].to_pylist()):
            begin, end = int(words.first[d]), int(words.first[d + 1])
            mine = slice(bounds[d], bounds[d + 1])
            parsed = factors(source[mine], at[mine] - begin, window)
            kept, done = [], 0
            for a, b, _ in parsed:
                if a > done:
                    kept.append(words.joined(begin + done, begin + a))
                done = max(done, b)
            if done < end - begin:
                kept.append(words.joined(begin + done, end))
            removed, reach = 0, 0
            for a, b, _ in parsed:
                removed += b - max(a, reach)
                reach = b
            out.append((name, end - begin, removed, [{"first_word": a, "end_word": b, "source": s} for a, b, s in parsed],
                        b" ".join(kept).decode()))
        columns = list(zip(*out))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct(
            [("first_word", pa.int64()), ("end_word", pa.int64()), ("source", pa.int64())])), pa.string()]
        return pa.table([pa.array(c, k) for c, k in zip(columns or [()] * 5, kinds)],
                        names=["doc_id", "n_words", "n_removed", "factors", "kept"])

    return ask_all(docs, key, text, ask, answer, finish, SCHEMA, block_bytes)
