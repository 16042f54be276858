"""Words of many texts at once, as numpy arrays over an Arrow string column.

A task gets its documents as Arrow batches.  Word bounds and word hashes are
computed over the whole text buffer of a slice of documents, so the cost is a
few array passes and never a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 4 << 20
"""Text that is worked on at once; array memory is some ten times this."""

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)

SPACES = np.ones(256, bool)
"""True for the bytes of a word when words end at a space, tab or line end."""
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

ALPHANUMERIC = np.zeros(256, bool)
"""True for the bytes of a word of digits, ASCII letters and any non-ASCII character."""
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
"""Maps A-Z to a-z and leaves every other byte."""
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> _SHIFT)) * _SPREAD
    return values ^ (values >> np.uint64(32))


class Words:
    """The words of a string array: byte bounds, hashes and each document's share.

    ``first[d]:first[d + 1]`` are the words of document ``d``; a null text has
    none.  ``start`` and ``end`` are byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array, letters: np.ndarray = SPACES, fold: bool = False, seed: int = 0):
        if pa.types.is_large_string(texts.type):
            kind = np.int64
        else:
            texts, kind = texts.cast(pa.string()), np.int32
        if texts.null_count:
            texts = texts.fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) \
            if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if len(texts) else None
        size = int(bounds[-1] - bounds[0])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]]
        if fold:
            self.data = LOWER[self.data]
        self.bounds = bounds - bounds[0]
        inside = letters[self.data[:size]]
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        before = np.empty(size, bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(size, bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.hash = self._hashes(seed)

    def _hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes at a time."""
        eight = np.ndarray((max(len(self.data) - 7, 0),), "<u8", self.data, strides=(1,))
        left = self.end - self.start
        out = mix(left.astype(np.uint64) + np.uint64(seed))
        at, rows = self.start, None
        while len(at):
            part = eight[at]
            short = np.flatnonzero(left < 8)
            part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
            if rows is None:
                out = mix(out ^ part)
                rows = np.flatnonzero(left > 8)
                at, left = at[rows] + 8, left[rows] - 8
            else:
                out[rows] = mix(out[rows] ^ part)
                more = left > 8
                rows, at, left = rows[more], at[more] + 8, left[more] - 8
        return out

    def __len__(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words inside one document, and the first word of each."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = self.hash[:n].copy()
        for k in range(1, length):
            out *= _MIX
            out += self.hash[k:n + k]
        last = np.repeat(self.first[1:], np.diff(self.first))[:n]
        at = np.flatnonzero(np.arange(length, n + length) <= last)
        return mix(out[at]), at

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive) joined by one space."""
        data, start, end = self.data, self.start, self.end
        return b" ".join(data[start[k]:end[k]].tobytes() for k in range(first, last))


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer text stands alone."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    at, held = 0, 0
    for k, length in enumerate(lengths.tolist()):
        if held and held + length > size:
            yield batch.slice(at, k - at)
            at, held = k, 0
        held += length + 1
    if at < batch.num_rows:
        yield batch.slice(at)


def with_column(df: DataFrame, name: str, kind: DataType, text: str,
                compute: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``df`` with a column that ``compute`` makes from slices of Arrow rows.

    Rows pass through in place, without a shuffle.  A column of the same name
    is replaced.
    """
    df = df.drop(name)
    schema = StructType([*df.schema.fields, StructField(name, kind)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays(
                    [*(c.cast(f.type) for c, f in zip(part.columns, arrow)), compute(part).cast(arrow.field(name).type)],
                    names=arrow.names)

    return df.mapInArrow(run, schema)
