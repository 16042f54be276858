"""Let blocks of documents ask the whole corpus about the hashes they hold.

A similarity or count over a whole corpus needs facts that lie in other
documents, and then the text again.  Documents are put into blocks.  Each
block sends its distinct hashes, packed into a few arrays, to the tasks that
own those hashes; they answer; and the block meets its answers together with
its text.  A hash that a third of all documents hold is sent once per block,
so no task gathers more than the number of blocks for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 8 << 20
"""Text in a block; a task works on one block at a time."""

_MESSAGE = "block int, bucket int, message binary"


def packed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` as a long and the text compressed, so that shuffles move less; a null text stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": batch.column(0), "packed": pa.array(
                [None if t is None else zlib.compress(t, 3) for t in batch.column(1).to_pylist()], pa.binary())})

    return docs.select(F.col(key).cast("long").alias("key"), F.encode(text, "UTF-8").alias("data")) \
        .mapInArrow(run, "key long, packed binary")


def _unpacked(table: pa.Table) -> pa.Table:
    """The documents of a block in order of key and text; null keys come last."""
    rows = sorted(((k is None, k or 0, b"" if p is None else zlib.decompress(p))
                   for k, p in zip(table["key"].to_pylist(), table["packed"].to_pylist())))
    keys = pa.array([None if none else k for none, k, _ in rows], pa.int64())
    return pa.table({"key": keys, "text": pa.array([t for *_, t in rows], pa.large_binary()).cast(pa.large_string())})


def ask_all(docs: DataFrame, key: str, text: str,
            ask: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]],
            answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
            finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
            schema: str, block_bytes: int = BLOCK_BYTES, ask_again: bool = False) -> DataFrame:
    """Rows that ``finish`` makes of every block.

    ``ask`` gives a block's distinct hashes and a 64-bit value for each.
    ``answer`` gets one hash owner's share: the hashes and values of all
    blocks, sorted by hash and then value, and returns which of them get an
    answer (positions) and its 64-bit value.  ``finish`` gets the block again
    with the answered hashes, sorted, and their values.  Blocks come as tables
    of ``key`` and ``text`` (null as empty), in order.  With ``ask_again``,
    answers name the places of hashes in the question, which takes far fewer
    bytes, and a block asks a second time to know its hashes.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    rows = packed(docs, key, text).withColumn("block", F.pmod(F.xxhash64("key", "packed"), F.lit(blocks)).cast("int"))

    def asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, values = ask(table)
        bucket = (hashes >> np.uint64(33)) % np.uint64(blocks)
        order = np.argsort(bucket, kind="stable")
        return bucket[order].astype(np.int64), hashes[order], values[order]

    def send(group: tuple, table: pa.Table) -> pa.Table:
        return _messages(*asked(_unpacked(table)), block=group[0].as_py())

    def reply(group: tuple, table: pa.Table) -> pa.Table:
        parts = [_arrays(m) for m in table["message"].to_pylist()]
        hashes, values = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        source = np.repeat(table["block"].to_numpy(), [len(p[0]) for p in parts])
        order = np.lexsort((values, hashes))
        which, answers = answer(hashes[order], values[order])
        to = source[order][which]
        back = np.argsort(to, kind="stable")
        to, names = to[back].astype(np.int64), hashes[order][which][back]
        if ask_again:
            place = np.concatenate([np.arange(len(p[0])) for p in parts])[order][which][back]
            # Steps from one place to the next are mostly 1, which compresses to almost nothing.
            names = np.where(np.diff(to, prepend=-1) != 0, place, np.diff(place, prepend=0)).astype(np.uint64)
        return _messages(to, names, answers[back], bucket=group[0].as_py())

    def end(table: pa.Table, replies: pa.Table) -> pa.Table:
        docs = _unpacked(table)
        parts = [_arrays(m) for m in replies["message"].to_pylist()]
        if ask_again:
            bucket, names, _ = asked(docs)
            starts = np.searchsorted(bucket, replies["bucket"].to_numpy())
            parts = [(names[start + np.cumsum(steps).astype(np.int64)], values) for start, (steps, values) in zip(starts, parts)]
        hashes, values = (np.concatenate([p[k] for p in parts or [_arrays(b"")]]) for k in (0, 1))
        order = np.argsort(hashes)
        return finish(docs, hashes[order], values[order])

    sent = rows.groupBy("block").applyInArrow(send, _MESSAGE)
    replies = sent.groupBy("bucket").applyInArrow(reply, _MESSAGE)
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(end, schema)


def _messages(to: np.ndarray, hashes: np.ndarray, values: np.ndarray, **sender: int) -> pa.Table:
    """One message for each run of equal ``to``; values take as few bytes as the largest of them needs."""
    cuts = np.flatnonzero(np.diff(to, prepend=-1)) if len(to) else np.zeros(0, np.int64)
    messages = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(to)]):
        least, part = values[a:b].min(), values[a:b]
        kind = np.min_scalar_type(int(part.max()) - int(least))
        messages.append(len(part).to_bytes(8, "little") + int(least).to_bytes(8, "little", signed=True)
                        + hashes[a:b].tobytes() + (part - least).astype(kind).tobytes())
    (name, value), = sender.items()
    columns = {name: pa.array([value] * len(cuts), pa.int32()),
               "bucket" if name == "block" else "block": pa.array(to[cuts], pa.int32()), "message": pa.array(messages, pa.binary())}
    return pa.table({n: columns[n] for n in ("block", "bucket", "message")})


def _arrays(message: bytes) -> tuple[np.ndarray, np.ndarray]:
    if not message:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n, least = int.from_bytes(message[:8], "little"), int.from_bytes(message[8:16], "little", signed=True)
    hashes = np.frombuffer(message, np.uint64, n, 16)
    width = (len(message) - 16 - 8 * n) // n
    return hashes, np.frombuffer(message, f"<u{width}", n, 16 + 8 * n).astype(np.int64) + least
