"""Document fingerprints from closed syncmers.

A text is cut into units of a few characters, and every run of six units is a
candidate.  It holds three shorter runs of four, and is chosen when the
smallest of their hashes lies at its first or last place.  That depends on the
run alone, so a passage gives the same anchors wherever it stands, and an edit
changes only the anchors that touch it.  The smallest anchor hashes form the
fingerprint, more of them for longer texts.  All of it is SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

UNIT = "(?s)[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z0-9]*."
"""Consonants and digits up to the next other character, so units meet again right after an edit.

Any character outside ASCII ends a unit too, which suits scripts without spaces.
"""

LEAST = 64
"""A text with up to this many anchors keeps them all."""

SHARE = 16
"""Of further anchors, one in this many is kept."""

BLOCK_BYTES = 32 << 20
"""Text that is sorted together when each document is set beside the next."""

MAX_BLOCKS = 10_000


def units(text: Column) -> Column:
    """The units of a text; joined again, they are the text."""
    return F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _ahead(values: Column, steps: int) -> Column:
    return F.slice(values, F.lit(1 + steps), F.size(values))


def _doubled(runs: Column, length: int) -> Column:
    """Hashes of runs of twice ``length`` units, from those of ``length`` units."""
    return F.transform(F.arrays_zip(runs.alias("a"), _ahead(runs, length).alias("b")), lambda r: F.xxhash64(r["a"], r["b"]))


def anchors(text: Column) -> Column:
    """The closed syncmers of a text in order: ``hash``, and the unit ``at`` which each begins.

    Positions let passages be matched: between two texts that share one, its
    anchors lie at a constant distance.
    """
    return F.filter(F.transform(_candidates(text), lambda r, at: F.struct(_hash(r).alias("hash"), at.alias("at"), _closed(r).alias("closed"))),
                    lambda r: r["closed"])


def _candidates(text: Column) -> Column:
    """For each run of six units, the hashes of its three runs of four."""
    def three(runs: Column) -> Column:
        # The last five entries run over the end of the text.
        zipped = F.arrays_zip(runs.alias("a"), _ahead(runs, 1).alias("b"), _ahead(runs, 2).alias("c"))
        return F.slice(zipped, F.lit(1), F.greatest(F.size(runs) - 5, F.lit(0)))

    one = F.transform(units(text), lambda u: F.xxhash64(u))
    return _bind(one, lambda h: _bind(_doubled(h, 1), lambda pairs: _bind(_doubled(pairs, 2), three)))


def _closed(run: Column) -> Column:
    return (run["a"] <= run["b"]) | (run["c"] <= run["b"])


def _hash(run: Column) -> Column:
    return F.xxhash64(run["a"], run["c"]).bitwiseAND(F.lit((1 << 32) - 1))


def fingerprint(text: Column) -> Column:
    """The smallest anchors in hexadecimal, joined by points.

    A text with no anchor, such as an empty one or a few characters, has the
    hash of the whole text.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    hashes = F.sort_array(F.array_distinct(F.transform(F.filter(_candidates(text), _closed), _hash)))
    kept = _bind(hashes, lambda h: F.slice(h, F.lit(1), LEAST + F.floor(F.size(h) / SHARE).cast("int")))
    return _bind(kept, lambda a: F.when(F.size(a) > 0, F.array_join(
        F.transform(a, lambda h: F.lpad(F.hex(h), 8, "0")), ".")).otherwise(F.lpad(F.hex(F.xxhash64(text)), 16, "0")))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of anchors that two fingerprints' texts have in common, from 0 to 1.

    The smallest anchors of both texts together are an even sample of them, as
    far as the shorter fingerprint reaches.
    """
    def shared(a: Column, b: Column) -> Column:
        sample = F.slice(F.sort_array(F.array_union(a, b)), F.lit(1), F.greatest(F.lit(LEAST), F.least(F.size(a), F.size(b))))
        return _bind(sample, lambda rest: F.size(F.array_intersect(F.array_intersect(a, b), rest)) / F.size(rest))

    return F.when(one == other, 1.0).otherwise(
        _bind(F.split(one, "\\."), lambda a: _bind(F.split(other, "\\."), lambda b: shared(a, b))))


def beside_next(docs: DataFrame, key: str, columns: list[str], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``next`` of ``columns`` from the row with the next higher key.

    The last row's next is the first.  Rows of one key follow each other by
    text, and null keys come first.  Keys are cut into ranges of about
    ``block_bytes`` of text that are sorted apart; a copy of each range's
    first row closes the range before it.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = min(MAX_BLOCKS, 1 + size // block_bytes)
    cuts = sorted(set(docs.stat.approxQuantile(key, [k / blocks for k in range(1, blocks)], 0.2 / blocks))) if blocks > 1 else []
    bounds = F.lit([int(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    steps = [1 << k for k in reversed(range(max(1, math.ceil(math.log2(len(cuts) + 2)))))]
    # Binary search for the number of bounds at or below the key.
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.try_element_at(bounds, at + step) <= F.col(key), at + step).otherwise(at))
    order = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    rows = docs.withColumn("_block", block)
    first = {r["_block"]: r["first"] for r in rows.groupBy("_block").agg(F.min(order).alias("first")).collect()}
    filled = sorted(first)
    if not filled:
        return docs.withColumn("next", F.struct(*columns))
    before = {b: filled[k - 1] for k, b in enumerate(filled)}
    heads = docs.sparkSession.createDataFrame(
        [(b, first[b]["key"], first[b]["hash"], before[b]) for b in filled],
        "_block int, _key long, _hash long, _before int")
    is_first = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    place = lambda block, closing: F.struct(F.col(block).alias("block"), F.lit(closing).alias("closing"))
    places = F.when(is_first, F.array(place("_block", False), place("_before", True))).otherwise(F.array(place("_block", False)))
    placed = rows.join(F.broadcast(heads), "_block").withColumn("_place", F.explode(places))
    in_order = Window.partitionBy("_place.block").orderBy("_place.closing", F.col(key).asc_nulls_first(), F.xxhash64(text))
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(in_order)) \
        .where("NOT _place.closing").select(*docs.columns, "next")
