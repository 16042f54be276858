"""Share the common beginnings of conversations in a prefix trie.

A node is a distinct sequence of first turns.  Conversations are cut into
blocks of ``BLOCK`` turns, and each block has one digest for all turns up to
its end.  Conversations are grouped by block digests first, so those that run
alike for a whole block meet as one row.  Only where the continuations of a
block differ are its distinct variants taken apart, turn by turn.

A digest is the exclusive or of hashes of each turn and its place, 128 bits
wide, so the digest of any prefix is a running aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import new_work_dir
from .busy_keys import join_fact

BLOCK = 4
"""Turns in a block."""


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def hashed_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """``conv_id``, ``turn``, a hash of role and text, and words, so that no text is shuffled.  Null counts as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    return conversations.select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), text, role).alias("b")).alias("content"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"))


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation from 1, a null ``turn`` first; ties are in order of content."""
    return turns.withColumn("place", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content", "words")))


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_trie(turns: DataFrame, convs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` are those of ``hashed_turns``; ``convs`` has the ``conv_id`` of
    every conversation, also of those without turns, which end at the root.
    The root is the node of no turns; without any conversation there is none.

    Nodes have ``node``, ``depth``, the smallest member as ``conv_id``, that of
    the parent as ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (nodes without children in the subtree, itself included) and
    ``saved_tokens``: words of the subtree's last turns that need not be
    processed again, once for each member but the first.
    """
    work = new_work_dir(turns.sparkSession, "trie")
    so_far = Window.partitionBy("conv_id").orderBy("place")
    own = {c: F.xxhash64(F.lit(c), "place", f"content.{c}") for c in "ab"}
    paths = _kept(in_order(turns).select("conv_id", "place", "words", *(h.alias(c) for c, h in own.items()),
                                         F.struct(*(F.bit_xor(h).over(so_far).alias(c) for c, h in own.items())).alias("node"))
                  .select("conv_id", "place", "words", "node",
                          F.struct(*(F.col(f"node.{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab")).alias("parent")), f"{work}/paths")

    turn = F.struct("place", "node", "parent", "words")
    blocks = paths.groupBy("conv_id", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    variants = _kept(blocks.groupBy(F.col("turns")[0]["parent"].alias("start"), F.element_at("turns", -1)["node"].alias("end"))
                     .agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")),
                     f"{work}/variants")
    ways = variants.groupBy("start").agg(F.count(F.lit(1)).alias("ways"))
    known = _kept(join_fact(variants, ways, "start", "ways"), f"{work}/blocks")
    single = known.select("ways", "n_convs", "conv_id", F.inline("turns"))
    columns = ["node", "parent", "place", "words", "n_convs", "conv_id"]
    refined = single.where("ways > 1").groupBy("node", "parent", "place", "words").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = convs.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0") \
        .select(_root().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"), F.lit(0).alias("place"),
                F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = single.where("ways = 1").select(columns).unionByName(refined.select(columns)).unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = _kept(nodes.join(children, "node", "left").fillna(0, ["n_children"])
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), f"{work}/nodes")

    # A conversation is the smallest member from some depth down to its end.  What it adds to the
    # subtrees of those nodes is a sum along itself; what it adds to each node above is all of it.
    leaf = (F.col("n_children") == 0).cast("long")
    from_end = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    nodes = nodes.withColumn("n_leaves", F.sum(leaf).over(from_end)).withColumn("saved_tokens", F.sum("saved").over(from_end)) \
        .withColumn("top", F.min("place").over(Window.partitionBy("conv_id")))
    nodes = _kept(nodes, f"{work}/sums")
    tops = nodes.where("place = top").select("conv_id", "top", "n_leaves", "saved_tokens")
    above = paths.join(tops, "conv_id").where("place < top").groupBy("node").agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    at_root = tops.where("top > 0").agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")) \
        .select(_root().alias("node"), "*")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("held"))
    below_top = nodes.where("place > 0")
    linked = join_fact(below_top.where("place = top"), parents, "parent", "held").drop("held") \
        .unionByName(below_top.where("place > top").withColumn("parent_conv_id", F.col("conv_id"))) \
        .unionByName(nodes.where("place = 0").withColumn("parent_conv_id", F.lit(None).cast(convs.schema["conv_id"].dataType)))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    trie = linked.join(above.unionByName(at_root), "node", "left").select(
        "node", "conv_id", F.col("place").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        plus("n_leaves", "more_leaves"), plus("saved_tokens", "more_saved"))
    last = paths.groupBy("conv_id").agg(F.max_by("node", "place").alias("node"))
    return trie, convs.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``: the SHA-256 of its ``conv_id`` values in rising order, joined by commas.

    A node may hold any share of all rows.  Ranges of its ids are joined apart,
    and one task then hashes the joined pieces in order, one at a time.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, [i for _, i in run]) for key, run in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), lambda r: r[0])]
            yield pa.record_batch({"key": pa.array([k for k, _ in rows], pa.binary()), "first": pa.array([i[0] for _, i in rows], pa.int64()),
                                   "ids": pa.array([",".join(map(str, i)) for _, i in rows], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if now != key:
                    if sha:
                        done.append((key, sha.hexdigest()))
                    key, sha = now, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            yield pa.record_batch({"key": pa.array([k for k, _ in done], pa.binary()), "digest": pa.array([d for _, d in done], pa.string())})
        if sha:
            yield pa.record_batch({"key": pa.array([key], pa.binary()), "digest": [sha.hexdigest()]})

    key = F.unhex(F.concat(*(F.lpad(F.hex(f"node.{c}"), 16, "0") for c in "ab")))
    pieces = ends.select(key.alias("key"), F.col("conv_id").cast("long").alias("id")).repartitionByRange("key", "id") \
        .sortWithinPartitions("key", "id").mapInArrow(join_ids, "key binary, first long, ids string")
    digests = pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, digest string")
    half = lambda at: F.conv(F.hex(F.substring("key", at, 8)), 16, -10).cast("long")
    return digests.select(F.struct(half(1).alias("a"), half(9).alias("b")).alias("node"), "digest")
