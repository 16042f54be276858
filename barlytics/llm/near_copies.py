"""Find near copies by a chosen-path join on word shingles.

Each document's set of five-word shingles has a sketch of min-hash tokens.
Sets are split again and again on sampled tokens: a set goes down every path
whose next token it holds, so sets that share much share many paths, and
others part soon.  The sets that meet at the end of a path are compared with
each other.  Runs with fresh samples repeat this until the target recall.
What is found are groups that may hold links; inside each, the shingle sets
themselves are compared.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage, new_work_dir
from .blocks import packed
from .words import Words, mix, slices

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
"""Chance to find a pair that is just similar enough; closer pairs are found more surely."""

SKETCH = 64
"""Min-hash tokens in a sketch, of one byte each."""

MEET = 500
"""Unrelated sets that may meet at the end of a path, on average at most."""

TILE = 1500
"""Sets that one task compares with each other; larger groups are compared tile by tile."""

_MARGIN = 0.2
"""How far below the needed similarity a sketch may fall, four standard errors."""


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and where each text's begin.

    A text with fewer words has one shingle of all its words, and one without
    words has none.
    """
    hashes, at = words.windows(size)
    owner = np.searchsorted(words.first, at, "right") - 1
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [_whole(words, d) for d in short.tolist()]
    hashes, owner = np.r_[hashes, np.array(whole, np.uint64)], np.r_[owner, short]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(words) + 1))


def _whole(words: Words, doc: int) -> int:
    """A hash of all words of a short text."""
    out = 0
    for h in words.hash[words.first[doc]:words.first[doc + 1]].tolist():
        out = (out * 0x9E3779B97F4A7C15 + h + 1) % (1 << 64)
    return out


def path_plan(sets: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Depth of the paths and number of runs for this many sets.

    Paths are as deep as it takes for sets with a tenth of their shingles in
    common to part.  The chance that a pair still shares a path then follows
    from the branching of shared paths, and the runs from the recall.
    """
    depth = max(1, math.ceil(math.log(max(sets, 2) / MEET) / math.log(similarity / 0.1)))
    lost = 0.0
    for _ in range(depth):
        lost = math.exp(lost - 1)
    return depth, math.ceil(math.log(1 - recall) / math.log(lost))


def paths(sketch: np.ndarray, depth: int, run: int, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Set number and path hash of every path of ``depth`` tokens that each sketch takes in a run."""
    sets, path = np.arange(len(sketch)), mix(np.full(len(sketch), run + 1, np.uint64))
    places = np.arange(sketch.shape[1], dtype=np.uint64) << np.uint64(8)
    limit = np.uint64(int((1 << 64) / (similarity * sketch.shape[1])))
    for _ in range(depth):
        down = mix(path[:, None] ^ mix(places | sketch[sets]))
        row, column = np.nonzero(down < limit)
        sets, path = sets[row], mix(down[row, column])
    return sets, path


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, from rows of ``node`` and ``hub``.

    Nodes that share a hub are connected.  The smallest label spreads through
    hubs until none changes.
    """
    pairs = cut_lineage(pairs.select("node", "hub").distinct())
    labels = pairs.select("node").distinct().withColumn("component", F.col("node"))
    while True:
        hubs = pairs.join(labels, "node").groupBy("hub").agg(F.min("component").alias("component"))
        # A label is a node too: its own label is at most as large, which halves the way.
        near = pairs.join(hubs, "hub").groupBy("node").agg(F.min("component").alias("near"))
        ahead = near.select(F.col("node").alias("near"), F.col("near").alias("ahead"))
        after = cut_lineage(near.join(ahead, "near").select("node", F.least("near", "ahead").alias("component")))
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").where("component < before").limit(1).count()
        labels = after
        if not changed:
            return labels


def _reach(alike, n: int) -> np.ndarray:
    """Component number of each of ``n`` items; ``alike(i, rest)`` tells which of ``rest`` item i is linked to."""
    label, left = np.full(n, -1), np.arange(n)
    while len(left):
        todo, left, name = [left[0]], left[1:], left[0]
        label[name] = name
        while todo and len(left):
            hit = alike(todo.pop(), left)
            label[left[hit]] = name
            todo += left[hit].tolist()
            left = left[~hit]
    return label


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                recall: float = RECALL) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least ``similarity``; a class is all that links
    connect, named by its smallest id.  ``n_links`` counts the other documents
    that a document is linked to, copies included.  Words end at ASCII white
    space and keep their case.  Texts without words are linked to none, rows
    that share an id should have one text, since only one of their texts is
    compared, and a null id is a document like any other.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = shingles(Words(part.column(1)))
                full = np.flatnonzero(np.diff(first))
                sketch = np.zeros((len(part), SKETCH), np.uint8)
                for k, seed in enumerate(seeds):
                    if len(full):
                        least = np.minimum.reduceat(mix(hashes ^ seed), first[full])
                        sketch[full, k] = mix(least).astype(np.uint8)
                both = [np.add.reduceat(mix(hashes + np.uint64(k)), first[full]) if len(full) else hashes for k in (1, 2)]
                ids = np.zeros((len(part), 2), np.uint64)
                ids[full] = np.stack(both, 1)
                yield pa.record_batch({"key": part.column(0), "same": pa.array([r.tobytes() for r in ids], pa.binary()),
                                       "sketch": pa.array([r.tobytes() for r in sketch], pa.binary()),
                                       "empty": np.diff(first) == 0})

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = cut_lineage(source.mapInArrow(sketched, "key long, same binary, sketch binary, empty boolean"))
    sets = cut_lineage(rows.where("NOT empty").groupBy("same").agg(
        F.min("key").alias("node"), F.countDistinct("key").alias("copies"), F.first("sketch").alias("sketch"))
        .where("node IS NOT NULL"))
    depth, runs = path_plan(sets.count(), similarity, recall)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sketch = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(-1, SKETCH)
                for run in range(runs):
                    sets_, path = paths(sketch, depth, run, similarity)
                    yield pa.record_batch({"path": path.view(np.int64), "node": part.column(0).take(pa.array(sets_)),
                                           "sketch": part.column(1).take(pa.array(sets_))})

    def met(table: pa.Table) -> pa.Table:
        """Hubs of the sets that are alike by their sketches, for all paths of one share."""
        path, node = table["path"].to_numpy(), table["node"].to_numpy()
        order = np.lexsort((node, path))
        path, node = path[order], node[order]
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)[order]
        need = (similarity - _MARGIN) * SKETCH
        cuts = np.flatnonzero(np.r_[True, path[1:] != path[:-1], True])
        nodes, hubs = [], []
        for a, b in zip(cuts[:-1][np.diff(cuts) > 1].tolist(), cuts[1:][np.diff(cuts) > 1].tolist()):
            mine = sketch[a:b]
            label = _reach(lambda i, rest: (mine[rest] == mine[i]).sum(1) >= need, b - a)
            nodes.append(node[a:b])
            hubs.append(node[a:b][label])
        nodes, hubs = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (nodes, hubs))
        return pa.table({"node": nodes, "hub": hubs}).filter(pa.array(nodes != hubs))

    shares = F.pmod("path", F.lit(max(1, sets.count() * runs // 20_000)))
    near = sets.select("node", "sketch").mapInArrow(walked, "path long, node long, sketch binary") \
        .groupBy(shares.alias("share")).applyInArrow(met, "node long, hub long").distinct()
    groups = components(near.select("node", "hub").unionByName(near.select(F.col("hub").alias("node"), "hub")))
    links = cut_lineage(_linked(source, groups, sets.select("node", "copies"), similarity))
    classes = components(links.select("node", "hub"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = sets.select("same", "node", "copies").join(classes, "node", "left").join(totals, "node", "left")
    return rows.join(found, "same", "left").select(
        F.col("key").alias("doc_id"), F.coalesce("component", "node", "key").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"))


def _linked(source: DataFrame, groups: DataFrame, copies: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``hub`` and ``links`` of each set in a group, by comparing the shingle sets in tiles."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    members = groups.join(sizes, "component").join(copies, "node") \
        .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pa.array([zlib.decompress(t) for t in part.column("packed").to_pylist()], pa.large_binary())
                hashes, first = shingles(Words(texts.cast(pa.large_string())))
                low = hashes.astype(np.uint32)
                yield pa.record_batch({"node": part.column("key"), "shingles": pa.array(
                    [low[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())})

    def compared(table: pa.Table) -> pa.Table:
        node, tile, weight = (table[n].to_numpy() for n in ("node", "tile", "copies"))
        sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = held[column] > 1
        column = np.unique(column[shared], return_inverse=True)[1]
        row, n = row[shared], len(sets)
        both = np.zeros((n, n), np.float32)
        for at in range(0, int(column.max()) + 1 if len(column) else 0, 4096):
            inside = (column >= at) & (column < at + 4096)
            grid = np.zeros((n, 4096), np.float32)
            grid[row[inside], column[inside] - at] = 1
            both += grid @ grid.T
        linked = both >= similarity * (size[:, None] + size - both) - 1e-3
        np.fill_diagonal(linked, False)
        one, other = table["one"][0].as_py(), table["other"][0].as_py()
        if one != other:  # pairs inside a tile are counted where that tile is alone
            linked &= tile[:, None] != tile
        label = _reach(lambda i, rest: linked[i, rest], n)
        return pa.table({"node": node, "hub": node[label], "links": (linked @ weight).astype(np.int64)})

    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = members.withColumn("with", others).withColumn("one", F.least("tile", "with")).withColumn("other", F.greatest("tile", "with"))
    texts = packed(source.where("text IS NOT NULL"), "key", "text") \
        .join(members.select(F.col("node").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    return tiled.join(texts.mapInArrow(shingled, "node long, shingles binary"), "node") \
        .groupBy("component", "one", "other").applyInArrow(compared, "node long, hub long, links long")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each class, with its own columns; repeated rows of it stay.

    The ids that go are written to the shared folder first, so that their size
    is known when Spark chooses how to join them with the texts.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "copies")
    near_copies(docs, key, text).where("doc_id != class_id").select(F.col("doc_id").alias("_gone")).distinct() \
        .write.parquet(path)
    return docs.join(spark.read.parquet(path), F.col(key) == F.col("_gone"), "left_anti")
