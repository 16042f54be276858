"""Find near duplicates among embeddings by a dual traversal of cover trees.

A cover tree nests its points in levels: a node's points lie within a radius
of its centre, and its children cover them with half that radius.  Two trees
are traversed together, from pairs of nodes to pairs of their children.  The
distance of two centres and the two radii bound the distance of all points
below: a pair of nodes is dropped when no points can be near enough, counted
whole when all must be, and opened otherwise.  So the pairs found are exact.

Vectors are dealt to cells by their nearest centre, cells are cut into tiles
of bounded size with a tree each, and tiles that the same bound cannot part
are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from ..session import cut_lineage
from .busy_keys import join_fact
from .near_copies import components

COSINE = 0.9

TILE = 8192
"""Vectors in a tree."""

MOST_CELLS = 4096
"""With more vectors, tiles grow instead, so what is known of all cells stays small."""

SAMPLE = 20_000
"""Vectors from which the centres of the cells are chosen."""

STRIP = 512
"""Nodes compared with those of the other tree at once."""

SMALL = 64
"""A ball with fewer points is kept as single points, which are compared faster than nodes are opened."""

_SLACK = 1e-9
"""Rounding of distances; pairs closer than this to a bound are opened."""

_NODE = np.dtype([("centre", "i4"), ("end", "i4"), ("radius", "f8"), ("child", "i4"), ("children", "i4")])


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the unit vectors ``points`` and the nodes of their tree, the root first.

    A node's points are those from its ``centre`` to its ``end`` in that order,
    and its children lie side by side.
    """
    nodes, order = [], []

    def nets(members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Split ``members`` into balls of ``radius``, each led by its centre."""
        balls, bound = [], 1 - radius * radius / 2
        while len(members):
            near = points[members[:STRIP]] @ points[members].T >= bound
            free = np.ones(len(members), bool)
            for k in range(len(near)):
                if free[k]:
                    mine = near[k] & free
                    mine[k] = False
                    balls.append(np.r_[members[k], members[mine]])
                    free &= ~mine
                    free[k] = False
            members = members[free]
        return balls

    todo = [(np.arange(len(points)), 2.0, 0)]
    nodes = [None]
    starts = {0: 0}
    while todo:
        members, radius, at = todo.pop()
        apart = np.sqrt(np.maximum(0, 2 - 2 * points[members] @ points[members[0]]))
        start, reach, balls = starts.pop(at), float(apart.max()) if len(members) > 1 else 0.0, []
        while len(members) > 1 and radius > 1e-6 and len(balls) < 2:
            radius /= 2
            if reach >= radius:
                balls = nets(members, radius)
        if len(balls) < 2:  # one point, or points that rounding cannot tell apart
            balls = [members[k:k + 1] for k in range(len(members))] if len(members) > 1 else []
        below = sum(1 if len(ball) >= SMALL else len(ball) for ball in balls)
        nodes[at] = (start, start + len(members), reach, len(nodes), below)
        if not balls:
            order.append((start, members[0]))
        for ball in (part for ball in balls for part in ([ball] if len(ball) >= SMALL else ball[:, None])):
            starts[len(nodes)] = start
            todo.append((ball, radius, len(nodes)))
            nodes.append(None)
            start += len(ball)
    return np.array([m for _, m in sorted(order)]), np.array(nodes, _NODE)


class Links:
    """Counts links of points and joins linked points into groups."""

    def __init__(self, size: int):
        self.count, self.label = np.zeros(size, np.int64), np.arange(size)

    def join(self, one: np.ndarray, other: np.ndarray) -> None:
        """Put each point of ``one`` into the group of its partner in ``other``."""
        one, other = np.broadcast_arrays(one, other)
        while True:
            a, b = self.label[one], self.label[other]
            apart = a != b
            if not apart.any():
                return
            one, other = one[apart], other[apart]
            self.label[np.maximum(a, b)[apart]] = np.minimum(a, b)[apart]
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


def traverse(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], weights: np.ndarray, cosine: float,
             links: Links) -> None:
    """Count and join all links between two trees of ordered points and nodes.

    ``weights`` and ``links`` hold the points of the first tree, then those of
    the second.  For a tree with itself, pass it twice with one set of weights.
    """
    (points, nodes), (others, partners) = a, b
    same, near = a is b, math.sqrt(2 - 2 * cosine)
    shift = 0 if same else len(points)
    upto = np.r_[0, np.cumsum(weights)]
    total = lambda lo, hi: upto[hi] - upto[lo]

    def meet(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decide pairs of nodes by their bounds, and return those left open."""
        left, right = nodes[rows], partners[columns]
        dots = points[left["centre"]] @ others[right["centre"]].T
        if left["radius"].any() or right["radius"].any():
            i, j = np.nonzero(dots >= 1 - np.minimum(2, left["radius"][:, None] + right["radius"] + near + _SLACK) ** 2 / 2 - _SLACK)
        else:
            i, j = np.nonzero(dots >= cosine - _SLACK)
        dot, reach = dots[i, j], left["radius"][i] + right["radius"][j]
        one_each = (left["end"] - left["centre"])[i] + (right["end"] - right["centre"])[j] == 2
        linked = np.where(one_each, dot >= cosine, np.sqrt(np.maximum(0, 2 - 2 * dot)) + reach < near - _SLACK)
        pairs = linked & one_each
        x, y = left["centre"][i[pairs]], right["centre"][j[pairs]] + shift
        np.add.at(links.count, x, weights[y])
        if not same:
            np.add.at(links.count, y, weights[x])
        links.join(x, y)
        for k in np.flatnonzero(linked & ~one_each):
            (lo, hi), (low, high) = ((n["centre"], n["end"]) for n in (left[i[k]], right[j[k]]))
            links.count[lo:hi] += total(low + shift, high + shift)
            if not same:
                links.count[low + shift:high + shift] += total(lo, hi)
            links.join(np.arange(lo, hi), low + shift)
            links.join(np.arange(low, high) + shift, lo)
        left_open = ~linked & ~one_each
        return rows[i[left_open]], columns[j[left_open]]

    def opened(tree: np.ndarray, parents: np.ndarray, met: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The children of each parent, with all nodes that it is open with."""
        order = np.argsort(parents, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(parents[order])) + 1) if len(order) else ():
            node = tree[parents[part[0]]]
            yield np.arange(node["child"], node["child"] + node["children"]), met[part]

    root = np.zeros(1, np.int64)
    todo = [(root, root)]
    while todo:
        rows, columns = todo.pop()
        for k in range(0, len(rows), STRIP):
            one, other = meet(rows[k:k + STRIP], columns)
            wider = (nodes["children"][one] > 0) & (nodes["radius"][one] > partners["radius"][other]) | (partners["children"][other] == 0)
            todo += opened(nodes, one[wider], other[wider])
            todo += [(met, below) for below, met in opened(partners, other[~wider], one[~wider])]
    if same:
        links.count -= weights


def _centres(points: np.ndarray, cells: int) -> np.ndarray:
    """``cells`` of the points, each the farthest from all before it."""
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < min(cells, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def _links(vectors: DataFrame, kind: str, cosine: float, tile: int) -> DataFrame:
    """``node``, ``hub`` and ``links`` of every linked vector, from distinct vectors of one length."""
    read = lambda column: _unit(np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1))
    total = vectors.count()
    cells = min(MOST_CELLS, -(-total // tile))
    tile = max(tile, -(-total // MOST_CELLS))
    sample = vectors.select("vector").sample(min(1.0, 1.2 * SAMPLE / total), 7).limit(SAMPLE) if total > SAMPLE else vectors.select("vector")
    centres = _centres(read(sample.toArrow()["vector"]), cells)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dots = read(batch.column("vector")) @ centres.T
            yield pa.record_batch([*batch.columns, pa.array(dots.argmax(1), pa.int32()), pa.array(dots.max(1))],
                                  names=[*batch.schema.names, "cell", "dot"])

    placed = vectors.mapInArrow(dealt, "node long, copies long, vector binary, cell int, dot double")
    sizes = sorted(placed.groupBy("cell").agg(F.count(F.lit(1)), F.min("dot")).collect())
    parts = np.array([-(-n // tile) for _, n, _ in sizes])
    radius = np.sqrt(np.maximum(0, [2 - 2 * dot for *_, dot in sizes]))
    used = centres[[cell for cell, *_ in sizes]]
    apart = np.sqrt(np.maximum(0, 2 - 2 * used @ used.T))
    meet = apart <= radius[:, None] + radius + math.sqrt(2 - 2 * cosine) + _SLACK
    first = np.cumsum(np.r_[0, parts])
    tiles_of = lambda cell: [t for c in np.flatnonzero(meet[cell]) for t in range(first[c], first[c + 1])]
    plan = vectors.sparkSession.createDataFrame(
        [(cell, int(first[k]), int(parts[k]), [int(t) for t in tiles_of(k)]) for k, (cell, *_) in enumerate(sizes)],
        "cell int, first int, parts int, others array<int>")

    def grown(group: tuple, table: pa.Table) -> pa.Table:
        order, nodes = cover_tree(read(table["vector"]))
        table = table.take(pa.array(order))
        return pa.table({"tile": [group[0]], "others": table["others"].slice(0, 1), "tree": [nodes.tobytes()],
                         **{n: [table[n].to_numpy().tobytes()] for n in ("node", "copies")},
                         "vectors": [b"".join(table["vector"].to_pylist())]})

    trees = placed.join(F.broadcast(plan), "cell") \
        .select("node", "copies", "vector", "others", (F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int").alias("tile")) \
        .groupBy("tile").applyInArrow(grown, "tile int, others array<int>, tree binary, node binary, copies binary, vectors binary")

    def compared(table: pa.Table) -> pa.Table:
        trees, ids, copies = [], [], []
        for row in table.to_pylist():
            ids.append(np.frombuffer(row["node"], np.int64))
            copies.append(np.frombuffer(row["copies"], np.int64))
            trees.append((_unit(np.frombuffer(row["vectors"], kind).reshape(len(ids[-1]), -1)), np.frombuffer(row["tree"], _NODE)))
        ids, copies = np.concatenate(ids), np.concatenate(copies)
        links = Links(len(ids))
        traverse(trees[0], trees[-1], copies, cosine, links)
        found = np.flatnonzero(links.count)
        return pa.table({"node": ids[found], "hub": ids[links.label[found]], "links": links.count[found]})

    return trees.withColumn("other", F.explode("others")) \
        .select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tree", "node", "copies", "vectors") \
        .groupBy("low", "high").applyInArrow(compared, "node long, hub long, links long")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine is at least ``cosine``; a
    component is all that links connect, named by its smallest key, and that
    vector is kept.  Equal vectors are linked too, also rows that repeat a key.
    A vector that is null, empty or zero, or that holds a null, NaN or
    infinite number, is linked to none, and so are vectors of different
    lengths with each other.  A null key is a vector like any other.
    """
    kind = "<f8" if isinstance(vectors.schema[vector].dataType.elementType, DoubleType) else "<f4"

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v or [], kind) if not v or None not in v else np.zeros(0, kind) for v in batch.column(1).to_pylist()]
            good = [bool(len(v)) and bool(np.isfinite(v).all() and v.any()) for v in rows]
            yield pa.record_batch({"key": batch.column(0), "vector": pa.array(
                [(v + 0).tobytes() if ok else None for v, ok in zip(rows, good)], pa.binary())})

    same = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit("vector"), "vector").alias("b"))
    rows = cut_lineage(vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
                       .mapInArrow(flat, "key long, vector binary").withColumn("same", F.when(F.col("vector").isNotNull(), same)))
    distinct = cut_lineage(rows.where("vector IS NOT NULL").groupBy("same").agg(
        F.min("key").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    lengths = [r[0] for r in distinct.select(F.octet_length("vector")).distinct().collect()]
    links = None
    for length in lengths:
        some = _links(distinct.where((F.octet_length("vector") == length) & F.col("node").isNotNull()).select("node", "copies", "vector"),
                      kind, cosine, tile)
        links = some if links is None else links.unionByName(some)
    alone = rows.where("vector IS NULL").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    if links is not None:
        links = cut_lineage(links)
        classes = components(links.select("node", "hub"))
        totals = links.groupBy("node").agg(F.sum("links").alias("links"))
        facts = distinct.select("same", "node", "copies").join(classes, "node", "left").join(totals, "node", "left")
        alone = alone.unionByName(join_fact(rows.where("vector IS NOT NULL"), facts, "same", "copies").select(
            "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id")))
    return alone.select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
