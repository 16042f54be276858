import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm import near_vectors as nv


def brute_force(rows, cosine=0.9):
    """Links and components from all pairs."""
    good = [k for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {k: {k} for k in range(len(rows))}
    for a in good:
        for b in good:
            u, v = (np.array(rows[k][1], float) for k in (a, b))
            if len(u) == len(v) and u @ v / np.sqrt(u @ u) / np.sqrt(v @ v) >= cosine:
                near[a].add(b)
    label, out = {}, []
    for k in range(len(rows)):
        if k not in label:
            todo, seen = [k], {k}
            while todo:
                new = near[todo.pop()] - seen
                seen |= new
                todo += new
            label |= dict.fromkeys(seen, min(rows[i][0] for i in seen))
        out.append((rows[k][0], len(near[k]) - 1, label[k], rows[k][0] == label[k]))
    return sorted(out)


def clustered(rng, n, size):
    """Loose vectors, tight and wide groups, and chains of neighbours."""
    out = list(rng.normal(size=(n, size)))
    for spread in (0.01, 0.1, 0.3, 0.45):
        out += list(rng.normal(size=size) + spread * rng.normal(size=(n // 4, size)))
    step, at = rng.normal(size=size), rng.normal(size=size)
    return out + [at + 0.2 * k * step for k in range(n // 10)]


@pytest.mark.parametrize("size", [3, 24])
def test_links_equal_all_pairs(spark, size):
    rng = np.random.default_rng(size)
    vectors = [v.tolist() for v in clustered(rng, 120, size)]
    vectors += vectors[:5] * 8 + [(np.array(v) * 3).tolist() for v in vectors[:4]]
    vectors += [None, [], [0.0] * size, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] * size, [1.0], [2.0], [-1.0]]
    rows = [(int(k), v) for k, v in zip(rng.permutation(len(vectors)), vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("links", F.lit("clash"))
    for tile in (50, nv.TILE):
        assert sorted(map(tuple, nv.near_vectors(table, tile=tile).collect())) == brute_force(rows)


def test_tree_covers_its_points():
    points = nv._unit(np.array(clustered(np.random.default_rng(1), 400, 5)))
    order, nodes = nv.cover_tree(points)
    assert sorted(order) == list(range(len(points)))
    points = points[order]
    for node in nodes:
        inside = points[node["centre"]:node["end"]]
        assert np.sqrt(np.maximum(0, 2 - 2 * inside @ inside[0])).max() <= node["radius"] + 1e-7
        below = nodes[node["child"]:node["child"] + node["children"]]
        assert not len(below) or [below[0]["centre"], *below["end"]] == [*below["centre"], node["end"]]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nv.near_vectors(table.limit(0)).count() == 0
    assert list(map(tuple, nv.near_vectors(table).collect())) == [(1, 0, 1, True)]


@pytest.mark.parametrize("small", [2, 5, 64])
def test_traversal_of_deep_trees_equals_all_pairs(monkeypatch, small):
    monkeypatch.setattr(nv, "SMALL", small)
    for size in (3, 24):
        points = nv._unit(np.array(clustered(np.random.default_rng(size), 400, size)))
        half, weights = len(points) // 2, np.arange(len(points)) % 3 + 1
        trees = []
        for part in (np.arange(half), np.arange(half, len(points))):
            order, nodes = nv.cover_tree(points[part])
            trees.append((part[order], (points[part[order]], nodes)))
        order = np.concatenate([t[0] for t in trees])
        near = points[order] @ points[order].T >= 0.9
        (_, a), (_, b) = trees
        links = nv.Links(len(points))
        nv.traverse(a, b, weights[order], 0.9, links)
        across = near.copy()
        across[:half, :half] = across[half:, half:] = False
        assert (links.count == across @ weights[order]).all()
        inside = nv.Links(half)
        nv.traverse(a, a, weights[order[:half]], 0.9, inside)
        assert (inside.count == near[:half, :half] @ weights[order[:half]] - weights[order[:half]]).all()
        links.join(*np.nonzero(near))
        assert (links.label[near.nonzero()[0]] == links.label[near.nonzero()[1]]).all()
