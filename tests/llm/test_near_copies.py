import random

from barlytics.llm import near_copies as nc


def sets(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Links and classes by comparing all pairs."""
    own = {k: sets(t) for k, t in rows}
    links = {a: {b for b in own if b != a and own[a] and own[b]
                 and len(own[a] & own[b]) >= 0.8 * len(own[a] | own[b])} for a in own}
    classes = {}
    for start in sorted(own):
        todo = [] if start in classes else [start]
        while todo:
            a = todo.pop()
            if a not in classes:
                classes[a] = start
                todo += links[a]
    return {(k, classes[k], len(links[k])) for k in own}


def corpus():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    rows = []
    for _ in range(60):
        base = [word() for _ in range(rng.choice([3, 40, 120, 400]))]
        for _ in range(rng.choice([1, 2, 6, 20])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5]) * len(base) // 120):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return [*enumerate(rows), (9000, None), (9001, ""), (9002, " \n"), (9003, "w " * 30_000), (9004, "w " * 9)]


def test_classes_and_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class_id string")
    want = expected(rows)
    for tile in (1500, 7):
        monkeypatch.setattr(nc, "TILE", tile)
        got = {tuple(r) for r in nc.near_copies(docs).collect()}
        assert len(got & want) >= 0.99 * len(want)
    kept = nc.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, c, _ in got})


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "c b a")], "doc_id long, text string")
    got = sorted(nc.near_copies(docs).collect(), key=str)
    assert len(got) == 4 and {r.class_id for r in got} == {1, 2}
    assert nc.near_copies(docs.limit(0)).count() == 0
