import random
import re
import struct

import xxhash
from barlytics.llm import fingerprints as fp
from pyspark.sql import functions as F


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_likeness_follows_shared_passages(spark):
    rng = random.Random(1)
    rows = []
    for size in (15, 60, 400, 3000):
        for _ in range(10):
            text, other = prose(rng, size), prose(rng, size)
            half = len(text) // 2
            rows.append((text, text[:half] + other[:half], other))
    docs = spark.createDataFrame(rows, "a string, b string, c string")
    near = lambda x, y: fp.likeness(fp.fingerprint(F.col(x)), fp.fingerprint(F.col(y)))
    for same, half, far in docs.select(near("a", "a"), near("a", "b"), near("a", "c")).collect():
        assert same == 1 and 0.1 < half < 0.65 and far < 0.1 < half


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", " ", "a", "word " * 50_000, "x" * 300_000, "日本語の文", "a b"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in docs.select(fp.fingerprint(F.col("text"))).collect()]
    assert all(got) and got[0] == got[1] and len(set(got)) == len(texts) - 1


def test_each_row_beside_the_next(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-10_000, 10_000), 400)
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    want = dict(zip(sorted(ids), [*sorted(ids)[1:], min(ids)]))
    for size in (1 << 20, 200):
        got = fp.beside_next(docs, "doc_id", ["doc_id", "text"], block_bytes=size).collect()
        assert {r.doc_id: r.next.doc_id for r in got} == want and len(got) == 400
        assert all(r.next.text == f"text {r.next.doc_id}" for r in got)
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(str(r.next.doc_id) for r in fp.beside_next(odd, "doc_id", ["doc_id"]).collect()) == ["1", "1", "2", "None"]
    assert fp.beside_next(docs.limit(0), "doc_id", ["text"]).count() == 0


def plain_anchors(text):
    """Closed syncmers by comparing the hashes of every candidate's inner runs, unit by unit."""
    units = re.findall(fp.UNIT, text)
    h = [xxh(u) for u in units]
    four = lambda k: xxh2(xxh2(h[k], h[k + 1]), xxh2(h[k + 2], h[k + 3]))
    found = []
    for k in range(len(units) - 5):
        inner = [four(k + j) for j in range(3)]
        if min(inner) in (inner[0], inner[2]):
            found.append((xxh2(inner[0], inner[2]) & 0xFFFFFFFF, k))
    return found


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def xxh(text):
    return signed(xxhash.xxh64_intdigest(text.encode(), 42))


def xxh2(one, other):
    """Spark hashes several columns in turn, each with the last hash as its seed."""
    eight = lambda v, seed: signed(xxhash.xxh64_intdigest(struct.pack("<q", v), seed % (1 << 64)))
    return eight(other, eight(one, 42))


def test_anchors_equal_a_search_of_every_candidate(spark):
    rng = random.Random(6)
    texts = ["", "a", "Strengths", "日本語の文をここに置く。", "x" * 300, *(prose(rng, n) for n in (3, 8, 50, 400))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, units, anchors in docs.select("text", fp.units(F.col("text")), fp.anchors(F.col("text"))).collect():
        assert "".join(units) == text and [(a.hash, a.at) for a in anchors] == plain_anchors(text)


def test_near_copies_of_any_length_are_alike(spark):
    """A few words more or less never change the kind of unit."""
    rng = random.Random(8)
    rows = [(t, " ".join(t.split()[3:])) for t in (prose(rng, n) for n in range(40, 400, 12))]
    docs = spark.createDataFrame(rows, "a string, b string")
    near = fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b")))
    assert all(r[0] > 0.8 for r in docs.select(near).collect())


def test_a_shared_passage_is_found_and_placed(spark):
    rng = random.Random(9)
    passage, parts = prose(rng, 200), [prose(rng, n) for n in (9000, 11000, 15000, 5000)]
    docs = spark.createDataFrame([(1, f"{parts[0]} {passage} {parts[1]}"), (2, f"{parts[2]} {passage} {parts[3]}")], "doc int, text string")
    placed = docs.select("doc", F.inline(fp.anchors(F.col("text"))))
    one, other = (placed.where(F.col("doc") == d).select("hash", F.col("at").alias(f"at{d}")) for d in (1, 2))
    runs = one.join(other, "hash").groupBy(F.col("at2") - F.col("at1")).agg(F.count("*").alias("n"), F.min("at1").alias("start"), F.max("at1").alias("end"))
    best = runs.orderBy(F.desc("n")).first()
    found = docs.where("doc = 1").select(F.array_join(F.slice(fp.units(F.col("text")), best.start + 1, best.end - best.start + 6), "")).first()[0]
    assert found in f" {passage} " and len(found) > 0.95 * len(passage)
    near = [r[0] for r in docs.select(fp.fingerprint(F.col("text"))).collect()]
    assert set(near[0].split(".")) & set(near[1].split("."))
