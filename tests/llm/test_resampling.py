import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import functions as F

from barlytics.llm import resampling

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def features(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(folded)
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return words, [crc32(r.encode()) % 10_000 for r in runs]


def ranked(docs, target, percent):
    """What the operator returns, document by document."""
    s, t = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (docs, target))
    size, aim = sum(s.values()), sum(t.values())
    rows = []
    for key, text in docs:
        words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (size + 10_000) / ((s[b] + 1) * (aim + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    place = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return sorted((*r, place.get(r[0])) for r in rows)


def test_crcs_of_ngrams_of_any_length():
    texts = ["a", "", None, "Wörter " + "x" * 5000 + " y,z", "z" * 300_000 + " end", "one two\tthree-four"]
    crcs, owner, n_words = resampling.ngram_crcs(pa.array(texts))
    got = Counter(zip(owner.tolist(), (crcs % 10_000).tolist()))
    assert got == Counter((k, b) for k, t in enumerate(texts) for b in features(t)[1])
    assert n_words.tolist() == [len(features(t)[0]) for t in texts]


def test_ranks_equal_a_plain_count(spark):
    rng = random.Random(3)
    lexicon = ["alpha", "Beta", "gamma", "Ünder", "delta9", "x", "omega"]
    text = lambda n: " ".join(rng.choice(lexicon) + rng.choice(["", "", ".", " -"]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 3, 19, 20, 21, 60, 300]))) for k in range(300)] + [(300, None), (301, "")]
    docs += [(302, docs[5][1]), (303, docs[5][1])]
    target = [(k, " ".join(["omega alpha"] * 9)) for k in range(5)] + [(9, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("clash")).repartition(5)
    aim = spark.createDataFrame(target, "item_id long, text string")
    got = resampling.with_ranks(frame, aim, percent=20).collect()
    want = ranked(docs, target, 20)
    assert sorted(map(tuple, got), key=lambda r: r[0]) == want
    assert {r.doc_id for r in resampling.draw(frame, aim, percent=20).collect()} == {r[0] for r in want if r[5]}


def test_empty_tables_and_odd_keys(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    none = docs.limit(0)
    assert resampling.with_ranks(none, docs).count() == 0
    got = resampling.with_ranks(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
