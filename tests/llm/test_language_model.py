import math
import random
from collections import Counter

import pytest

from barlytics.llm import language_model as lm


def text(rng, n):
    """Made-up text in which each word mostly decides the next."""
    letter, out = 0, []
    for _ in range(n):
        letter = (letter + 1) % 8 if rng.random() < .8 else rng.randrange(8)
        out.append("abcdefgh"[letter] * (3 if rng.random() < .05 else 1))
    return " ".join(out)


def test_scores(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, rng.randint(0, 60))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "A B\nunseen word"), (202, "A B\nunseen word"), (206, "a " * 40_000), (207, "z" * 200_000)]
    learns = lambda key: key % 4 != 1 and key < 205
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    tokens = lambda t: [*(t or "").lower().split(), None]
    seen = Counter(w for k, t in rows if learns(k) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    for size in (1 << 20, 2000):
        got = sorted(lm.score(docs, learns=learns, block_bytes=size).collect(), key=lambda r: r.doc_id)
        assert len(got) == len(rows)
        for r, (k, t) in zip(got, rows):
            own = tokens(t)
            assert (r.doc_id, r.n_tokens, r.n_known, r.train_tokens) == (k, len(own), sum(w in seen for w in own), n)
            assert r.base_score == pytest.approx(sum(math.log10((seen[w] + .5) / (n + .5 * (v + 1))) for w in own))
        held = [r for r in got if r.doc_id < 200 and not learns(r.doc_id)]
        assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_each_state_sums_to_one(spark):
    rng = random.Random(2)
    texts = [text(rng, 50) for _ in range(60)]
    model = lm.learn(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    tokens = [[*t.split(), None] for t in texts]
    seen = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    words = [*seen, "unseen"]
    assert model.root(0) > 0
    for state in set(seen) - {None}:
        total = sum(model.chance(seen[w], seen[state], pairs[state, w]) for w in words)
        assert total == pytest.approx(1)


def test_rare_pairs_count_in_a_large_corpus(spark):
    filler = "x y " * 100_000
    docs = spark.createDataFrame([(k, filler) for k in range(10)] + [(k, "red fox") for k in (20, 21)]
                                 + [(k, "blue owl") for k in (22, 23)] + [(30, "red fox"), (31, "red owl")],
                                 "doc_id long, text string")
    for size in (1 << 23, 1 << 19):
        got = {r.doc_id: r.score for r in lm.score(docs, learns=lambda key: key < 30, block_bytes=size).collect()}
        assert got[30] > got[31] + 2


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.n_known for r in lm.score(docs, learns=lambda key: False).collect()} == {0}
    assert lm.score(docs.limit(0)).count() == 0
