import random

from barlytics.llm import quality as q
from pyspark.sql import functions as F


def texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(rng.randint(5, 80))) + "." for _ in range(n)]
    bad = [" ".join(word().upper() + "!!" for _ in range(rng.randint(5, 80))) for _ in range(n)]
    return [(k, t, int(k < n)) for k, t in enumerate(good + bad)]


def test_held_out_texts_are_ranked_and_cut(spark):
    train = spark.createDataFrame(texts(80, 1), "doc_id long, text string, label int")
    model = q.fit_preferences(q.with_features(train))
    held = spark.createDataFrame(texts(60, 2), "doc_id long, text string, label int")
    scored = q.with_features(held).select("label", model.score(F.col("features")).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.7) == (r.label == 1) for r in scored)


def test_odd_rows_get_a_score(spark):
    model = q.fit_preferences(q.with_features(spark.createDataFrame(texts(40, 1), "doc_id long, text string, label int")))
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (2, " \n", None), (3, "x" * 300_000, "c"), (3, "é", "c")],
                                "doc_id long, text string, features string")
    scores = [r[0] for r in q.with_features(odd).select(model.score(F.col("features"))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_filter_keeps_columns_and_learns_from_labels(spark):
    rows = texts(60, 3)
    docs = spark.createDataFrame([(k, t, "l") for k, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(k, y if k % 2 else None) for k, _, y in rows], "doc_id long, quality int")
    kept = q.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, _, y in rows if y}
    assert q.keep_good(docs, labels.limit(0)).count() == len(rows)
    assert q.keep_good(docs.limit(0), labels).count() == 0


def test_classes_that_differ_only_in_vocabulary_are_told_apart(spark):
    rng = random.Random(4)
    shared = [f"w{k}" for k in range(300)]
    own = [[f"{'xy'[y]}{k}" for k in range(200)] for y in (0, 1)]
    text = lambda y: " ".join(rng.choice(own[y] if rng.random() < 0.15 else shared) for _ in range(rng.randint(30, 90)))
    rows = [(k, text(k % 2)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = q.learn(docs.where("doc_id < 600"), docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    scores = [(r.score, r.doc_id % 2) for r in model.with_scores(docs.where("doc_id >= 600")).collect()]
    good, bad = ([s for s, y in scores if y == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) >= 0.9


def test_word_odds_count_documents_and_leave_unknown_words_at_zero(spark):
    rows = [("a a a b", 1), ("a c", 1), ("c", 0), (None, 0), ("B", 0), ("", 0)]
    odds = q.word_odds(spark.createDataFrame(rows, "text string, label int"))
    words = q.Words(q.pa.array(["a b c zz"]), q.ALPHANUMERIC)
    expected = [q.np.log(1.5 / 0.5), q.np.log(1.0 / 0.75), q.np.log(1.0 / 0.75), 0]
    assert q.np.allclose(odds[q._buckets(words)], expected)


def test_columns_named_like_the_score_are_kept(spark):
    rows = texts(60, 3)
    docs = spark.createDataFrame([(k, t, "mine", 5) for k, t, _ in rows], "doc_id long, text string, score string, _Score int")
    kept = q.keep_good(docs, spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, quality int"))
    assert kept.columns == docs.columns and {(r.score, r._Score) for r in kept.collect()} == {("mine", 5)}
