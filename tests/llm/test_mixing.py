import numpy as np
import pytest

from barlytics.llm import mixing
from pyspark.sql import functions as F


def test_raking_equals_a_dense_fit(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, (4, 3))
    goals = np.array([.1, .2, .3, .4]), np.array([.5, .25, .25])
    want = tokens.astype(float)
    for _ in range(200):
        want *= (goals[0] * tokens.sum() / want.sum(1))[:, None]
        want *= goals[1] * tokens.sum() / want.sum(0)
    cells = spark.createDataFrame([(i, j, int(tokens[i, j])) for i in range(4) for j in range(3)], "a int, b int, tokens long")
    targets = {n: spark.createDataFrame([(k, float(s)) for k, s in enumerate(g)], f"{n} int, share double")
               for n, g in zip("ab", goals)}
    got = mixing.rake(cells, ["a", "b"], targets, tolerance=1e-6).collect()
    assert len(got) == 12 and all(r.fitted == pytest.approx(want[r.a, r.b], rel=1e-3) for r in got)


def test_drawn_tokens_have_the_target_shares(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise("rare").alias("source"),
        F.when(F.col("id") % 5 > 0, "en").alias("lang"), F.lit("one two three").alias("text"), F.lit(1).alias("mix"))
    shares = {"source": spark.createDataFrame([("hot", .5), ("rare", .5)], "source string, share double"),
              "lang": spark.createDataFrame([("en", .6), (None, .4)], "lang string, share double")}
    drawn = mixing.draw(docs, targets=shares)
    assert drawn.columns == docs.columns
    got = drawn.agg(F.count(F.lit(1)), F.avg((F.col("source") == "hot").cast("int")), F.avg(F.col("lang").isNull().cast("int"))).first()
    assert got[0] > 1500 and got[1] == pytest.approx(.5, abs=.05) and got[2] == pytest.approx(.4, abs=.05)
    assert drawn.exceptAll(mixing.draw(docs, targets=shares)).count() == 0


def test_a_tiny_group_does_not_shrink_the_mix(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "hot").otherwise("rare").alias("source"),
        F.lit("en").alias("lang"), F.lit("one two three " * 20).alias("text"))
    tiny = spark.createDataFrame([(-1, "new", "xx", "one two")], docs.schema)
    chances = lambda rows: {r.source: r.chance for r in mixing.with_chances(rows).groupBy("source").agg(F.max("mix.chance").alias("chance")).collect()}
    before, after = chances(docs), chances(docs.union(tiny))
    assert after["new"] == 1
    assert all(after[s] == pytest.approx(before[s], rel=.05) for s in before)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, "", "s", "en"), (2, " \n", "s", "en"), (3, "a " * 50_000, "s", None),
                                  (3, "a " * 50_000, "s", None)], "doc_id long, text string, source string, lang string")
    rows = mixing.with_chances(docs).collect()
    assert len(rows) == 5 and [r.mix.tokens for r in sorted(rows, key=lambda r: r.mix.tokens)] == [0, 0, 0, 50_000, 50_000]
    assert all(r.mix.drawn == (r.mix.tokens > 0) for r in rows)
    assert mixing.with_chances(docs.limit(0)).count() == 0
