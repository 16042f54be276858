import random
import re

from barlytics.llm import decontaminate as d
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(13, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if size and tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def rows():
    rng = random.Random(5)
    pool = ["Aa", "b7", "ç", "dd", "É", "f"]
    make = lambda n: " ".join(rng.choice(pool) + rng.choice(["", ",", "!"]) for _ in range(n))
    items = [(k, make(n)) for k, n in enumerate([20, 13, 4, 1, 0, 40])] + [(10, None), (0, "same id other text zz"), (2, "...")]
    docs = [(k, make(rng.randint(0, 60))) for k in range(40)] + [(90, None), (91, ""), (91, ""), (92, items[0][1].upper()),
            (93, "x " * 9000 + items[5][1]), (94, "word" * 5000)]
    return docs, items


def test_hits_equal_a_word_by_word_search(spark):
    docs, items = rows()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("hits", F.lit("clash"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (1 << 20, 60):
        got = d.find_benchmark_words(frame, bench, part_bytes=part_bytes) \
            .select("doc_id", "text", "hits.n_words", d.hit_words(F.col("hits")), "hits.items").collect()
        assert len(got) == len(docs)
        for _, text, n_words, n_hit, found in got:
            assert (n_words, n_hit, found) == expected(text, items)


def test_documents_or_spans_are_removed(spark):
    passage = " ".join(f"p{k}" for k in range(15))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before, {passage}! after"), (2, "clean text"), (3, None),
                                  (4, "w " * 400 + passage)], "doc_id long, text string")
    assert {r.doc_id for r in d.drop_contaminated(docs, bench).collect()} == {2, 3, 4}
    cut = {r.doc_id: r.text for r in d.cut_benchmark_words(docs, bench).collect()}
    assert cut == {1: "before, ! after", 2: "clean text", 3: None, 4: "w " * 400}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark_words(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert d.find_benchmark_words(one, bench).first().hits.n_words == 2


def test_the_set_takes_a_few_times_its_text():
    rng = random.Random(1)
    items = [(str(k), " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(400))) for k in range(500)]
    assert d.WindowSet(items).nbytes() < 8 * sum(len(text) for _, text in items)


def test_columns_named_like_the_hits_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b", "mine", 3), (2, "c", "mine", 3)], "doc_id long, text string, hits string, cut_text int")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert d.drop_contaminated(docs, bench).collect() == [(2, "c", "mine", 3)]
    assert sorted(d.cut_benchmark_words(docs, bench).collect()) == [(1, "", "mine", 3), (2, "c", "mine", 3)]
