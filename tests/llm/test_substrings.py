import random

from barlytics.llm.substrings import repeated_passages


def expected(rows, window):
    first = {}
    words = lambda t: (t or "").encode().split()
    for key, text in rows:
        own = words(text)
        for k in range(len(own) - window + 1):
            run = tuple(own[k:k + window])
            first[run] = min(first.get(run, key), key)
    out = []
    for key, text in rows:
        own = words(text)
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < key:
                gone.update(range(k, k + window))
        out.append((key, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return sorted(out)


def test_removed_words_equal_a_search_of_all_windows(spark):
    rng = random.Random(6)
    passages = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(3, 30))) for _ in range(12)]
    rows = [(k, " \n".join(rng.choice(passages) for _ in range(rng.randint(0, 6)))) for k in rng.sample(range(-500, 500), 150)]
    rows += [(900, None), (901, ""), (902, "x " * 20_000), (903, "x " * 20), (904, "long" * 50_000), (905, passages[0]), (905, passages[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    for window, size in ((13, 1 << 20), (5, 3000)):
        got = repeated_passages(docs, window=window, block_bytes=size).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == expected(rows, window)
        assert all(f.source < r.doc_id and f.end_word - f.first_word >= window for r in got for f in r.factors)
    assert repeated_passages(docs.limit(0)).count() == 0
