import hashlib
import random
import re
from collections import defaultdict
from zlib import crc32

import pytest

from barlytics.llm import prefix_trie as pt
from barlytics.llm import queries


def plain_trie(convs):
    """Nodes of a trie of turn sequences, from all prefixes of all conversations."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, inside in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(inside) - 1) * words
    rows = []
    for path, inside in members.items():
        ends = ",".join(map(str, sorted(c for c in inside if len(convs[c]) == len(path))))
        rows.append((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), children[path], leaves[path],
                     saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def in_order(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs[conv].append((role or "", text or ""))
    return convs


def test_nodes_equal_a_plain_trie(spark):
    """Made-up chats of a few phrases, so that many share their beginnings."""
    rng = random.Random(5)
    phrases = ["hello there", "yes", "", None, "tell me\tmore  please", "no"]
    rows = []
    for conv in rng.sample(range(1000), 150):
        length = rng.choice([1, 2, 4, 5, 8, 9, 13])
        rows += [(conv, k or None, rng.choice(["user", None]) if k > 6 else "user", rng.choice(phrases[:2] if k < 5 else phrases))
                 for k in range(length)]
    rows += [(c, k, "user", "same") for c in range(2000, 2100) for k in range(6)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    convs = in_order(rows) | {5000: []}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    trie, ends = pt.prefix_trie(pt.hashed_turns(table), ids)
    digests = {r.node: r.digest for r in pt.id_digests(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    got = sorted((tuple(r)[1:] + (digests.get(r.node, none),) for r in trie.collect()), key=lambda r: r[:2])
    assert got == plain_trie(convs)


@pytest.mark.parametrize("size", [0, 130])
def test_query_rebuilds_openings(spark, tmp_path, size):
    """Made-up chats; some are missing, some have fewer turns than their shared opening."""
    rng = random.Random(7)
    rows = [(c, k if k else None, rng.choice(["user", None]), rng.choice(["a b", "c", None, "d e f"]))
            for c in range(size) if rng.random() < 0.85 for k in range(rng.randint(1, 7))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    table.write.parquet(f"{tmp_path}/conversations.parquet")
    convs, rebuilt = in_order(rows), {}
    for c, turns in convs.items():
        h = crc32(str(c).encode()) % 4
        rebuilt[c] = convs.get(c - c % 20, [])[:h] + turns[h:]
    got = queries.conversation_trie(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == plain_trie(rebuilt)
