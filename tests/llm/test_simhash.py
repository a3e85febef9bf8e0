"""Fingerprints and their near pairs against plain versions."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rostersync.llm import queries, simhash
from tests.llm import brute
from tests.llm.test_whole_tables import documents, rows


def plain_fingerprint(text, width=3):
    words = brute.WORDS.findall(brute.lower(text))
    n = min(width, len(words))
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints, budget=2):
    """Smallest value that links reach, comparing all pairs."""
    keys = np.unique(np.array(prints, np.uint64))
    root = np.arange(len(keys))
    for i in range(len(keys)):
        for j in np.flatnonzero(np.bitwise_count(keys ^ keys[i]) <= budget):
            a, b = root[i], root[j]
            root[root == max(a, b)] = min(a, b)
    return dict(zip(keys.tolist(), keys[root].tolist()))


def test_whole_tables(spark, folder):
    prints = {d: plain_fingerprint(t) for d, t, _ in documents(folder)}
    group = plain_groups(list(prints.values()))
    least = {}
    for d, p in prints.items():
        least[group[p]] = min(d, least.get(group[p], d))
    want = [(d, f"{p:016x}", least[group[p]]) for d, p in prints.items()]
    assert rows(queries.fingerprint_groups(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(want, key=repr)


def clusters(n, rng):
    """Random values and many that differ from a few of them in one to four bits."""
    base = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    near = rng.choice(base[:5], 2 * n)
    for _ in range(4):
        near = near ^ np.where(rng.random(len(near)) < 0.6, np.uint64(1) << rng.integers(0, 64, len(near), dtype=np.uint64), np.uint64(0))
    return np.unique(np.concatenate([base, near, [np.uint64(0), np.uint64(3), ~np.uint64(0)]]))


def test_trie_in_memory_finds_every_near_pair():
    for seed in range(5):
        keys = clusters(400, np.random.default_rng(seed))
        root = simhash.join_trie(keys, 0, 2)
        assert dict(zip(keys.tolist(), keys[root].tolist())) == plain_groups(keys)


def test_crowded_branches_are_split_into_bounded_tasks(spark):
    keys = clusters(300, np.random.default_rng(9))
    table = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fingerprint long")
    # One branch holds two thirds of the values, so pairs of nodes go down several steps.
    links = simhash.near_links(table, task_keys=100)
    found = simhash.smallest_reachable(links).collect()
    group, want = {r.node: r.root for r in found}, plain_groups(keys)
    mine, theirs = {}, {}
    for k in keys.tolist():
        signed = k - (1 << 64) if k >> 63 else k
        mine.setdefault(group.get(signed, signed), set()).add(k)
        theirs.setdefault(want[k], set()).add(k)
    assert sorted(map(sorted, mine.values())) == sorted(map(sorted, theirs.values()))


def test_very_long_text_and_copies(spark):
    long = " ".join(f"w{i}" for i in range(150_000))
    docs = spark.createDataFrame([(3, long), (7, long + " end"), (7, long + " end"), (None, None), (9, "")], "doc_id long, text string")
    got = simhash.fingerprint_components(docs).select("doc_id", F.hex("fingerprint"), "component_id").collect()
    assert len(got) == 5 and {(r.doc_id, r.component_id) for r in got} == {(3, 3), (7, 3), (None, 9), (9, 9)}
