"""Resampling towards a target against a plain version of its rule."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np

from rostersync.llm import queries, resampling
from tests.llm import brute
from tests.llm.test_whole_tables import documents, rows


def features(text):
    words = brute.ALNUM.findall(brute.lower(text))
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def plain(docs, items):
    """[(doc_id, n_features, weight, score, rank)] of rows (doc_id, text)."""
    found = [(d, *features(t)) for d, t in docs]
    s = Counter(f for _, _, x in found for f in x)
    t = Counter(f for x in items for f in features(x)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda f: math.floor(1000 * math.log((t[f] + 1) * (big_s + 10_000) / ((s[f] + 1) * (big_t + 10_000))))
    out = []
    for d, n, x in found:
        weight = sum(map(gain, x)) // len(x) if x else 0
        h = int(hashlib.sha256(f"7:{d}".encode()).hexdigest()[:8], 16)
        out.append((d, len(x), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 20))
    drawn = sorted((-r[3], r[0]) for r in out if r[4])
    rank = {d: k for k, (_, d) in enumerate(drawn[:len(drawn) * 25 // 100], 1)}
    return [(*r[:4], rank.get(r[0])) for r in out]


def test_whole_tables(spark, folder):
    items = [r[0] for r in duckdb.sql(f"select text from '{folder}/benchmark.parquet'").fetchall()]
    want = plain([(d, t) for d, t, _ in documents(folder)], items)
    got = rows(queries.resampled_documents(spark, folder), "doc_id", "n_features", "weight", "score", "rank")
    assert got == sorted(want, key=repr)


def test_odd_lines(spark):
    texts = ["a b\n\n ,\nc\nc\nd e", "\n", "", None, "one", "Ab\r\nCd Ef\n", "a b\n" * 50_000, "x" * 100_000 + "\ny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = Counter(f for t in texts for f in features(t)[1])
    counts = resampling.count_features(docs)
    assert {i: int(n) for i, n in enumerate(counts) if n} == want
    got = resampling.weigh_documents(docs, np.arange(10_000)).collect()
    for r in got:
        n, x = features(r.text)
        assert (r.n_words, r.n_features, r.weight) == (n, len(x), sum(x) // len(x) if x else 0)


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, "x"), (2, "short", "x")],
                                 "doc_id long, text string, score string")
    got = resampling.resample(docs, docs.limit(0), percent=100, keep=["doc_id", "text", "score"]).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3] and all(isinstance(r.score, int) for r in got)
    assert resampling.resample(docs.limit(0), docs).collect() == []
