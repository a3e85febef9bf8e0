"""The operators over whole generated tables, against plain versions of their rules."""

import os
import zlib

import duckdb
import pytest

from rostersync.llm import queries
from tests.llm import brute


def table(folder, name):
    return duckdb.sql(f"select * from '{folder}/{name}.parquet'").df()


def documents(folder):
    return [tuple(r) for r in duckdb.sql(f"select doc_id, text, source from '{folder}/documents.parquet'").fetchall()]


def rows(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=repr)


def test_benchmark_overlap(spark, folder):
    items = duckdb.sql(f"select item_id, text from '{folder}/benchmark.parquet'").fetchall()
    want = []
    for d, t, _ in documents(folder):
        n, hit, ids = brute.overlap(t, items)
        want.append((d, n, hit, len(ids), brute.sha(",".join(ids)), hit > 0 and 20 * hit >= n))
    got = rows(queries.benchmark_overlap(spark, folder),
               "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == sorted(want, key=repr)


def test_similar_documents(spark, folder):
    want = brute.components([(d, t) for d, t, _ in documents(folder)], 4, 85)
    got = rows(queries.similar_documents(spark, folder), "doc_id", "n_shingles", "component_id")
    assert got == sorted(((d, *want[d]) for d, _, _ in documents(folder)), key=repr)


def test_rule_measures(spark, folder):
    got = rows(queries.rule_verdicts(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols",
               "n_dup_lines", "n_repeat_words", "base_failed")
    want = []
    for d, t, _ in documents(folder):
        m = brute.rules(t)
        want.append((d, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]))
    assert got == sorted(want, key=repr)


def test_source_mix(spark, folder):
    got = queries.source_mix(spark, folder).toPandas()
    sizes = {}
    for d, t, s in documents(folder):
        sizes.setdefault(s, []).append(len(brute.WORDS.findall(t or "")))
    assert len(got) == sum(map(len, sizes.values()))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full, target = 1.5 * sum(map(sum, sizes.values())), set(), {}
    while True:  # full sources leave until no share is above its limit
        left = total - sum(2 * sum(sizes[s]) for s in full)
        share = left / sum(weight[s] for s in order if s not in full)
        above = {s for s in order if s not in full and share * weight[s] > 2 * sum(sizes[s]) + 1e-6}
        if not above:
            break
        full |= above
    target = {s: 2 * sum(sizes[s]) if s in full else share * weight[s] for s in order}
    source = {d: s for d, _, s in documents(folder)}
    got["source"] = [source[d] for d in got.doc_id]
    for s in order:
        mine = got[got.source.isna()] if s is None else got[got.source == s]
        assert abs(mine.target - target[s]).max() < 1e-3
        assert abs(mine.taken.sum() - target[s]) <= mine["size"].max() / 2 + 1e-3
    assert (got.taken <= 2 * got["size"]).all()
    again = queries.source_mix(spark, folder).toPandas()
    assert sorted(zip(got.doc_id, got.taken)) == sorted(zip(again.doc_id, again.taken))


def test_token_digests(spark, folder):
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, []
    for d, t, _ in sorted(documents(folder), key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = rows(queries.token_digests(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32")
    assert got == sorted(want, key=repr)


def test_licence_labels(spark, folder):
    got = rows(queries.licence_labels(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    want = []
    for d, t, _ in documents(folder):
        n, places = brute.phrase_places(t, queries.LICENCE_PHRASES)
        want.append((d, n, len(places), places[0][0] if places else None, places[-1][0] if places else None,
                     ",".join(sorted({p[1] for p in places}))))
    assert got == sorted(want, key=repr)
    for r in queries.licence_labels(spark, folder).collect():
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_shard_places(spark, folder):
    got = queries.shard_places(spark, folder).toPandas()
    texts = sorted((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _ in documents(folder))
    assert sorted(zip(got.doc_id, got["size"], got.text_crc32)) == texts
    counts = got.groupby("shard")["slot"].agg(["count", "min", "max", "nunique"])
    assert list(counts.index) == list(range(16)) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["count"]).all()
    assert (counts["nunique"] == counts["count"]).all()


def test_conversation_digests(spark, folder):
    turns = queries.read(spark, folder, "conversations")
    talks = {}
    for c, t, r, x in duckdb.sql(f"select conv_id, turn, role, text from '{folder}/conversations.parquet'").fetchall():
        talks.setdefault(c, []).append((t is not None, t or 0, r or "", x or ""))
    want = []
    for c, talk in talks.items():
        talk = [t[2:] for t in sorted(talk)]
        learned = "".join(x for r, x in talk if r == "assistant")
        want.append((c, len(talk), brute.sha("".join(f"{r}\n{x}\n" for r, x in talk)), len(learned), brute.sha(learned)))
    got = rows(queries.conversation_digests(turns), "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("name, label, threshold, least", [
    ("toxicity_scores", "toxic", 0.3, 0.93), ("quality_scores", "quality", 0.7, 0.93)])
def test_held_out_accuracy(spark, data_root, name, label, threshold, least):
    folder = os.path.join(data_root, "sf0.1")
    got = getattr(queries, name)(spark, folder).toPandas().merge(table(folder, "labels"), on="doc_id")
    assert (got.held_out == [zlib.crc32(str(d).encode()) % 4 == 2 for d in got.doc_id]).all()
    test = got[got.held_out]
    assert (test.predicted == test[label]).mean() >= least
    assert (got.predicted == (got.score >= threshold)).all() and got.score.between(0, 1).all()
