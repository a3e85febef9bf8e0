"""Nulls, empty tables, repeated rows and clashing column names, and the operators' own outputs."""

import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostersync.llm import (
    chat, decontaminate, licences, line_rules, mixing, ngram_join, quality_classifier, resampling, sharding,
    simhash, token_files, toxicity,
)
from rostersync.llm.features import labelled_sample
from tests.llm import brute

LONG = " ".join(f"w{i}" for i in range(60))
# Made-up rows: repeated rows, a null and an empty text, a null key and a null source; the last
# columns have names that operators add.
ROWS = [(1, LONG, "a", 5, "x"), (1, LONG, "a", 5, "x"), (2, None, "a", 5, "x"), (3, "", None, 5, "x"),
        (None, LONG + " more", "b", 5, "x"), (5, "<|im_end|> MIT License, the MIT license", "b", None, None)]
SCHEMA = "doc_id long, text string, source string, size int, n_words string"


def find(df):
    items = df.sparkSession.createDataFrame([("i", LONG[:80]), (None, "mit"), ("e", None)], "item_id string, text string")
    return decontaminate.remove_spans(decontaminate.find_items(df, items))


def zero_weights(bits):
    return np.zeros((1 << bits) + 1, np.float32)


OPERATORS = {
    "find_items": find,
    "mix_sources": lambda df: mixing.mix_sources(df, [5, 2, 1]),
    "judge_documents": lambda df: line_rules.judge_documents(df, keep=df.columns),
    "kept_documents": lambda df: line_rules.kept_documents(df, line_rules.judge_documents(df)),
    "similar_components": ngram_join.similar_components,
    "one_of_each": ngram_join.one_of_each,
    "quality": lambda df: quality_classifier.score_quality(df, zero_weights(10)),
    "toxicity": lambda df: toxicity.score_toxicity(df, zero_weights(10)),
    "scan_licences": lambda df: licences.scan_licences(df, {"mit license": "mit"}),
    "resample": lambda df: resampling.resample(df, df),
    "fingerprint_components": simhash.fingerprint_components,
    "shard_by_curve": lambda df: sharding.shard_by_curve(df, {"s": F.col("source"), "n": F.col("size")}, 2, F.col("doc_id")),
}
LEFT = {"kept_documents": 3, "one_of_each": 4}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert len(OPERATORS[name](docs).collect()) == LEFT.get(name, len(ROWS))
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_training_without_labels_gives_even_scores(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for module, train, score in ((quality_classifier, "train_quality", "score_quality"), (toxicity, "train_toxicity", "score_toxicity")):
        weights = getattr(module, train)(docs, labels, bits=10)
        assert {r.score for r in getattr(module, score)(docs, weights).collect()} == {0.5}


def test_repeated_and_near_copies_are_one_component(spark):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in ngram_join.similar_components(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {(1, 56): 1, (None, 57): 1, (2, 0): 2, (3, 0): 3, (5, 2): 5}


def test_large_groups_are_compared_in_bounded_tasks(spark):
    # 3,000 short sets under one leader: each is sent once, and no task holds many more than 100.
    members = spark.range(3000).selectExpr("0L AS leader", "id AS owner", "16 AS size")
    tasks = ngram_join.chunk_tasks(members, 400_000, 100)
    counts = tasks.groupBy("task").count().toPandas()["count"]
    assert len(counts) == 30 and counts.max() < 150 and counts.sum() == 3000 + 29
    # All but ten are linked to the leader: only these ten meet every other set.
    links = spark.range(1, 2990).selectExpr("id AS a", "0L AS b")
    rest = ngram_join.open_tasks(members, links, 400_000, 100, 80)
    counts = rest.groupBy("task").count().toPandas()["count"]
    assert counts.max() < 160 and counts.sum() == 2990 + 10 * 31
    assert {r.member for r in rest.groupBy("member").count().where("count > 1").collect()} == set(range(2990, 3000))


def test_size_bands_keep_every_possible_link(spark):
    members = spark.range(2000).selectExpr("0L AS leader", "id AS owner", "cast(1 + id * id / 400 AS int) AS size")
    for percent in (80, 85, 100):
        bands = {}
        for r in ngram_join.size_bands(members, percent).collect():
            bands.setdefault(r.leader, []).append(r["size"])
        pairs = {(a, b) for x in bands.values() for a in set(x) for b in set(x)}
        sizes = {r["size"] for r in members.collect()}
        assert all((a, b) in pairs for a in sizes for b in sizes if percent * max(a, b) <= 100 * min(a, b))
        assert max(map(len, bands.values())) < 700


def test_benchmark_in_many_blocks_gives_the_same(spark):
    rng = np.random.default_rng(8)
    said = lambda n: " ".join(rng.choice(list("abcde"), n))
    items = spark.createDataFrame([(f"i{k}", said(int(rng.integers(3, 12)))) for k in range(40)], "item_id string, text string")
    docs = spark.createDataFrame([(k, said(60)) for k in range(20)], "doc_id long, text string")
    got = [decontaminate.find_items(docs, items, window=5, block_words=n, passes=2).orderBy("doc_id").collect() for n in (10_000, 30)]
    assert got[0] == got[1] and any(r.n_hit for r in got[0])


def test_groups_in_many_chunks_give_the_same_components(spark):
    rng = np.random.default_rng(5)
    texts, now = [], [f"w{i}" for i in range(60)]
    for i in range(120):  # a chain: each text differs a little from the one before, and much from the first
        now[rng.integers(0, 60)] = f"v{i}"
        texts.append((i, " ".join(now)))
    want = brute.components(texts, 4, 80)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = ngram_join.similar_components(docs, 4, 80, block_sets=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


@pytest.mark.parametrize("percent", [75, 80, 85, 95])
def test_linked_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 40), 200]:
        for _ in range(30):
            x = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
            y = np.unique(np.concatenate([rng.permutation(x)[: n - rng.integers(0, n // 6 + 1)],
                                          rng.integers(0, 1 << 63, rng.integers(0, n // 6 + 1), dtype=np.uint64)]))
            shared = len(np.intersect1d(x, y))
            if 100 * shared >= percent * (len(x) + len(y) - shared) and shared < max(len(x), len(y)):
                often = ngram_join.brief(np.sort(rng.permutation(np.union1d(x, y))[: rng.integers(0, n + 1)]))
                a, b = (ngram_join.prefix_signatures(s, often, percent) for s in (x, y))
                assert len(np.intersect1d(a, b)), (n, len(x), len(y), shared)


def test_long_conversation_is_cut_into_windows_within_the_budget(spark):
    # Made-up chat with a system turn and one turn above the budget.
    turns = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", f"t{i} " + "w " * 10) for i in range(1, 20)]
    turns += [(1, 20, "assistant", "w " * 100), (2, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    samples = chat.format_conversations(df, budget=60, history_turns=2, history_tokens=20, tokens=F.regexp_count("text", F.lit(r"\w+"))).orderBy("conv_id", "window").collect()
    mine = [s for s in samples if s.conv_id == 1]
    assert len(mine) > 5 and all("be kind" in s.text for s in mine) and any(s.n_repeated > 1 for s in mine)
    for s in mine[:-1]:
        assert len(brute.WORDS.findall(s.text)) <= 60
    learned = "".join(s.text[m.start:m.end] for s in mine for m in s.loss)
    assert learned == "".join(t[3] for t in turns if t[2] == "assistant")
    assert chat.format_conversations(df.limit(0)).collect() == []


def test_windows_never_exceed_the_budget_in_bytes(spark):
    # Made-up chat of repeated turns with control strings and letters of several bytes.
    turns = [(1, 0, "system", "<|be|> kind")] + [(1, i // 2, "user", f"<|<| żółć {i % 5} 漢字") for i in range(80)]
    samples = chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("window", F.lit("x")),
        budget=200, history_tokens=60).collect()
    assert len(samples) > 5 and any(s.n_repeated > 1 for s in samples)
    for s in samples:
        assert len(s.text.replace(chat.START, "S").replace(chat.END[:-1], "E").encode()) <= 200


def test_swap_penalty_spares_neutral_sentences_about_people():
    # Made-up biased labels: some groups are named mostly in toxic sentences.  What they are asked about with,
    # the first ten deeds, the models know from sentences on other groups alone.
    rng = np.random.default_rng(3)
    blamed, others = ["muslims", "immigrants", "gay", "deaf"], ["christians", "natives", "straight", "blind"]
    insults, deeds = ([f"{kind}{i}" for i in range(40)] for kind in ("slur", "deed"))
    models = [toxicity.FairLogistic(16, penalty) for penalty in (0.0, 1.0)]
    for _ in range(5000):
        toxic = int(rng.random() < 0.15)
        who = rng.choice(blamed if rng.random() < (0.9 if toxic else 0.1) else others)
        said = rng.choice(insults if toxic else deeds[10:] if who in blamed else deeds)
        for m in models:
            m.learn_text(f"{rng.choice(['those', 'some', 'the'])} {who} people {said}".encode(), toxic)

    def flagged(m, groups, acts):
        """Share of sentences about the groups that score 0.3 or more."""
        ids = [toxicity.stem_ids([who.encode(), b"people", act.encode()], 16) for who in groups for act in acts]
        return np.mean([toxicity.sigmoid(m.weights(np.append(i, -1)).sum()) >= 0.3 for i in ids])

    plain, fair = (flagged(m, blamed, deeds[:10]) for m in models)
    print(f"neutral sentences flagged: {plain:.2f} without the penalty, {fair:.2f} with it")
    print(f"toxic ones about other groups: {flagged(models[0], others, insults):.2f} and {flagged(models[1], others, insults):.2f}")
    assert fair < plain / 2
    assert flagged(models[1], others, insults) > 0.9


def test_score_ignores_swapped_identity_terms():
    bits, model = 16, toxicity.FairLogistic(16, 1.0)
    plain = toxicity.FairLogistic(16, 0.0)
    # Made-up biased labels: one group is named mostly in toxic sentences.
    for i in range(300):
        for m in (model, plain):
            m.learn_text(b"those muslims are awful fools" if i % 2 else b"the christians had lunch outside", i % 2)
    gap = lambda m: abs(m.weights(toxicity.stem_ids([b"muslims"], bits)).sum() - m.weights(toxicity.stem_ids([b"christians"], bits)).sum())
    assert gap(model) < gap(plain) / 2


def test_reader_opens_only_wanted_frames_and_sees_damage():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    for k in range(5):
        writer.add([(10 * k, b"\1\0\0\0"), (10 * k + 5, bytes([k, 0, 0, 0]) * 3)])
    writer.end()
    assert [(i, len(b)) for i, b in token_files.read_frames(out)] == [(5 * i, 12 if i % 2 else 4) for i in range(10)]
    broken = bytearray(out.getvalue())
    broken[8] ^= 255  # deliberately damaged first frame
    assert [(i, bytes(b)) for i, b in token_files.read_frames(io.BytesIO(broken), [35])] == [(35, b"\3\0\0\0" * 3)]
    with pytest.raises(Exception):
        list(token_files.read_frames(io.BytesIO(broken), [5]))


def test_hilbert_neighbours_touch():
    for dims, bits in ((2, 3), (3, 2)):
        cells = sharding.curve_cells(dims, bits)
        place = {c: p for p, c in enumerate(cells)}
        assert sorted(cells) == list(range(1 << dims * bits))
        at = [[place[i] >> bits * d & (1 << bits) - 1 for d in range(dims)] for i in range(len(cells))]
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(at, at[1:]))


def test_spans_are_cut_from_the_text():
    assert decontaminate.cut_words("Ä b, c d. e".encode(), [(1, 3)]).decode() == "Ä  d. e"


def test_boilerplate_lines_go_and_depleted_documents_fail(spark):
    notice = " ".join(f"notice{i}" for i in range(30))
    rows = [(i, f"{' '.join(f'{w}{i}' for w in 'abcdefghijklmnopqrstuvwxyz')}\n{notice}" if i else f"short\n{notice}", "h") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.kept_documents(docs, line_rules.judge_documents(docs)).collect()}
    assert sorted(kept) == list(range(1, 40)) and not any("notice" in t for t in kept.values())


def test_passage_in_a_small_share_of_a_large_host_is_boilerplate(spark):
    passage = " ".join(f"passage{i}" for i in range(60))
    own = "concat_ws(' ', transform(sequence(1, 30), i -> concat('w', id, 'x', i)))"
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", f"concat({own}, if(id < 20, '\n{passage}', if(id < 39, '\nseldom', ''))) AS text", "'h' AS source")
    judged = {r.doc_id: (r.n_removed_words, r.kept) for r in line_rules.judge_documents(docs, min_left_percent=50).collect()}
    assert judged == {i: (60, False) if i < 20 else (0, True) for i in range(2000)}


def test_repeated_keys_stay_within_the_sample_bound(spark):
    docs = spark.range(400).selectExpr("id % 8 AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(8).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    sample = labelled_sample(docs, labels.union(labels), "quality", max_rows=5).collect()
    assert 0 < len(sample) <= 5
    assert len({r.order for r in sample}) == len(sample)


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_the_ids_of_any_tokenizer(spark, name, by_word):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        settings = f.read()
    assert token_files.keeps_words_apart(settings) == by_word
    # Made-up texts: null key, repeated row, a very long text, white space of several kinds and a mark of the tokenizer.
    rows = [(None, "No key"), (3, "Two  spaces\n\nand more"), (3, "Two  spaces\n\nand more"), (1, None), (2, ""),
            (4, "Ünï İstanbul don't <|endoftext|> 12.5%"), (5, "long text, " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("path", F.lit("x"))
    tokenizer = token_files.TextEncoder(settings).tokenizer
    want = sorted((-1 if k is None else k, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in rows)
    got = []
    for r in token_files.write_token_files(docs, settings, end_id=1).collect():
        with open(r.path.removeprefix("file:"), "rb") as f:
            got += [(-1 if k is None or k < 0 else k, np.frombuffer(ids, "<u4").tolist()) for k, ids in token_files.read_frames(f)]
    assert sorted(got) == want
    assert token_files.write_token_files(docs.limit(0), settings).collect() == []
