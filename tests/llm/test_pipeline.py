"""Stages of the corpus pipeline on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from rostersync.llm import decontaminate, sharding


def test_rare_benchmark_passages_are_cut_from_long_documents(spark, scratch):
    # Made-up benchmark items, one shorter than a window, and documents that quote them.
    item, short = " ".join(f"item{i}" for i in range(15)), "short item of five words"
    spark.createDataFrame([("a", item), ("b", short)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    own = " ".join(f"own{i}" for i in range(600))
    texts = [f"{own} {item}. {own}", f"{own} {short}", f"{own} {item} {item} {item}", own, None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    got = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    want = {0: f"{own} . {own}", 1: f"{own} ", 3: own, 4: None}
    assert got == {i: (t, None if t is None else len(t)) for i, t in want.items()}
    again = decontaminate.find_items(clean, spark.read.parquet(f"{scratch}/benchmark.parquet"))
    assert again.where("n_hit > 0").count() == 0


def test_files_end_at_shard_borders_and_are_in_order(spark, scratch):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'t' AS text", "concat('l', id % 3) AS lang",
                                        "concat('s', id % 7) AS source", "id % 50 AS n_chars")
    corpus_pipeline.shard(spark, docs, scratch).write.parquet(f"{scratch}/shards")
    files = spark.read.parquet(f"{scratch}/shards").groupBy(F.input_file_name()).agg(
        F.countDistinct("shard").alias("shards"), F.count("*").alias("n"), (F.max("slot") - F.min("slot") + 1).alias("run")).collect()
    assert sum(f.n for f in files) == 1000 and all(f.shards == 1 and f.run == f.n for f in files)
    placed = sharding.shard_by_curve(docs, {"source": F.col("source")}, 4, F.col("doc_id"))
    parts = sharding.in_files(placed, 4, 1000, 3).rdd.map(lambda r: (r.shard, r.slot)).glom().collect()
    assert len(parts) == 12 and all(p == sorted(p) and len(p) in (83, 84) for p in parts)
