"""Clean a document table for training: stages that each read what the one before kept.

``run`` writes every stage's result as Parquet under the shared work folder and reads it
back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm import decontaminate, line_rules, mixing, ngram_join, sharding
from rostersync.llm.queries import SHARDS, SOURCE_WEIGHTS, document_dimensions, read, short_text_odds
from rostersync.session import work_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that are boilerplate in their source."""
    judged = line_rules.judge_documents(docs, keep=["doc_id"])
    return line_rules.kept_documents(docs.select(COLUMNS), judged).withColumn(
        "n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: 80 % common 5-word shingles, by links."""
    return ngram_join.one_of_each(docs.select(COLUMNS), width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items make up less than 5 % of the words, without these words."""
    found = decontaminate.find_items(docs.select(COLUMNS), read(spark, folder, "benchmark"))
    clean = decontaminate.remove_spans(found.where(~decontaminate.contaminated(5)), min_words=1)
    return clean.select(COLUMNS).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix by source weights; a document taken twice is there twice."""
    mixed = mixing.mix_sources(docs.select(COLUMNS), SOURCE_WEIGHTS, favour=short_text_odds())
    return mixed.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and slot along a Hilbert curve, each file a run of one shard."""
    placed = sharding.shard_by_curve(
        docs.select(COLUMNS), document_dimensions("n_chars"), SHARDS, F.col("doc_id"))
    files = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // SHARDS)
    return sharding.in_files(placed, SHARDS, docs.count(), files)


STAGES = [
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    out = work_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
