"""The training-data operators with their production settings over whole tables.

Each function takes a session and the folder that holds ``documents.parquet`` and the
other tables, and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.llm import (
    decontaminate, licences, line_rules, mixing, ngram_join, quality_classifier, resampling, sharding,
    simhash, token_files, toxicity, whitening,
)
from rostersync.llm.chat import format_conversations, read_conversations
from rostersync.llm.features import held_out
from rostersync.llm.tables import saved

SOURCE_WEIGHTS = [5, 2, 1]
LICENCE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SHARDS = 16


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated(5).alias("contaminated"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the samples."""
    back = read_conversations(format_conversations(turns))
    digest = lambda pieces: F.sha2(F.concat_ws("", pieces).cast("binary"), 256)
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))).alias("turns_sha256"),
        F.length(F.concat_ws("", "learned")).cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity.train_toxicity(docs, read(spark, folder, "labels"))
    return _predicted(toxicity.score_toxicity(docs, weights), 0.3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    weights = quality_classifier.train_quality(docs, read(spark, folder, "labels"))
    return _predicted(quality_classifier.score_quality(docs, weights), 0.7)


def _predicted(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def short_text_odds() -> Column:
    """Texts over 2,000 words get lower odds, so that no few long ones make up a source's share."""
    return F.least(F.lit(1.0), 2000 / F.greatest("size", F.lit(1)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, favour=short_text_odds())
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of 85 % common 4-word shingles connect."""
    return ngram_join.similar_components(
        read(spark, folder, "documents"), width=4, percent=85).drop("row_key")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return line_rules.judge_documents(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_words")


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and digest what can be read back from them.

    ``tokenizers`` is the folder of the tokenizer files, by default that in TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    return token_files.read_token_files(
        token_files.write_token_files(read(spark, folder, "documents"), tokenizer, end_id=1))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of each document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = licences.scan_licences(docs, LICENCE_PHRASES)
    starts = F.transform("phrase_hits", lambda h: h["start"].cast("long"))
    labels = lambda *hits: F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(
        *(F.transform(h, lambda x: x["label"]) for h in hits)))))
    return found.select(
        "doc_id", "n_words", F.size("phrase_hits").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrase_hits").alias("base_labels"), labels("phrase_hits", "licences").alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda h: h["sure"])), F.lit(0.0)).alias("score"))


def document_dimensions(size: str) -> dict[str, Column]:
    """Metadata that readers filter on: source, language and the text's size in powers of two."""
    return {"source": F.col("source"), "lang": F.col("lang"), "size": F.floor(F.log2(F.col(size) + 1))}


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document in an order along a Hilbert curve."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = saved(read(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")))
    placed = sharding.shard_by_curve(docs, document_dimensions("size"), SHARDS, F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the group that differences of at most 2 bits connect."""
    found = simhash.fingerprint_components(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in whitened coordinates of the four strongest components."""
    return whitening.whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the word distribution of the benchmark items."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
