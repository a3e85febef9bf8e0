"""Draw documents whose words are distributed like those of a target text set.

Every run of one or two words is a feature and falls into a hashed bucket.  A bucket's
gain is the logarithm of its share in the target over its share in all documents, a
document's weight the mean gain of its features.  Weights plus random numbers of the
Gumbel distribution, highest first, give a sample without replacement in which a document's
odds follow its weight.

Features of all documents are counted by segment.  A line break separates words, so texts
are cut into lines, equal lines of all documents are counted, and the features of each
distinct line are computed once and multiplied by how often it occurs.  Word pairs that
cross a line break are added separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rostersync.llm.batches import ALNUM, add_columns, alnum_words
from rostersync.llm.tables import saved


def line_buckets(words: list[bytes], buckets: int) -> np.ndarray:
    """Buckets of all runs of one or two words of a line, repeats included."""
    grams = [*words, *map(b" ".join, zip(words, words[1:]))]
    return np.fromiter(map(zlib.crc32, grams), np.uint32, len(grams)) % buckets


def line_ends(line: bytes) -> list[bytes]:
    """First and last word of a line; nothing if it has no word."""
    words = line.translate(ALNUM)
    return words.split(None, 1)[:1] + words.rsplit(None, 1)[-1:]


def crossing_buckets(lines: list[list[bytes]], buckets: int) -> list[int]:
    """Buckets of the word pairs that stand on both sides of a line break; no line is empty."""
    return [zlib.crc32(a[-1] + b" " + b[0]) % buckets for a, b in zip(lines, lines[1:])]


def _sums(buckets: int, found) -> callable:
    """Arrow function that adds up (buckets, times) pairs of a task: rows (bucket, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            ids, times = found(batch)
            total += np.bincount(ids, times, buckets).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def count_features(docs: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def of_lines(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = [line_buckets(alnum_words(line), buckets) for line in batch.column(0).to_pylist()]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.repeat(
            batch.column(1).to_numpy(zero_copy_only=False), [len(i) for i in ids])

    def of_breaks(batch: pa.RecordBatch) -> tuple[np.ndarray, None]:
        ids = []
        for raw in batch.column(0).to_pylist():
            ids += crossing_buckets(list(filter(None, map(line_ends, raw.split(b"\n")))), buckets)
        return np.array(ids, np.int64), None

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("t"))
    lines = texts.select(F.explode(F.split("t", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    rows = lines.select(F.col("line").cast("binary"), "n").mapInArrow(_sums(buckets, of_lines), "bucket long, n long")
    crossing = texts.where(F.contains("t", F.lit("\n"))).select(F.col("t").cast("binary")).mapInArrow(
        _sums(buckets, of_breaks), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.union(crossing).groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's smoothed share in ``target`` over that in ``corpus``, rounded down."""
    t, s = float(target.sum() + len(target)), float(corpus.sum() + len(corpus))
    return np.array([math.floor(1000 * math.log((a + 1.0) * s / ((b + 1.0) * t)))
                     for a, b in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def make(batch: dict[str, list]) -> dict[str, list]:
        gains, known = shared.value, {}

        def line(raw: bytes) -> tuple:
            words = alnum_words(raw)
            gain = int(gains[line_buckets(words, len(gains))].sum()) if words else 0
            return len(words), gain, words[:1] + words[-1:]

        n_words, weights = [], []
        for raw in batch["text"]:
            parts = (raw or b"").split(b"\n")
            for part in parts:
                if part not in known:
                    known[part] = line(part)
            found = [k for k in map(known.__getitem__, parts) if k[0]]
            n = sum(k[0] for k in found)
            total = sum(k[1] for k in found) + sum(
                int(gains[b]) for b in crossing_buckets([k[2] for k in found], len(gains)))
            n_words.append(n)
            weights.append(total // (2 * n - 1) if n else 0)
        return {"n_words": n_words, "n_features": [max(2 * n - 1, 0) for n in n_words], "weight": weights}

    return add_columns(docs, {"text": text}, make, "n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
    key: str = "doc_id", text: str = "text", target_text: str = "text", keep: list[str] | None = None,
    buckets: int = 10_000,
) -> DataFrame:
    """The columns ``keep`` (the key) of all ``docs``, how they score against ``target``, and their ``rank``.

    ``percent`` % of the documents with ``min_words`` words or more are drawn, those of the
    highest ``score``, ties by the smaller key; ``rank`` counts them from 1 and is null for
    others.  The random part of a score depends on ``seed`` and the key alone, so reruns
    agree.  Null and empty texts have no features and weight 0; a null key sorts first and
    draws like an empty one; repeated rows are ranked each, in any order; an empty target
    makes rare buckets weigh more, an empty table gives an empty result.  Columns with the
    name of an added one are replaced.
    """
    gains = bucket_gains(count_features(target, target_text, buckets), count_features(docs, text, buckets))
    keep = [key] if keep is None else keep
    weighed = weigh_documents(docs.select(*dict.fromkeys([*keep, key, text])), gains, text)
    h = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    gumbel = -1000 * F.log(-F.log((h.cast("double") + 0.5) / 2.0**32))
    added = ["n_words", "n_features", "weight", "score", "rank"]
    # Saved, as a sort reads its rows twice.
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(gumbel)).select(
        *(c for c in keep if c not in added), F.col(key).alias("__key"), *added[:-1]))
    # Sorted partitions are saved; a row's rank is its place in one plus the rows before it.
    able = F.col("n_words") >= min_words
    ordered = saved(scored.orderBy(able.desc(), F.desc("score"), "__key")).withColumns({
        "__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    parts = ordered.groupBy(F.col("__part").alias("__p")).agg(
        F.count("*").alias("rows"), F.count_if(able).alias("able")).select(
        "__p", F.coalesce(F.sum("rows").over(W.orderBy("__p").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.floor(F.sum("able").over(everything) * percent / 100).alias("__drawn"))
    place = F.col("__before") + F.col("__at") + 1
    # One row for each partition.
    return ordered.join(F.broadcast(parts), F.col("__part") == F.col("__p")).withColumn(
        "rank", F.when(place <= F.col("__drawn"), place)).select(*(c for c in keep if c not in added), *added)
