"""Hashed word n-grams of texts, and the labelled sample that classifiers learn from."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm.batches import LOWER

_TOKENS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]+")


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words and runs of other marks."""
    return _TOKENS.findall(text.translate(LOWER))


def ngram_ids(words: list[bytes], bits: int, pairs: bool = True) -> np.ndarray:
    """Distinct hashed 1-grams, and 2-grams if ``pairs``, as ids below 2**bits.

    In 2-grams a word equal to the one before it counts as one and the same mark, so that
    stuttering text looks alike whatever word it repeats.
    """
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    ids = [one]
    if pairs and len(one) > 1:
        after = np.where(one[1:] == one[:-1], np.uint64(7), one[1:])
        before = np.where(after == 7, np.uint64(7), one[:-1])
        ids.append(before * np.uint64(0x9E3779B1) + after + np.uint64(1))
    mixed = np.concatenate(ids) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed >> np.uint64(64 - bits)).astype(np.int64)


def stem_ids(words: list[bytes], bits: int, stems: tuple[int, ...] = (5, 7, 9)) -> np.ndarray:
    """Distinct hashed words and word beginnings of some lengths in bytes, as ids below 2**bits.

    Beginnings let inflected and compound forms of a word share what is learned about it.
    """
    distinct = set(words)
    grams = distinct.union(*({b"%d:" % n + w[:n] for w in distinct if len(w) > n} for n in stems))
    return ngram_ids(list(grams), bits, pairs=False)


def held_out(key: Column) -> Column:
    """True for the quarter of keys that is kept for measuring a classifier."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(text, label) of up to ``max_rows`` labelled documents that aren't held out.

    The choice depends on the key's hash alone.  Rows without a key, label or text are left out.
    Of several texts under one key, the smallest is taken, so a repeated key can't exceed the bound.
    """
    chosen = (
        labels.where(~held_out(F.col(key)) & F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("k"), "label").limit(max_rows)
    )
    # At most max_rows pairs of numbers are broadcast.
    texts = docs.join(F.broadcast(chosen), F.col(key) == F.col("k")).where(F.col(text).isNotNull())
    return texts.groupBy("k", "label").agg(F.min(F.col(text).cast("binary")).alias("text")).select(
        "text", "label", F.xxhash64("k").alias("order"))
