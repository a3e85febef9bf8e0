"""Quality rules for documents, with line frequencies across documents.

Base rules look at one text.  The line rule looks at all: a line that stands in many
different texts of a host (menus, notices, footers) is boilerplate there.  Such lines
are removed, and a document left with too few of its words is rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rostersync.llm.batches import LOWER, add_columns
from rostersync.llm.tables import join_narrow, saved

_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))  # white space, UTF-8 continuation
_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "row_key long, text_key long, lines array<struct<hash:long,words:int>>")


def signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def repeated_words(words: list[bytes], width: int) -> int:
    """Words inside ``width``-word windows that the text has twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.uint64, len(words))
    ids = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + ids[k:k + n]
    _, group, count = np.unique(h, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[group] > 1)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + width, -1)
    return int((np.cumsum(cover) > 0).sum())


def line_key(line: bytes) -> int:
    """Hash of a line in lower case with single spaces."""
    return signed(xxh64_intdigest(b" ".join(line.translate(LOWER).split())))


def row_key(key: object, host: object, text: bytes | None) -> int:
    """Hash of what identifies a row; equal rows share it."""
    return signed(xxh64_intdigest(repr((key, host, xxh64_intdigest(text or b""))).encode()))


def measure(batch: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {f.split()[0]: [] for f in _MEASURES.split(", ")}
    for raw, host, key in zip(batch["text"], batch["host"], batch["key"]):
        raw = raw or b""
        words = raw.split()
        rows = [(x, len(x.split())) for x in raw.split(b"\n")]
        rows = [(x, n) for x, n in rows if n]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(raw.translate(None, _NOT_LETTERS)))
        out["n_symbols"].append(len(raw) - len(raw.translate(None, _SYMBOLS)))
        out["n_dup_lines"].append(len(rows) - len({x for x, _ in rows}))
        out["n_repeat_words"].append(repeated_words(words, 8))
        out["text_key"].append(signed(xxh64_intdigest(raw)))
        out["row_key"].append(row_key(key, host, raw))
        out["lines"].append([{"hash": line_key(x), "words": n} for x, n in rows])
    return out


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
    keep: list[str] | None = None, min_words: int = 20, max_repeat_percent: int = 30,
    min_texts: int = 20, min_left_percent: int = 30,
) -> DataFrame:
    """Columns ``keep`` (default ``key``) of every document with its measures and verdict.

    A line is boilerplate in a host if at least ``min_texts`` different texts of the host
    have it, however many texts the host has; copies of a text count once.
    ``boilerplate`` lists the hashes (:func:`line_key`) of such lines in the document,
    ``n_removed_words`` their words.  A document passes if the base rules hold
    (``min_words``, words in repeated 8-word windows) and at least ``min_left_percent`` %
    of its words are left.

    Null and empty texts have no words and fail.  Null hosts form one host.  Rows equal
    in key, host and text get the same verdict.  An empty table gives an empty result.
    """
    keep = keep or [key]
    measured = saved(
        add_columns(docs.select(*dict.fromkeys([*keep, key, host, text])),
                    {"text": text, "host": host, "key": key}, measure, _MEASURES)
        .select(*keep, F.col(host).alias("__host"), *(f.split()[0] for f in _MEASURES.split(", "))))
    texts = measured.select("__host", "text_key", "lines").where(F.size("lines") > 0)
    lines = texts.select("__host", "text_key", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    often = (
        lines.groupBy("__host", "hash", "text_key").agg(F.lit(1).alias("one"))
        .groupBy("__host", "hash").agg(F.count("one").alias("n")).where(F.col("n") >= min_texts)
        .select(F.col("__host").alias("h"), F.col("hash").alias("line"))
    )
    hit = join_narrow(
        measured.select("__host", "row_key", F.explode(F.array_distinct("lines")).alias("l")),
        often, F.col("__host").eqNullSafe(F.col("h")) & (F.col("l.hash") == F.col("line")))
    removed = hit.groupBy("row_key").agg(F.collect_set("line").alias("boilerplate"))
    removed = removed.withColumnRenamed("row_key", "r")
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        measured.join(removed, F.col("row_key") == F.col("r"), "left")
        .withColumn("boilerplate", F.coalesce("boilerplate", F.array().cast("array<bigint>")))
        .withColumn("n_removed_words", F.expr(
            "aggregate(filter(lines, l -> array_contains(boilerplate, l.hash)), 0L, (n, l) -> n + l.words)"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (
            100 * (F.col("n_words") - F.col("n_removed_words")) >= min_left_percent * F.col("n_words")))
        .drop("__host", "lines", "r", "text_key")
    )


def kept_documents(
    docs: DataFrame, judged: DataFrame, text: str = "text", host: str = "source", key: str = "doc_id",
) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, without their boilerplate lines."""
    verdicts = judged.where("kept").groupBy(F.col("row_key").alias("__row")).agg(
        F.first("boilerplate").alias("boilerplate"))

    def identify(batch: dict[str, list]) -> dict[str, list]:
        return {"__key": [row_key(k, h, t) for k, h, t in zip(batch["key"], batch["host"], batch["text"])]}

    def cut(batch: dict[str, list]) -> dict[str, list]:
        return {"__text": [
            None if not gone else b"\n".join(
                x for x in raw.split(b"\n") if not x.strip() or line_key(x) not in gone).decode("utf-8", "replace")
            for raw, gone in zip(batch["text"], map(set, batch["gone"]))]}

    keyed = add_columns(docs, {"text": text, "host": host, "key": key}, identify, "__key long")
    kept = keyed.join(verdicts, F.col("__key") == F.col("__row"))
    shorter = add_columns(kept, {"text": text, "gone": "boilerplate"}, cut, "__text string")
    return shorter.withColumn(text, F.coalesce("__text", text)).select(docs.columns)
