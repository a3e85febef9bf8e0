"""Find and remove benchmark passages in training text.

The benchmark items become a generalised suffix automaton over words.  Streaming
a document through it gives, at every word, the longest run ending there that
also stands in some item; runs of ``window`` words or more (or a whole shorter
item) are hits.  Time is linear in the document, whatever the number of items.

Items are the query set: they are read on the driver in order and packed into
automata of at most ``block_words`` words.  Each is broadcast by itself, so the
size of a broadcast has a bound.  A larger benchmark adds passes, and after every few of
them the result is saved, so that a worker's memory doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.llm.batches import ALNUM, add_columns, alnum_words
from rostersync.llm.tables import saved


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each match."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[int, set[str | None]] = {}
        self.whole: dict[int, list[tuple[int, set[str | None]]]] = {}
        coded = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for i, words in items if words]
        for _, ids in coded:
            last = 0
            for c in ids:
                last = self._extend(last, c)
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=window)
        self.anchor = [self._ancestor(v, window) for v in range(len(self.length))]
        for item, ids in coded:
            self._own(item, ids)

    def _extend(self, last: int, c: int) -> int:
        q = self.next[last].get(c)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._clone(last, c, q)
        new = self._state({}, self.length[last] + 1, 0)
        p = last
        while p >= 0 and c not in self.next[p]:
            self.next[p][c] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][c]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._clone(p, c, q)
        return new

    def _state(self, nxt: dict[int, int], length: int, link: int) -> int:
        self.next.append(nxt)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _clone(self, p: int, c: int, q: int) -> int:
        copy = self._state(dict(self.next[q]), self.length[p] + 1, self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = copy
            p = self.link[p]
        return copy

    def _ancestor(self, v: int, n: int) -> int:
        """The state that holds the last ``n`` words of ``v``; -1 if ``v`` is shorter."""
        if self.length[v] < n:
            return -1
        while self.length[self.link[v]] >= n:
            v = self.link[v]
        return v

    def _own(self, item: str | None, ids: list[int]) -> None:
        v = 0
        for i, c in enumerate(ids, 1):
            v = self.next[v][c]
            if i >= self.window:
                self.owners.setdefault(self.anchor[v], set()).add(item)
        if len(ids) < self.window:
            state, n = self._ancestor(v, len(ids)), len(ids)
            for m, owners in self.whole.setdefault(state, []):
                if m == n:
                    owners.add(item)
                    return
            self.whole[state].append((n, {item}))

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Spans of hit words, in order and apart, and the items whose windows occur."""
        ids = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        gaps = np.flatnonzero(np.concatenate(([True], ids < 0, [True])))
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        # A match can't cross a word that no item has, so only long enough runs are streamed.
        for k in np.flatnonzero(np.diff(gaps) > self.shortest):
            start, end = int(gaps[k]), int(gaps[k + 1]) - 1
            self._stream(ids[start:end].tolist(), start, spans, found)
        return spans, found

    def _stream(self, ids: list[int], at: int, spans: list, found: set) -> None:
        v = n = 0
        for i, c in enumerate(ids, at + 1):
            while v and c not in self.next[v]:
                v = self.link[v]
                n = self.length[v]
            v = self.next[v].get(c, 0)
            n = n + 1 if v else 0
            hit = 0
            if n >= self.window:
                hit = n
                found |= self.owners[self.anchor[v]]
            if self.whole:
                u = v
                while u > 0:
                    for m, owners in self.whole.get(u, ()):
                        if m <= n:
                            hit = max(hit, m)
                            found |= owners
                    u = self.link[u]
            if hit:
                start = i - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))


def item_blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list]:
    """Items as (id, words), in lists of at most ``block_words`` words or one item."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        words = alnum_words(bytes(row[1] or b""))
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = 13, block_words: int = 100_000,
    passes: int = 4,
) -> DataFrame:
    """``docs`` with what of each text stands in ``items``.

    Added columns: ``n_words``; ``hit_spans``, the hit words as (start, end) word
    positions; ``n_hit``, their number; ``item_ids``, the ids of items with a window in
    the text, sorted.  A window is ``window`` consecutive words of an item, or all words
    of a shorter one.  A null or empty text has no words and no hits; a null or empty
    item never occurs; an item with a null id makes hits but isn't listed.  Repeated
    documents are judged alike.  An empty item table leaves every text clean.
    """
    spark = docs.sparkSession
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.array().cast("array<struct<start:int,end:int>>"),
        "item_ids": F.array().cast("array<string>"),
    })
    for n, block in enumerate(item_blocks(items, item_id, item_text, block_words)):
        # The passes of one stage hold their automata at the same time.
        if n and n % passes == 0:
            out = saved(out)
        out = _one_pass(out, text, spark.sparkContext.broadcast(ItemAutomaton(block, window)))
    return out.withColumn("n_hit", F.expr(
        "aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)"))


def _one_pass(docs: DataFrame, text: str, automaton) -> DataFrame:
    def make(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"n_words_": [], "hit_spans_": [], "item_ids_": []}
        for raw, spans, ids in zip(batch["text"], batch["spans"], batch["ids"]):
            words = alnum_words(raw or b"")
            new, found = automaton.value.matches(words)
            merged: list[list[int]] = []
            for s, e in sorted(new + [(x["start"], x["end"]) for x in spans]):
                if merged and s <= merged[-1][1]:
                    merged[-1][1] = max(e, merged[-1][1])
                else:
                    merged.append([s, e])
            out["n_words_"].append(len(words))
            out["hit_spans_"].append([{"start": s, "end": e} for s, e in merged])
            out["item_ids_"].append(sorted((found | set(ids)) - {None}))
        return out

    names = ("n_words", "hit_spans", "item_ids")
    wide = add_columns(docs, {"text": text, "spans": "hit_spans", "ids": "item_ids"}, make,
                       "n_words_ long, hit_spans_ array<struct<start:int,end:int>>, item_ids_ array<string>")
    return wide.drop(*names).withColumnsRenamed({f"{n}_": n for n in names})


def contaminated(min_percent: int = 5) -> F.Column:
    """Whether hits cover ``min_percent`` of the words or more."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def remove_spans(found: DataFrame, text: str = "text", min_words: int = 13) -> DataFrame:
    """Cut hit spans of at least ``min_words`` words out of the texts of :func:`find_items`.

    Texts without such a span stay as they are, null included.
    """
    def make(batch: dict[str, list]) -> dict[str, list]:
        out = []
        for raw, spans in zip(batch["text"], batch["spans"]):
            cut = [(s["start"], s["end"]) for s in spans if s["end"] - s["start"] >= min_words]
            out.append(None if raw is None else cut_words(raw, cut).decode("utf-8", "replace"))
        return {"text_": out}

    wide = add_columns(found, {"text": text, "spans": "hit_spans"}, make, "text_ string")
    return wide.withColumn(text, F.col("text_")).drop("text_")


def cut_words(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``raw`` without the words at the given positions and what stands between them."""
    if not spans:
        return raw
    inside = np.frombuffer(raw.translate(ALNUM), np.uint8) != 32
    edges = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    kept, at = [], 0
    for s, e in spans:
        kept.append(raw[at:starts[s]])
        at = ends[e - 1]
    return b"".join([*kept, raw[at:]])
