"""Near copies by fingerprints: SimHash values that differ in few bits.

A fingerprint's bit is 1 if it is set in over half of the hashes of a text's word runs.
All pairs of fingerprints within a few differing bits are found by joining the binary trie
of the distinct fingerprints with itself.  Two nodes of one depth are followed down
together, to all pairs of their children.  The differing bits of the paths add up, and a
pair of nodes is left as soon as they exceed the budget.

The upper part of the traverse is a table of node pairs.  A pair with few fingerprints
below it is one task, which follows it down in memory.  The others go a few bits deeper
first, so no task grows with the table or with a crowded branch.  A task returns just
enough links to join its fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rostersync.llm.batches import LOWER, add_columns
from rostersync.llm.components import smallest_reachable
from rostersync.llm.tables import join_narrow, saved

# A task compares two nodes directly from so many pairs of fingerprints down.
DIRECT = 64
# Node pairs that a task holds at a time.
AT_ONCE = 100_000


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> int:
    """SimHash of the runs of ``width`` words (all words if fewer); 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    grams = map(b" ".join, zip(*(words[k:] for k in range(width))))
    h = np.fromiter(map(xxh64_intdigest, grams, repeat(seed)), np.uint64, len(words) - width + 1)
    count = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 16):
        part = h[at:at + (1 << 16)]
        count += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(h), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", width: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``fingerprint``, its 64 bits as a signed long."""
    def make(batch: dict[str, list]) -> dict[str, list]:
        values = np.array([fingerprint(t or b"", width, seed) for t in batch["text"]], np.uint64)
        return {"fingerprint": values.view(np.int64)}

    return add_columns(docs, {"text": text}, make, "fingerprint long")


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which names each element's group by its first one, after joining groups of i and j."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def join_trie(keys: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """Groups that links within ``budget`` bits make of sorted distinct ``keys``, each by its first position.

    The keys lie below one or two nodes at ``depth``.  With two, links between them and none
    inside one are looked for.
    """
    root = np.arange(len(keys))
    top = keys >> np.uint64(64 - depth) if depth else np.zeros(len(keys), np.uint64)
    cut = int(np.searchsorted(top, top[-1]))
    used = int(np.bitwise_count(top[0] ^ top[-1]))
    a, b = ((0, cut), (cut, len(keys))) if cut else ((0, len(keys)),) * 2
    # Node pairs: first and last position of both nodes, and the bits that differ so far.
    stack = [(depth, np.array([[*a, *b, used]]).T)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, used = pairs
        few = (a1 - a0) * (b1 - b0) <= DIRECT
        if few.any():
            n, m = (a1 - a0)[few], (b1 - b0)[few]
            of = np.repeat(np.arange(len(n)), n * m)
            at = np.arange(len(of)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            i, j = a0[few][of] + at // m[of], b0[few][of] + at % m[of]
            linked = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            root = unite(root, i[linked], j[linked])
        a0, a1, b0, b1, used = pairs[:, ~few]
        if len(a0):
            bit = np.uint64(1 << (63 - depth))
            above = ~np.uint64((1 << (64 - depth)) - 1)
            # Where a node's half with the next bit set begins.
            am = np.clip(np.searchsorted(keys, keys[a0] & above | bit), a0, a1)
            bm = np.clip(np.searchsorted(keys, keys[b0] & above | bit), b0, b1)
            children = np.concatenate([
                [a0, am, b0, bm, used], [am, a1, bm, b1, used], [a0, am, bm, b1, used + 1],
                np.array([am, a1, b0, bm, used + 1])[:, a0 != b0]], axis=1)
            a0, a1, b0, b1, used = children
            stack.append((depth + 1, children[:, (a1 > a0) & (b1 > b0) & (used <= budget)]))
    return root


def _linked(budget: int):
    """Arrow function over rows (task, depth, fingerprint), sorted: links that join each task's fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        task = depth = None

        def links() -> Iterator[pa.RecordBatch]:
            keys = np.sort(np.concatenate(held).view(np.uint64))
            root = join_trie(keys, depth, budget)
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                signed = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed[moved]), pa.array(signed[root[moved]])], ["a", "b"])

        for batch in batches:
            tasks, depths, keys = (c.to_numpy() for c in batch.columns)
            starts = np.concatenate([[0], np.flatnonzero(np.diff(tasks)) + 1, [len(tasks)]])
            for s, e in zip(starts[:-1], starts[1:]):
                if s < e and tasks[s] != task:
                    if held:
                        yield from links()
                    task, depth, held = tasks[s], int(depths[s]), []
                held.append(keys[s:e])
        if held:
            yield from links()

    return run


def _node(depth: int) -> Column:
    """The trie node at ``depth`` above a fingerprint: its upper bits."""
    return F.shiftrightunsigned("fingerprint", 64 - depth)


def _flips(bits: int, budget: int) -> Column:
    """Rows (mask, flipped): the ways to change at most ``budget`` of so many bits."""
    masks = [(sum(1 << b for b in chosen), n) for n in range(budget + 1) for chosen in combinations(range(bits), n)]
    return F.inline(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("flipped")) for m, n in masks)))


def near_links(prints: DataFrame, budget: int = 2, task_keys: int = 200_000, step: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``budget`` bits of each other.

    ``prints`` holds each ``fingerprint`` once.  It should be a saved table, as it is read once
    for each ``step`` bits of depth.  A task gets up to ``task_keys`` fingerprints.
    """
    depth, tasks = 2 * step, []

    def sizes() -> DataFrame:
        return saved(prints.groupBy(_node(depth).alias("node")).agg(F.count("*").alias("n")))

    def paired(found: DataFrame, nodes: DataFrame) -> DataFrame:
        """Node pairs (a, b, used) with the number of fingerprints below; ``b`` must be a node."""
        return saved(
            found.join(nodes.select(F.col("node").alias("b"), F.col("n").alias("m")), "b")
            .where((F.col("a") <= F.col("b")) & ((F.col("a") != F.col("b")) | (F.col("n") > 1)))
            .select("a", "b", "used", (F.col("n") + F.when(F.col("a") == F.col("b"), 0).otherwise(F.col("m"))).alias("keys")))

    nodes = sizes()
    pairs = paired(nodes.select(F.col("node").alias("a"), "n", _flips(depth, budget)).select(
        "a", "n", F.col("flipped").alias("used"), F.col("a").bitwiseXOR(F.col("mask")).alias("b")), nodes)
    while True:
        below = pairs.where(F.col("keys") <= task_keys).select(
            F.xxhash64(F.lit(depth), "a", "b").alias("task"), F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
        tasks.append(join_narrow(prints.withColumn("of", _node(depth)), below, F.col("of") == F.col("node")).select(
            "task", F.lit(depth).alias("depth"), "fingerprint"))
        large = pairs.where(F.col("keys") > task_keys)
        if large.isEmpty():
            break
        depth += step
        nodes = sizes()
        low = F.lit((1 << step) - 1)
        children = nodes.join(large, F.shiftright("node", step) == F.col("a")).select(
            F.col("node").alias("a"), "n", "used", F.shiftleft("b", step).alias("upper"), _flips(step, budget)).where(
            F.col("used") + F.col("flipped") <= budget)
        pairs = paired(children.select(
            "a", "n", (F.col("used") + F.col("flipped")).alias("used"),
            F.col("upper").bitwiseOR(F.col("a").bitwiseAND(low).bitwiseXOR(F.col("mask"))).alias("b")), nodes)
    return reduce(DataFrame.union, tasks).repartition("task").sortWithinPartitions("task").mapInArrow(
        _linked(budget), "a long, b long")


def fingerprint_components(
    docs: DataFrame, budget: int = 2, width: int = 3, key: str = "doc_id", text: str = "text",
    task_keys: int = 200_000,
) -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``key`` that links reach, the document's own included.
    Null and empty texts have fingerprint 0, which links like any other.  Null keys take
    part but name no component, unless all of its documents lack one.  Repeated rows are copies.
    An empty table gives an empty result.
    """
    listed = saved(add_fingerprints(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), "text", width).drop("text"))
    prints = saved(listed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = smallest_reachable(near_links(prints.select("fingerprint"), budget, task_keys))
    named = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "least", F.coalesce("root", "fingerprint").alias("root"))
    names = named.groupBy(F.col("root").alias("r")).agg(F.min("least").alias("component_id"))
    of_print = named.join(names, F.col("root") == F.col("r")).select("of", "component_id")
    return listed.join(of_print, F.col("fingerprint") == F.col("of")).select(
        F.col("doc_id").alias(key), "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
