"""Exact Jaccard similarity join of documents on word n-grams, and its components.

Two documents link if their sets of n-word shingles have a similarity of at least
``percent`` %.  Candidates come from prefixes with token combinations:

* Shingles have one global order: rare ones first, then the others, each by hash.
* A document indexes the start of its set in this order.  A rare shingle is a
  signature by itself.  A frequent one says little alone, so each is combined with the
  next one of the document.
* The prefix is extended until linked documents must share a signature, see
  :func:`prefix_signatures`.

How many documents have a shingle is counted for those with a low hash, over all
documents; only they can be rare ones.  Counting tells shingles apart by 48 bits of their
hash.  Where two look the same, more documents seem to have them, which loses no link.  The same counts show most documents to have no
partner: a link leaves few of a document's shingles unshared.

Documents with the same signature meet under the signature's smallest member, not as
pairs.  The group of one such leader is split into chunks that all hold the leader, and the
shingle sets of a chunk are compared exactly in one task.  Near copies are linked to their
leader by then, each sent once.  Only the sets that are not, are compared with the rest of
the group too, in pairs of blocks of similar size.  Just a spanning forest of the links leaves a task, and a
task's sets are bounded by their shingles and their number.  Exact copies are one node
throughout.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rostersync.llm.batches import LOWER, add_columns
from rostersync.llm.components import smallest_reachable
from rostersync.llm.line_rules import signed
from rostersync.llm.tables import join_narrow, saved

# Shingles below this hash, three eighths of all, are counted.
COUNTED = np.uint64(3 << 61)
# A shingle in so many sets is frequent; at most MOST_FREQUENT are treated so.
FREQUENT, MOST_FREQUENT = 64, 1 << 20
# A batch of documents ends at either; nodes are numbered by 16 bits, and come 512 at a time.
BATCH_GRAMS, BATCH_NODES = 1_000_000, 65_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Distinct hashes of all runs of ``width`` words, sorted; of all words if fewer."""
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    one = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = (h ^ (h >> np.uint64(29))) * _MIX + one[k:k + n]
    return np.unique((h ^ (h >> np.uint64(32))) * _MIX)


def least_shared(n: int, percent: int) -> int:
    """Fewest shingles that a set of ``n`` shares with any set it links to."""
    return -(-percent * n // 100)


def can_link(n: int, percent: int) -> bool:
    """Whether a set of ``n`` shingles can link to a different set at all."""
    return least_shared(n, percent) < n or percent * (n + 1) <= 100 * n


def brief(grams: np.ndarray) -> np.ndarray:
    """The upper 48 bits of shingle hashes, by which shingles are counted."""
    return grams >> np.uint64(16)


def prefix_signatures(grams: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted shingle set; ``frequent`` lists the frequent ones, brief and sorted.

    Let x and y link, x having the smaller last prefix shingle.  x has a shingles that y
    lacks and y has b that x lacks.  A shingle that y lacks breaks one rare signature or two
    combinations of x, one that x lacks breaks one combination.  With r rare and f other
    shingles in the prefix, a signature is left if 2 r + f - 1 > 2 a + b.  For a similarity
    of t or more, 2 a + b is at most |x| - (2 - 1 / t) * least_shared(|x|).
    """
    n = len(grams)
    if not can_link(n, percent):
        return grams[:0]
    broken = n + (-(2 * percent - 100) * least_shared(n, percent)) // percent
    often = grams >= COUNTED
    if len(frequent):
        short = brief(grams)
        often |= frequent[np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)] == short
    rare = grams[~often]
    need = broken // 2 + 1
    if len(rare) >= need:
        return rare[:need]
    others = grams[often][:broken + 2 - 2 * len(rare)]
    return np.concatenate([rare, (others[:-1] ^ (others[1:] >> np.uint64(1))) * _MIX])


def _cut(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def pack(grams: np.ndarray) -> bytes:
    """Brief shingles in 6 bytes each."""
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def pack_ascending(numbers: np.ndarray) -> bytes:
    """Ascending 16-bit numbers, as compressed steps."""
    return zlib.compress(_cut(np.diff(numbers, prepend=numbers.dtype.type(0)), "<u2"), 1)


def unpack_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(data), "<u2"), dtype=np.uint16)


def count_in_batches(width: int, groups: int):
    """Arrow function: one row per document, and its low shingles dealt into ``groups`` chunks.

    A batch holds as many documents as have ``BATCH_GRAMS`` low shingles.  A shingle that
    several documents of a batch share is sent once, with their number, so a very frequent
    one reaches the group that counts it once per batch, not per document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, own, nodes, held = [], [], [], {}, 0
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                part = whole.slice(at, 512)
                keys += part.column(0).to_pylist()
                ids += part.column(1).to_pylist()
                for text in part.column(2).to_pylist():
                    grams = shingles(text or b"", width)
                    own.append(signed(xxh64_intdigest(grams.tobytes())))
                    if own[-1] not in nodes:
                        nodes[own[-1]] = len(grams), brief(grams[grams < COUNTED])
                        held += len(nodes[own[-1]][1])
                if held >= BATCH_GRAMS or len(nodes) >= BATCH_NODES:
                    yield from _dealt(keys, ids, own, nodes, groups)
                    keys, ids, own, nodes, held = [], [], [], {}, 0
        if own:
            yield from _dealt(keys, ids, own, nodes, groups)

    return run


def _dealt(keys: list, ids: list, own: list, nodes: dict, groups: int) -> Iterator[pa.RecordBatch]:
    low = np.concatenate([g for _, g in nodes.values()])
    owner = np.repeat(np.arange(len(nodes), dtype=np.uint32), [len(g) for _, g in nodes.values()])
    gram, first, which, times = np.unique(low, return_index=True, return_inverse=True, return_counts=True)
    alone = dict(zip(nodes, np.bincount(owner[times[which] == 1], minlength=len(nodes)).tolist()))
    batch = signed(xxh64_intdigest(repr((len(keys), keys[0], keys[-1], own[0], own[-1])).encode()))
    yield _mixed(0, batch=[batch] * len(own), row_key=keys, doc_id=ids, node=own,
                 n=[nodes[x][0] for x in own], alone=[alone[x] for x in own])
    yield _mixed(2, batch=[batch], owners=[_cut(np.array(list(nodes)), "<i8")])
    group = (gram * _MIX >> np.uint64(33)) % np.uint64(groups)
    # In each group those that were repeated come last; only the others need their owner.
    order = np.lexsort((owner[first], times > 1, group))
    used, starts = np.unique(group[order], return_index=True)
    parts = np.split(order, starts[1:])
    if len(order):
        yield _mixed(1, batch=[batch] * len(used), part=used.astype(np.int32).tolist(),
                     grams=[pack(gram[p]) for p in parts],
                     owners=[pack_ascending(owner[first[p[times[p] == 1]]]) for p in parts],
                     times=[_cut(times[p][times[p] > 1], "<u4") for p in parts])


_KINDS = {"batch": "long", "row_key": "long", "doc_id": "long", "node": "long", "n": "long", "alone": "long",
          "part": "int", "grams": "binary", "owners": "binary", "times": "binary"}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _mixed(chunk: int, **columns: list) -> pa.RecordBatch:
    """Rows of documents (``chunk`` 0), shingle chunks (1) or a batch's nodes (2), null elsewhere."""
    n = len(next(iter(columns.values())))
    arrays = [pa.array([chunk] * n, pa.int32())]
    arrays += [pa.array(columns.get(k, [None] * n), _ARROW[t]) for k, t in _KINDS.items()]
    return pa.RecordBatch.from_arrays(arrays, ["chunk", *_KINDS])


def meet(table: pa.Table) -> pa.Table:
    """Count the shingles of one part; one row per batch with what its nodes share elsewhere.

    The last row lists frequent shingles and their counts, without a batch.
    """
    sent = [unpack(x) for x in table.column("grams").to_pylist()]
    times = np.concatenate([
        np.append(np.ones(len(x) - len(t) // 4, np.uint32), np.frombuffer(t, "<u4"))
        for x, t in zip(sent, table.column("times").to_pylist())])
    gram, which = np.unique(np.concatenate(sent), return_inverse=True)
    total = np.bincount(which, times, len(gram)).astype(np.int64)
    shared = np.split((times == 1) & (total[which] > 1), np.cumsum([len(x) for x in sent])[:-1])
    alone = map(unpack_ascending, table.column("owners").to_pylist())
    owners = [x[s[:len(x)]] for x, s in zip(alone, shared)]
    often = total >= FREQUENT
    return pa.table({
        "batch": pa.array([*table.column("batch").to_pylist(), None], pa.int64()),
        "owners": [*(x.tobytes() for x in owners), gram[often].tobytes()],
        "counts": [*([b""] * len(owners)), total[often].tobytes()],
    })


def sum_up(table: pa.Table) -> pa.Table:
    """(node, elsewhere) of one batch from the parts' answers and the list of its nodes."""
    rows = table.to_pylist()
    nodes = np.frombuffer(next(r["owners"] for r in rows if r["listed"]), "<i8")
    found = np.frombuffer(b"".join(r["owners"] for r in rows if not r["listed"]), "<u2")
    return pa.table({"node": nodes, "elsewhere": np.bincount(found, minlength=len(nodes)).astype(np.int64)})


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set in its component, by exact similarities."""
    m, sizes = len(sets), np.array([len(s) for s in sets])
    root = np.arange(m)
    if m == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.zeros(2, int) if 100 * shared >= percent * (sizes.sum() - shared) else root
    gram, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one set only add nothing; the others are numbered and multiplied in slices.
    number = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[which]
    of = np.repeat(root, sizes)
    of, number = of[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    of, number = of[order], number[order]
    shared = np.zeros((m, m), np.float32)
    width = max(64, 4_000_000 // m)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        s, e = np.searchsorted(number, (start, start + width))
        has = np.zeros((m, min(width, int(number[-1]) + 1 - start)), np.float32)
        has[of[s:e], number[s:e] - start] = 1
        shared += has @ has.T
    links = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    done = np.zeros(m, bool)
    for i in range(m):
        if not done[i]:
            edge = np.array([i])
            done[i] = True
            while len(edge):
                edge = np.flatnonzero(links[edge].any(axis=0) & ~done)
                done[edge] = True
                root[edge] = i
    return root


def compare_groups(percent: int):
    """Arrow function over rows (task, node, grams) sorted by task: links that join each task's sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, sets = None, [], []

        def edges() -> Iterator[pa.RecordBatch]:
            if len(nodes) > 1:
                root = linked(sets, percent)
                moved = np.flatnonzero(root != np.arange(len(root)))
                if len(moved):
                    ids = np.array(nodes, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

        for batch in batches:
            for t, node, grams in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if t != task:
                    yield from edges()
                    task, nodes, sets = t, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    sets.append(np.frombuffer(grams, "<u8"))
        yield from edges()

    return run


def _blocks(chosen: Column, block_grams: int, block_sets: int) -> Column:
    """Number of blocks for the chosen sets of a group, by their shingles and their number."""
    return F.ceil(F.greatest(F.sum(F.when(chosen, F.col("size"))) / block_grams,
                             F.count(F.when(chosen, 1)) / block_sets)).cast("int")


def _large(members: DataFrame, block_grams: int, block_sets: int) -> DataFrame:
    """(l, chunks) of the groups that need more than one chunk."""
    return members.groupBy(F.col("leader").alias("l")).agg(
        _blocks(F.lit(True), block_grams, block_sets).alias("chunks")).where("chunks > 1")


def chunk_tasks(members: DataFrame, block_grams: int, block_sets: int) -> DataFrame:
    """(task, member): the groups of ``members`` (leader, owner, size) in chunks that all hold the leader."""
    chunks = F.coalesce("chunks", F.lit(1))
    chunk = F.when(F.col("owner") == F.col("leader"), F.sequence(F.lit(0), chunks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("owner"), chunks).cast("int")))
    return (
        join_narrow(members, _large(members, block_grams, block_sets), F.col("leader") == F.col("l"), "left")
        .select("leader", F.col("owner").alias("member"), F.explode(chunk).alias("chunk"))
        .select(F.xxhash64("leader", "chunk").alias("task"), "member")
    )


def size_bands(state: DataFrame, percent: int) -> DataFrame:
    """Split the groups of ``state`` (leader, size, ...) into bands of sizes, each with the next larger band.

    The sizes of linked sets differ by at most ``percent`` %, so they are in one band or in
    neighbouring ones, and each band needs to be compared with itself and the next only.
    """
    band = F.floor(F.log("size") / math.log(100 / min(percent, 99)) + 1e-9)
    placed = state.withColumn("band", band).withColumn(
        "home", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "leader", F.xxhash64("leader", F.col("band") - F.when(F.col("home"), 0).otherwise(1)))
    homes = placed.where("home").select(F.col("leader").alias("own")).distinct()
    return join_narrow(placed, homes, F.col("leader") == F.col("own"), "left_semi").drop("band", "home")


def open_tasks(members: DataFrame, links: DataFrame, block_grams: int, block_sets: int, percent: int) -> DataFrame:
    """(task, member): sets of several chunks' groups that no link (a, b) joins to their leader, with all they can link to.

    Groups are split into size bands.  Blocks of such open sets come first and meet every
    block of the band; the others meet only these.
    """
    large = _large(members, block_grams, block_sets)
    found = links.distinct()
    state = saved(size_bands(
        join_narrow(members, large, F.col("leader") == F.col("l"))
        .join(found, (F.col("owner") == F.col("a")) & (F.col("leader") == F.col("b")), "left")
        .select("leader", "owner", "size", (F.col("a").isNull() & (F.col("owner") != F.col("leader"))).alias("open")), percent))
    blocks = state.groupBy(F.col("leader").alias("l")).agg(
        _blocks(F.col("open"), block_grams, block_sets).alias("first"),
        _blocks(~F.col("open"), block_grams, block_sets).alias("others")).where("first > 0")
    place = F.xxhash64("owner")
    block = F.when(F.col("open"), F.pmod(place, F.col("first"))).otherwise(
        F.col("first") + F.pmod(place, F.col("others"))).cast("int")
    met = F.when(F.col("open"), F.col("first") + F.col("others")).otherwise(F.col("first"))
    return (
        join_narrow(state, blocks, F.col("leader") == F.col("l"))
        .select("leader", F.col("owner").alias("member"), block.alias("block"),
                F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .select(F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "member")
    )


def most_frequent(often: DataFrame, total: float) -> np.ndarray:
    """The frequent shingles, brief and sorted; if ``total`` is above MOST_FREQUENT, those of a higher count.

    Counts are halved into classes, and the largest classes that fit are taken.
    """
    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for grams, counts in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                log = np.log2(np.frombuffer(counts, "<i8")).astype(np.int32)
                for k in np.unique(log).tolist():
                    chosen = np.frombuffer(grams, "<i8")[log == k]
                    yield pa.RecordBatch.from_pydict({
                        "class": pa.array([k], pa.int32()), "size": [len(chosen)], "grams": [chosen.tobytes()]})

    rows = often.select("owners", "counts").mapInArrow(classes, "class int, size long, grams binary")
    least = 0
    if total > MOST_FREQUENT:
        held = 0
        for k, size in sorted(rows.groupBy("class").agg(F.sum("size")).collect(), reverse=True):
            held += size
            if held > MOST_FREQUENT:
                least = k + 1
                break
    grams = [bytes(r[0]) for r in rows.where(F.col("class") >= least).select("grams").collect()]
    return np.sort(np.frombuffer(b"".join(grams), "<u8"))


def similar_components(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
    block_grams: int = 400_000, block_sets: int = 1000,
) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id), one row per document.

    ``component_id`` is the smallest ``key`` that links reach, the document's own included;
    ``row_key`` is ``xxhash64(key, text)``.  Words are lower-cased (A-Z) and split at ASCII
    white space.  A text with fewer than ``width`` words is one shingle.  Null and empty texts
    have none and link to nothing.  Null keys take part but name no component, unless all of
    its documents lack one.  Repeated rows are copies.  An empty table gives an empty result.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    spark = docs.sparkSession
    groups = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.xxhash64(key, text).alias("row_key"), F.col(key).cast("long").alias("doc_id"),
                       F.col(text).cast("binary").alias("text"))
    both = saved(rows.mapInArrow(count_in_batches(width, groups),
                                 "chunk int, " + ", ".join(f"{k} {t}" for k, t in _KINDS.items())))
    listed = both.where("chunk = 0").select("row_key", "doc_id", "node", "n", "alone")
    met = saved(both.where("chunk = 1").groupBy("part").applyInArrow(
        meet, "batch long, owners binary, counts binary"))

    # At most MOST_FREQUENT shingles can be so frequent, as each stands in many sets.
    often = met.where("batch is null")
    total = often.agg(F.sum(F.octet_length("counts") / 8)).first()[0] or 0
    frequent = spark.sparkContext.broadcast(most_frequent(often, total))

    # A node whose low shingles are single more often than a link allows has no partner.
    shared = (
        met.where("batch is not null").select("batch", "owners", F.lit(False).alias("listed"))
        .union(both.where("chunk = 2").select("batch", "owners", F.lit(True)))
        .groupBy("batch").applyInArrow(sum_up, "node long, elsewhere long")
        .groupBy(F.col("node").alias("s")).agg(F.max("elsewhere").alias("elsewhere"))
    )
    nodes = listed.where("n > 0").groupBy("node").agg(
        F.min("row_key").alias("k"), F.max("n").alias("n"), F.min("alone").alias("alone"))
    most = F.col("n") - F.ceil(F.col("n") * percent / 100)
    partners = nodes.join(shared, F.col("node") == F.col("s"), "left").where(
        F.col("alone") - F.coalesce("elsewhere", F.lit(0)) <= most).select("k", F.col("node").alias("owner"))

    def signatures(batch: dict[str, list]) -> dict[str, list]:
        sets = [shingles(t, width) for t in batch["text"]]
        return {"grams": [s.tobytes() for s in sets], "size": [len(s) for s in sets],
                "signs": [prefix_signatures(s, frequent.value, percent).view(np.int64) for s in sets]}

    sets = saved(add_columns(
        join_narrow(rows, partners, F.col("row_key") == F.col("k")).select("owner", "text"),
        {"text": "text"}, signatures, "grams binary, size int, signs array<long>").drop("text"))
    signs = sets.select("owner", "size", F.explode("signs").alias("sign"))
    leaders = signs.groupBy(F.col("sign").alias("s")).agg(
        F.min("owner").alias("leader"), F.max("owner").alias("other")).where("leader <> other")
    members = saved(signs.join(leaders, F.col("sign") == F.col("s")).select("leader", "owner", "size").distinct())

    def compared(placed: DataFrame) -> DataFrame:
        return (
            placed.select("task", "member", "grams")
            .repartition("task").sortWithinPartitions("task", "member")
            .mapInArrow(compare_groups(percent), "a long, b long")
        )

    grams, same = sets.select("owner", "grams"), F.col("member") == F.col("owner")
    links = saved(compared(chunk_tasks(members, block_grams, block_sets).join(grams, same)))
    more = compared(join_narrow(grams, open_tasks(members, links, block_grams, block_sets, percent), same))
    roots = smallest_reachable(links.union(more))
    named = listed.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = named.join(roots.withColumnRenamed("node", "r"), F.col("node") == F.col("r"), "left").withColumn(
        "root", F.coalesce("root", "node"))
    names = named.groupBy(F.col("root").alias("c")).agg(F.min("least").alias("component_id"))
    of_node = named.join(names, F.col("root") == F.col("c")).select(F.col("node").alias("of"), "component_id")
    return listed.join(of_node, F.col("node") == F.col("of"), "left").select(
        "doc_id", "row_key", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: that with the smallest ``key``.

    Texts without words link to nothing and all stay.  Of repeated rows one stays.
    """
    parts = similar_components(docs, width, percent, key, text)
    # A row's place in its component is decided on narrow rows, aggregated before they move.
    first = (
        parts.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("row_key")).alias("alone"))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
        .select(F.col("first.row_key").alias("__stay"))
    )
    stay = docs.withColumn("__key", F.xxhash64(key, text)).join(first, F.col("__key") == F.col("__stay"), "left_semi")
    return stay.dropDuplicates(["__key"]).drop("__key")
