"""Write tokenised documents to seekable files and read them back.

A file is a row of independent zstandard frames followed by the seek table of the
public "zstd seekable format": sizes and a checksum for each frame.  Before it stands
a skippable frame with the smallest document id of each frame, so a reader that wants
a few documents decompresses only the frames that hold them.

A frame's content: the number of documents (8 bytes), their ids (8 bytes each), their
token counts (8 bytes each), then all token ids (4 bytes each), little endian.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from xxhash import xxh64_intdigest

from rostersync.llm.tables import saved
from rostersync.session import work_folder

_SKIP, _SEEK, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1  # magic numbers of the format
_MISSING = -(1 << 63)  # stands for a null document id, first in order


# Latin letters whose small form is one letter, and perhaps a mark that ends a clause.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([.,]?)")


def byte_letters() -> dict[int, int]:
    """The characters that byte-level tokenizers write bytes as: printable ones as themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts by a byte-level, lower-casing tokenizer that splits at white space.

    Each distinct run of other characters is encoded once and its packed ids are kept, up
    to ``keep`` of them.  A word of plain letters is one piece to the tokenizer, so it goes
    to the vocabulary's model directly.  All other runs take the tokenizer's whole way,
    together, with a special token between them.
    """

    def __init__(self, tokenizer_json: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        mark, token = max(self.tokenizer.get_added_tokens_decoder().items())
        self.mark, self.mark_text = mark, token.content
        self.keep, self.known = keep, dict[bytes, bytes]()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.marks = {m: self._ids(m).tobytes() if m else b"" for m in ("", ".", ",")}

    def packed(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.keep:
            self.known.clear()
        split = [t.split() for t in texts]
        new: set[bytes] = set()
        for words in split:
            new.update(words)
        self._learn(new.difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        rest = []
        for w in new:
            plain = _PLAIN.fullmatch(text := w.decode("utf-8", "replace"))
            if plain:
                self.known[w] = self._word(plain[1].lower().encode()) + self.marks[plain[2]]
            elif "<|" in text:
                self.known[w] = self._ids(text).tobytes()
            else:
                rest.append(w)
        if rest:
            ids = self._ids(self.mark_text.join(w.decode("utf-8", "replace") for w in rest))
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            raw, at = ids.tobytes(), 0
            for w, end in zip(rest, ends.tolist()):
                self.known[w] = raw[4 * at:4 * end]
                at = end + 1

    def _word(self, word: bytes) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            pieces = self.model.tokenize(word.decode("latin-1").translate(self.letters))
            ids = self.known[word] = struct.pack(f"<{len(pieces)}I", *(p.id for p in pieces))
        return ids

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


class TextEncoder:
    """Token ids of whole texts by any tokenizer, each text encoded by itself."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def packed(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        coded = self.tokenizer.encode_batch([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]


def keeps_words_apart(tokenizer_json: str) -> bool:
    """Whether a tokenizer lower-cases, drops white space and encodes what stands between by itself, byte by byte."""
    settings = json.loads(tokenizer_json)
    steps = (settings.get("normalizer") or {}).get("normalizers", [])
    pieces = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and [p["type"] for p in pieces] == ["Split", "ByteLevel"]
        and (pieces[0]["behavior"], pieces[0]["invert"]) == ("Removed", True)
        and r"[\p{L}]+" in pieces[0]["pattern"].get("Regex", "")
        and not (pieces[1]["add_prefix_space"] or pieces[1]["use_regex"])
        and settings["model"]["type"] == "BPE" and bool(settings["added_tokens"])
    )


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> WordEncoder | TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that known words stay known."""
    return (WordEncoder if keeps_words_apart(tokenizer_json) else TextEncoder)(tokenizer_json)


def pack_frame(docs: list[tuple[int, bytes]]) -> bytes:
    sizes = [len(b) // 4 for _, b in docs]
    return b"".join([struct.pack("<q", len(docs)), np.array([i for i, _ in docs], "<i8").tobytes(),
                     np.array(sizes, "<i8").tobytes(), *(b for _, b in docs)])


def unpack_frame(raw: bytes) -> Iterator[tuple[int, memoryview]]:
    n = struct.unpack_from("<q", raw)[0]
    ids, sizes = np.frombuffer(raw, "<i8", 2 * n, 8).reshape(2, n)
    at, view = 8 + 16 * n, memoryview(raw)
    for i, size in zip(ids.tolist(), sizes.tolist()):
        yield i, view[at:at + 4 * size]
        at += 4 * size


class FrameWriter:
    """Append frames to an open binary file and end it with the tables that readers need."""

    def __init__(self, out):
        self.out, self.seek, self.first = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, docs: list[tuple[int, bytes]]) -> None:
        raw = pack_frame(docs)
        frame = self.compressor.compress(raw)
        self.out.write(frame)
        self.seek.append(struct.pack("<III", len(frame), len(raw), xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.first.append(docs[0][0])

    def end(self) -> None:
        first = np.array(self.first, "<i8").tobytes()
        self.out.write(struct.pack("<II", _SKIP, len(first)) + first)
        table = b"".join([*self.seek, struct.pack("<IBI", len(self.seek), 0x80, _SEEK_END)])
        self.out.write(struct.pack("<II", _SEEK, len(table)) + table)


def read_frames(file, wanted: list[int] | None = None) -> Iterator[tuple[int, memoryview]]:
    """(document id, packed ids) of a seekable file; only frames that may hold ``wanted``."""
    file.seek(0, 2)
    size = file.tell()
    file.seek(size - 9)
    n, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_END or flags != 0x80:
        raise ValueError("not a seekable token file")
    start = size - 9 - 12 * n - 8 - 8 * n
    file.seek(start)
    first = np.frombuffer(file.read(8 * n), "<i8")
    file.read(8)
    seek = np.frombuffer(file.read(12 * n), "<u4").reshape(n, 3)
    offsets = np.concatenate(([0], np.cumsum(seek[:, 0], dtype=np.int64)))
    frames = range(n) if wanted is None else sorted({
        k for d in wanted
        for k in range(max(0, int(np.searchsorted(first, d)) - 1), int(np.searchsorted(first, d, "right")))})
    unpack = zstandard.ZstdDecompressor()
    for k in frames:
        file.seek(int(offsets[k]))
        raw = unpack.decompress(file.read(int(seek[k, 0])))
        if xxh64_intdigest(raw) & 0xFFFFFFFF != seek[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        for i, ids in unpack_frame(raw):
            if wanted is None or i in wanted:
                yield i, ids


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
    folder: str | None = None, frame_bytes: int = 1 << 20,
) -> DataFrame:
    """Encode ``docs`` into files in ascending order of ``key``; one row per file.

    Returns (file_no, path, n_docs, n_tokens), saved.  ``end_id`` ends each document.  Files
    go to a new folder under the shared work folder unless ``folder`` names one.  A task
    writes under a name of its own and renames at the end, so a repeated task is harmless.

    A null text is empty and gives just ``end_id``; a null key comes first and reads back as
    null; repeated rows are written each; an empty table gives no file.
    """
    spark = docs.sparkSession
    folder = folder or work_folder(spark, "token_files")
    shared = spark.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_MISSING)).alias("k"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        encoder, writer, out = text_encoder(shared.value), None, None
        n_docs = n_tokens = held = 0
        end = struct.pack("<I", end_id)
        frame: list[tuple[int, bytes]] = []
        where, base = open_folder(folder)
        name = f"{base}/part-{task.partitionId():06d}.tokens"
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                coded = encoder.packed(part.column(1).to_pylist())
                for k, ids in zip(part.column(0).to_pylist(), coded):
                    ids += end
                    if writer is None:
                        where.create_dir(base, recursive=True)
                        out = where.open_output_stream(f"{name}.{task.taskAttemptId()}")
                        writer = FrameWriter(out)
                    frame.append((k, ids))
                    held += len(ids)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4
                    if held >= frame_bytes:
                        writer.add(frame)
                        frame, held = [], 0
        if n_docs:
            if frame:
                writer.add(frame)
            writer.end()
            out.close()
            where.move(f"{name}.{task.taskAttemptId()}", name)
            yield pa.RecordBatch.from_pydict({
                "file_no": pa.array([task.partitionId()], pa.int32()), "path": [name],
                "n_docs": [n_docs], "n_tokens": [n_tokens]})

    # A range of keys for each task; equal keys stay together.
    ordered = rows.repartitionByRange(parts, "k").sortWithinPartitions("k")
    return saved(ordered.mapInArrow(write, "file_no int, path string, n_docs long, n_tokens long")
                 ).withColumn("folder", F.lit(folder))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files' content.

    ``start`` counts the tokens of all documents before it in all files.
    """
    before = W.orderBy("file_no").rowsBetween(W.unboundedPreceding, -1)
    placed = files.select("path", "folder", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, _ = open_folder(row["folder"])
                start, out = row["start"], []
                with where.open_input_file(row["path"]) as file:
                    for key, ids in read_frames(file):
                        out.append((None if key == _MISSING else key, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                        if len(out) == 10_000:
                            yield _rows(out)
                            out = []
                if out:
                    yield _rows(out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path").mapInArrow(read, schema)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ("doc_id", "start", "n_tokens", "ids_crc32")
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
