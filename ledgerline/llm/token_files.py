"""Token files: one zstandard frame per document and a table to seek by.

A file is a sequence of standard zstandard frames, each holding the ids of one
document as little-endian unsigned 32-bit integers, followed by two skippable
frames that ordinary decompressors ignore:

* the documents: their ids as signed 64-bit integers, then one byte each, 0 for
  a null id;
* the seek table of the public seekable format: for every frame its compressed
  size, decompressed size and checksum (the low 32 bits of XXH64), then the
  number of frames, a flag byte and the magic number.

A reader fetches the end of the file and then only the frames it wants.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts
from ledgerline.llm.tokens import word_tokenizer
from ledgerline.sources.writer import materialize

_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_FOOTER = np.dtype([("frames", "<u4"), ("flags", "u1"), ("magic", "<u4")])
_ENTRY = np.dtype([("size", "<u4"), ("length", "<u4"), ("checksum", "<u4")])
_CHECKSUMS = 0x80


def _skippable(magic: int, content: bytes) -> bytes:
    return np.array([magic, len(content)], "<u4").tobytes() + content


class TokenFileWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, stream):
        self._stream, self._compressor = stream, zstandard.ZstdCompressor(level=1)
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._doc_ids.append(doc_id)

    def finish(self) -> None:
        known = bytes(x is not None for x in self._doc_ids)
        index = _skippable(_SKIPPABLE, np.array([x or 0 for x in self._doc_ids], "<i8").tobytes() + known)
        entries = np.array([*self._entries, (len(index), 0, 0)], _ENTRY)
        footer = np.array((len(entries), _CHECKSUMS, _SEEKABLE), _FOOTER)
        self._stream.write(index + _skippable(_SEEK_TABLE, entries.tobytes() + footer.tobytes()))


class TokenFileReader:
    """Reads documents of one file; only the frames asked for are fetched and decompressed."""

    def __init__(self, stream):
        self._stream, size = stream, stream.size()
        footer = np.frombuffer(self._at(size - _FOOTER.itemsize, _FOOTER.itemsize), _FOOTER)[0]
        if footer["magic"] != _SEEKABLE:
            raise ValueError("not a token file: it has no seek table")
        length = int(footer["frames"]) * _ENTRY.itemsize
        table = np.frombuffer(self._at(size - _FOOTER.itemsize - length, length), _ENTRY)
        self._entries = table[:-1]
        self._starts = np.concatenate([[0], np.cumsum(table["size"], dtype="int64")])
        n, index = len(self._entries), self._at(int(self._starts[-2]) + 8, int(table["size"][-1]) - 8)
        values, known = np.frombuffer(index[: 8 * n], "<i8").tolist(), index[8 * n :]
        self.doc_ids = [value if there else None for value, there in zip(values, known)]

    def _at(self, start: int, length: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(length)

    def read(self, frames: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
        """(doc_id, ids) of the frames with these numbers, or of all; a damaged frame raises."""
        decompressor = zstandard.ZstdDecompressor()
        for i in range(len(self._entries)) if frames is None else frames:
            entry = self._entries[i]
            ids = decompressor.decompress(self._at(int(self._starts[i]), int(entry["size"]))) if entry["length"] else b""
            if len(ids) != entry["length"] or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
                raise ValueError(f"frame {i} of a token file is damaged")
            yield self.doc_ids[i], ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text and write the ids under ``folder`` in ascending ``doc_id`` order.

    ``folder`` must be one that all executors reach, by any address that
    pyarrow's file systems know. A task that runs twice writes two files; only
    that of the attempt which counted is in the returned list, so a lost
    executor leaves neither gaps nor repeats.

    ``docs`` needs ``doc_id`` and ``text``. Each document ends with ``end_id``;
    null and empty texts consist of it alone. Null ids come first, rows that
    share an id follow each other in any order, and an empty table gives no files.

    Returns one row per file: part (its place in the order), path, documents, tokens.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId()
        path, stream, documents, tokens = posixpath.join(folder, f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"), None, 0, 0
        for batch in slices(batches, "text"):
            if stream is None:
                store, name = fs.FileSystem.from_uri(path)
                store.create_dir(posixpath.dirname(name), recursive=True)
                stream = store.open_output_stream(name, compression=None)
                writer = TokenFileWriter(stream)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts(batch.column("text")))):
                writer.add(doc_id, ids + end)
                documents, tokens = documents + 1, tokens + len(ids) // 4 + 1
        if stream is not None:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [documents], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read all documents of files listed by :func:`write_token_files`, checksums included.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as stream:
                    rows, size = [], 0
                    for doc_id, ids in TokenFileReader(stream).read():
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 4 << 20:
                            yield _documents(rows)
                            rows, size = [], 0
                    if rows:
                        yield _documents(rows)

    # One row per file: the running total is small work for one task.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    return starts.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=["doc_id", "start", "n_tokens", "ids"])
