"""Exact deduplication by recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import raw_texts, slices
from ledgerline.sources.writer import materialize

#: White space that counts as one space: tab, line feed, vertical tab, form feed, carriage return.
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: A random 32-bit number for each byte value; a fixed seed, so that chunks agree between runs.
_GEAR = np.random.default_rng(5).integers(0, 1 << 32, 256, dtype="uint32")
#: Bytes of a chunk: at least, on average beyond that, and at most.
MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 512, 2048, 16384


def normalised(text: bytes) -> bytes:
    """Every run of white space as one space."""
    text = text.translate(_SPACES)
    return re.sub(b"  +", b" ", text) if b"  " in text else text


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where its own last 32 bytes say so, so that equal passages give equal chunks."""
    if len(text) <= MIN_CHUNK:
        return [text]
    rolled = _GEAR[np.frombuffer(text, "uint8")]
    for width in (1, 2, 4, 8, 16):  # each pass doubles the number of bytes that a value covers
        rolled[width:] += rolled[:-width] << np.uint32(width)
    cuts = (np.flatnonzero(rolled < (1 << 32) // MEAN_CHUNK) + 1).tolist()
    found, start = [], 0
    for cut in [*cuts, len(text)]:
        while cut - start > MAX_CHUNK:
            found.append(text[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == len(text) > start:
            found.append(text[start:cut])
            start = cut
    return found


def _digest(chunk: bytes, size: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk)[:size]


def _recipes(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            found = [normalised(text) for text in raw_texts(batch.column("text"))]
            yield pa.RecordBatch.from_pydict(
                {
                    "row": pa.array(range(row, row + len(found)), pa.int64()),
                    "doc_id": batch.column("doc_id"),
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in found],
                    "recipe": pa.array([b"".join([_digest(x, size) for x in chunks(text)]) for text in found], pa.binary()),
                }
            )
            row += len(found)

    return read


def _contents(size: int, placed: bool):
    """Each chunk with its digest; placed: also the text it stands in and its number there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows: dict = {}
            for text in map(normalised, raw_texts(batch.column("text"))):
                sha = hashlib.sha256(text).hexdigest() if placed else ""
                rows.update(((_digest(x, size), x, sha, i if placed else 0), None) for i, x in enumerate(chunks(text)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.string(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "chunk", "text_sha256", "position"])

    return read


_CHUNKS = "digest binary, chunk binary, text_sha256 string, position int"


def exact_duplicates(docs: DataFrame, digest_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Texts are cut into content-defined chunks. A chunk's identifier is its
    digest, verified by comparing the bytes of all chunks that share it: where
    they differ, each content gets a number of its own. A document then is the
    list of its identifiers, and two texts are equal exactly if their lists are.
    Distinct chunks are shuffled once; beyond that only lists move, 16 bytes for
    about 2,000 of text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and null
    text counts as empty. The row with the smallest ``doc_id`` stays; among
    repeated ids one row does, and a null id stays only where a group has no other.

    Returns one row per row of ``docs``: doc_id, keep_id (of the row that
    stays), group_size, kept, text_sha256 (of the normalised text).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    recipes = materialize(
        docs.mapInArrow(_recipes(digest_bytes), "row long, doc_id long, text_sha256 string, recipe binary"), "recipes"
    )
    contents = docs.mapInArrow(_contents(digest_bytes, False), _CHUNKS).select("digest", "chunk").distinct()
    shared = materialize(contents.groupBy("digest").count().where("count > 1").select("digest"), "shared-digests")
    variants = F.lit("")
    if not shared.isEmpty():
        rivals = docs.mapInArrow(_contents(digest_bytes, True), _CHUNKS).join(shared, "digest")
        numbers = rivals.select("digest", "chunk").distinct().withColumn("number", F.row_number().over(Window.partitionBy("digest").orderBy("chunk")))
        lists = rivals.join(numbers, ["digest", "chunk"]).groupBy("text_sha256").agg(F.sort_array(F.collect_set(F.struct("position", "number"))).alias("numbers"))
        recipes = recipes.join(lists, "text_sha256", "left")
        variants = F.coalesce(F.to_json("numbers"), F.lit(""))
    recipes = recipes.withColumn("variants", variants)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe", "variants").agg(first, F.count("*").alias("group_size"))
    return recipes.join(groups, ["recipe", "variants"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
