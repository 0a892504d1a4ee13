"""Finding benchmark passages in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import raw_texts, slices
from ledgerline.llm.shingles import PUNCTUATION, shingle_hashes, words_of
from ledgerline.sources.writer import materialize

#: Words of a shingle; a shorter item is one shingle.
SHINGLE = 5
#: Bits of the hash that pick a bit of the filter, which so has 2 MB whatever the benchmark's size.
_FILTER_BITS = 24

_WINDOWS = "item_id string, window string, length int, size int, shingles array<long>"
_HIT = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("near", pa.string())])


def _windows(length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, rows = words_of(raw_texts(batch.column("text")), PUNCTUATION), []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                first, last = int(words.bounds[i]), int(words.bounds[i + 1])
                whole = min(length, last - first)
                size = min(SHINGLE, whole)
                if whole:
                    hashes = shingle_hashes(words.hashes[first:last], size).view("int64").tolist()
                    rows += [(item, words.spelled(first + at, first + at + whole), whole, size, hashes[at : at + whole - size + 1]) for at in range(last - first - whole + 1)]
            types = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)], names=["item_id", "window", "length", "size", "shingles"])

    return read


def _hits(bits: np.ndarray, sizes: list[int], length: int):
    """Each document's words are counted, and shingles that pass the filter listed with the words around them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            words = words_of(raw_texts(batch.column("text")), PUNCTUATION)
            hits: list[list] = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                hashes = shingle_hashes(words.hashes, size)
                slots = hashes >> np.uint64(64 - _FILTER_BITS)
                found = np.flatnonzero(bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1))
                docs = np.searchsorted(words.bounds, found, side="right") - 1
                inside = found + size <= words.bounds[docs + 1]
                for at, doc in zip(found[inside].tolist(), docs[inside].tolist()):
                    start, end = int(words.bounds[doc]), int(words.bounds[doc + 1])
                    first = max(start, at + size - length)
                    hits[doc].append((int(hashes[at].view("int64")), at - start, first - start, words.spelled(first, min(end, at + length))))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(hits)), pa.int64()),
                    batch.column("doc_id"),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array([[dict(zip(("shingle", "at", "first", "near"), hit)) for hit in x] for x in hits], pa.list_(_HIT)),
                ],
                names=["row", "doc_id", "n_words", "hits"],
            )
            row += len(hits)

    return read


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find every place where ``window`` consecutive words of a benchmark item stand in a document.

    A window can only occur where all its shingles do, so looking for one is
    enough: the rarest in the corpus. Documents are read once; shingles that a
    small fixed-size filter of the benchmark lets pass are kept with the words
    around them. They are counted, windows are joined by their rarest shingle
    alone, and each pair is verified word for word at the place that the
    shingle's position fixes.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Words are runs of digits, letters and non-ASCII characters, with
    A-Z as a-z. An item of fewer words is one window; null and empty texts have
    none. Repeated rows are judged alike; items that share a window are all named.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside any
    occurrence), items (sorted ids as strings) and spans (the occurrences, as first word
    and word after the last).
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    windows = materialize(items.mapInArrow(_windows(window), _WINDOWS).distinct(), "benchmark-windows")
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    slots = windows.select(F.explode("shingles").alias("shingle")).select(F.shiftrightunsigned("shingle", 64 - _FILTER_BITS).alias("slot"))
    marks = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
    bits = np.zeros(1 << (_FILTER_BITS - 6), "uint64")
    filled = marks.toArrow()  # 2 ** 18 rows at most
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy().view("uint64")

    scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _hits(bits, sizes, window), "row long, doc_id long, n_words long, hits array<struct<shingle:long,at:int,first:int,near:string>>"
    )
    scanned = materialize(scanned, "benchmark-hits")
    hits = scanned.select("row", F.inline("hits"))
    counts = hits.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        windows.select("item_id", "window", "length", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle")
        .groupBy("item_id", "window", "length")
        .agg(F.min(F.struct("n", "shingle", "offset")).alias("rarest"))
        .select("item_id", "window", "length", "rarest.shingle", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    there = F.slice(F.split("near", " "), F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length"))
    found = (
        hits.join(rarest, "shingle")
        .where((start >= F.col("first")) & (F.array_join(there, " ") == F.col("window")))
        .select("row", "item_id", start.alias("start"), (start + F.col("length")).alias("end"))
    )
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    per_row = found.withColumn("fresh", fresh).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    return scanned.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
