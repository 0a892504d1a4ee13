"""Best-fit packing of tokenised documents into sequences of a fixed capacity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts
from ledgerline.llm.tokens import word_tokenizer
from ledgerline.sources.writer import materialize

_PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


def plan_bins(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int]]]:
    """Lay out ``counts[length]`` pieces of each length in as few bins as best fit finds.

    Pieces of one length are interchangeable, so bins that look alike are
    handled as one run and the work depends on ``capacity``, not on the number
    of pieces. Pieces above a third of the capacity go at most two to a bin:
    each, longest first, is matched with the longest other one that fits.
    Shorter pieces then fill, longest first, the smallest gap that holds them.

    Returns for each length its places in order, as (first number among the
    pieces of that length, first bin, offset in the bin): the piece numbered
    ``first + i`` goes to bin ``first bin + i``.
    """
    left = {length: n for length, n in counts.items() if n}
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: runs of (first bin, bins)
    bins = 0

    def put(length: int, first_bin: int, n: int, offset: int) -> None:
        places[length].append((placed[length], first_bin, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while n := left[length]:
            mate = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            run = n if mate is None else n // 2 if mate == length else min(n, left[mate])
            put(length, bins, run, 0)
            if mate is not None:
                put(mate, bins, run, length)
            gaps[capacity - length - (mate or 0)].append((bins, run))
            bins += run

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while n := left[length]:
            room = min((gap for gap, runs in gaps.items() if gap >= length and runs), default=None)
            if room is None:
                each = min(capacity // length, n)
                run = n // each
                for i in range(each):
                    put(length, bins, run, i * length)
                gaps[capacity - each * length].append((bins, run))
                bins += run
                continue
            first, run = gaps[room].pop()
            if run > n:
                gaps[room].append((first + n, run - n))
                run = n
            put(length, first, run, capacity - room)
            gaps[room - length].append((first, run))
    return dict(places)


def _pieces(tokenizer: str, capacity: int, end_id: int):
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_tokenizer(tokenizer).encode, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts(batch.column("text")))):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = capacity if start else (total - 1) % capacity + 1
                    rows.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)], task, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids", "task", "nth")
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    Every document gets ``end_id`` appended. Only a longer one is cut, into
    pieces of ``capacity`` ids of which the first may be shorter. How often each
    length occurs is all that the layout (:func:`plan_bins`) needs to know; that
    table has ``capacity`` rows at most, whatever the corpus holds. Token ids are
    written once and never shuffled unless the table of task offsets outgrows
    Spark's broadcast threshold.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of ``end_id`` alone. Rows that repeat are packed
    each on its own, a null ``doc_id`` stays null, and an empty table gives an
    empty result.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids (little-endian unsigned 32-bit integers),
    sequence_id and offset (its place in that sequence, without gaps).
    """
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer, capacity, end_id), _PIECES)
    pieces = materialize(pieces, "token-pieces", compression="zstd")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_task = materialize(by_task.withColumn("before", before), "token-piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = {length: np.array(x, "int64").T for length, x in plan_bins(counts, capacity).items()}

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = np.zeros((2, len(lengths)), "int64")
        for length in lengths.unique():
            at = np.flatnonzero(lengths == length)
            first, first_bin, offset = places[length]
            number = numbers.to_numpy()[at]
            run = np.searchsorted(first, number, side="right") - 1
            found[:, at] = first_bin[run] + number - first[run], offset[run]
        return pd.DataFrame({"sequence_id": found[0], "offset": found[1]})

    starts = by_task.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    placed = F.pandas_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("nth") + F.col("before")[F.col("length")])
    return (
        pieces.join(materialize(starts, "token-piece-starts"), "task")
        .withColumn("placed", placed)
        .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "placed.sequence_id", "placed.offset")
    )
