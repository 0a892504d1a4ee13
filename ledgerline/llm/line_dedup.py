"""Removal of lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import raw_texts, slices
from ledgerline.sources.writer import materialize


def _hashes(text: bytes) -> list[bytes]:
    """A hash for each line; bytes.strip and bytes.lower touch ASCII white space and A-Z only."""
    return [xxhash.xxh3_128_digest(key) if (key := line.strip()) else b"" for line in text.lower().split(b"\n")]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = [set(_hashes(text)) - {b""} for text in raw_texts(batch.column("text"))]
        rows = [(line, key) for lines, key in zip(found, batch.column("text_key").to_pylist()) for line in lines]
        columns = [pa.array([row[i] for row in rows], t) for i, t in enumerate((pa.binary(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["line", "text_key"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, counts, dropped = [], [], []
        for text, common in zip(raw_texts(batch.column("text")), batch.column("common").to_pylist()):
            lines = text.split(b"\n")
            common = set(common or ())
            kept = [line for line, key in zip(lines, _hashes(text)) if key not in common] if common else lines
            texts.append(b"\n".join(kept).decode())
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
            names=["doc_id", "n_lines", "n_dropped", "text"],
        )


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop every line that stands in at least ``min_documents`` documents, everywhere.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; empty lines always stay. Each text is reduced to a hash
    per distinct line, documents are counted per hash, and only the hashes of
    common lines go back to the documents that hold them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is one empty line. Every row counts as a document, also where
    rows or ids repeat.

    Returns one row per row of ``docs``: doc_id, n_lines (before), n_dropped and
    text, the other lines in their order.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("text_key"))
    lines = materialize(docs.select("text_key", "text").mapInArrow(_lines, "line binary, text_key long"), "lines")
    common = lines.groupBy("line").count().where(F.col("count") >= min_documents).select("line")
    # Which texts meet under one key doesn't matter: a common line is common for all of them.
    found = lines.join(common, "line").groupBy("text_key").agg(F.collect_set("line").alias("common"))
    return docs.join(found, "text_key", "left").mapInArrow(_without, "doc_id long, n_lines long, n_dropped long, text string")
