"""Small helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one slice holds at most, unless a single text is longer.
SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` (string or binary) holds about ``limit`` bytes in each.

    Spark sizes batches by rows; a batch of very long texts would otherwise
    make every temporary array of a vectorised function as large. A text is
    never cut: one longer than the limit gets a slice of its own.
    """
    for batch in batches:
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)).cast(pa.int64()), 0)).to_pylist()
        start, base = 0, 0
        for i, end in enumerate(ends):
            if end - base > limit and i > start:
                yield batch.slice(start, i - start)
                start, base = i, ends[i - 1]
        if start < len(ends):
            yield batch.slice(start)


def texts(column: pa.Array) -> list[str]:
    """The strings of a column, null as the empty string."""
    return pc.fill_null(column, "").to_pylist()


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, null as no bytes."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
