"""Hashes of all word shingles of many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

_ODD = 0x9E3779B97F4A7C15
_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
#: Bytes that end a word.
WHITE_SPACE = b"\t\n\v\f\r "
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(33))) * _MIX1
    values = (values ^ (values >> np.uint64(33))) * _MIX2
    return values ^ (values >> np.uint64(33))


@dataclass
class Words:
    """The words of several texts: a hash each, and the number of the first word of each text (and the end)."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def spelled(self, first: int, last: int) -> str:
        """Words ``first`` to ``last`` (exclusive) with single spaces between them."""
        return b" ".join(self.data[a:b] for a, b in zip(self.starts[first:last], self.ends[first:last])).decode()


def words_of(texts: list[bytes], separators: bytes) -> Words:
    """Find and hash the words of UTF-8 texts, with A-Z as a-z.

    The hash of a word depends on its bytes alone. All texts are handled as one
    array, with a separator after each, so the work per word is a few machine
    instructions.
    """
    data = b"\n".join([*texts, b""]).lower()
    codes = np.frombuffer(data, "uint8")
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    edges = np.diff(inside[codes].astype("int8"), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths, hashes = ends - starts, np.zeros(len(starts), "uint64")
    # Byte i of all words that have one; the few words beyond 64 bytes go one by one.
    left = np.flatnonzero(lengths <= 64)
    for i in range(int(lengths[left].max(initial=0))):
        left = left[lengths[left] > i]
        hashes[left] = (hashes[left] + codes[starts[left] + i] + np.uint64(1)) * np.uint64(_ODD)
    for i in np.flatnonzero(lengths > 64):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    sizes = np.fromiter((len(text) + 1 for text in texts), "int64", len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(_mixed(hashes), bounds, starts, ends, data)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` consecutive words from each position on; order matters."""
    n = max(0, len(words) - size + 1)
    found = np.zeros(n, "uint64")
    for i in range(size):
        found = (found ^ words[i : i + n]) * np.uint64(_ODD)
        found ^= found >> np.uint64(29)
    return _mixed(found)
