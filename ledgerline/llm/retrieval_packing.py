"""Packing where the documents in a training sequence are about the same things.

Documents are dealt to shards by their rarest tokens. Each shard holds a
BM25 inverted index over its documents: the next unused document seeds a window,
and the unused documents that rank best for it fill the window up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts
from ledgerline.llm.tokens import word_tokenizer
from ledgerline.sources.writer import materialize

#: Documents in a shard's index. A task packs one shard after another, so its memory doesn't grow with its input.
SHARD = 1024
#: The usual BM25 constants: how soon repeats stop counting, and how much length does.
K1, B = 1.2, 0.75

#: Pieces as they are cut, with a number to sort them by.
_CUT = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, topic long"
_PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if t == "binary" else pa.int64()) for x, t in zip(columns, types)], names=names)


def _topic(ids: bytes) -> int:
    """The two rarest tokens of a text as one number; a BPE vocabulary lists tokens from frequent to rare."""
    tokens = np.frombuffer(ids, "<u4").astype("int64")
    rarest = tokens.max()
    return int(rarest << 32 | tokens.max(where=tokens < rarest, initial=0))


def _cut(tokenizer: str, capacity: int, end_id: int):
    """Whole windows of long documents are sequences already; what is left of a document has no sequence yet."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        number = TaskContext.get().partitionId() << 33 | 1  # odd; sequences of shards are even
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts(batch.column("text")))):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    full = len(piece) == 4 * capacity
                    place = (number, 0, None) if full else (None, None, _topic(piece))
                    rows.append((doc_id, start, len(piece) // 4, piece, total, *place))
                    number += 2 * full
            yield _batch(rows, _CUT)

    return cut


def term_counts(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each token stands in each text: (text, token, count), sorted by text and token."""
    tokens = np.frombuffer(b"".join(ids), "<u4").astype("int64")
    text = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in ids])
    pairs, counts = np.unique(text << 32 | tokens, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class Ranking:
    """BM25 weights from the whole corpus: texts that hold a token, all texts, and their mean length."""

    def __init__(self, holders: dict[int, int], texts: int, mean_length: float):
        self.mean_length = mean_length
        self.rarity = np.zeros(max(holders, default=0) + 1)
        found = np.array(list(holders.values()), "float64")
        # A token that more than half of all texts hold says nothing about any.
        self.rarity[list(holders)] = np.log(np.maximum((texts - found + 0.5) / (found + 0.5), 1))

    def weights(self, text: np.ndarray, token: np.ndarray, count: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        long = K1 * (1 - B + B * lengths[text] / self.mean_length)
        return self.rarity[token] * count * (K1 + 1) / (count + long)


class Shard:
    """An inverted index over some texts: for each token the texts that hold it, with their weights."""

    def __init__(self, ids: list[bytes], ranking: Ranking):
        text, token, count = term_counts(ids)
        telling = ranking.rarity[token] > 0
        text, token, count = text[telling], token[telling], count[telling]
        weight = ranking.weights(text, token, count, np.array([len(x) // 4 for x in ids]))
        self.size = len(ids)
        different, token = np.unique(token, return_inverse=True)
        self._tokens, self._first = token, np.searchsorted(text, np.arange(len(ids) + 1))
        by_token = np.argsort(token, kind="stable")
        self._texts, self._weights = text[by_token], weight[by_token]
        self._lists = np.searchsorted(token[by_token], np.arange(len(different) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every text for the tokens of ``seed``."""
        tokens = self._tokens[self._first[seed] : self._first[seed + 1]]
        starts, lengths = self._lists[tokens], self._lists[tokens + 1] - self._lists[tokens]
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self._texts[at], self._weights[at], self.size)


def fill_windows(lengths: list[int], scores, capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Fill windows of exactly ``capacity`` tokens while enough are left.

    The first unused text seeds a window. The others follow by falling score,
    each whole if it fits; the best one of those that don't is cut to fill the
    gap, and the rest of it stays unused. Yields the (text, start, length) of
    each window, at last those of the tokens that fill no window.
    """
    left, start = np.array(lengths), np.zeros(len(lengths), "int64")
    total, seed = int(left.sum()), 0
    while total >= capacity:
        while not left[seed]:
            seed += 1
        window, room = [(seed, int(start[seed]), int(left[seed]))], capacity - int(left[seed])
        left[seed] = 0
        if room:
            ranked = np.argsort(-scores(seed), kind="stable")
            ranked = ranked[left[ranked] > 0]
            while room:
                fits = left[ranked] <= room
                at = int(fits.argmax()) if fits.any() else 0
                text, size = int(ranked[at]), min(int(left[ranked[at]]), room)
                window.append((text, int(start[text]), size))
                start[text] += size
                left[text] -= size
                room -= size
                ranked = np.delete(ranked, at)
        total -= capacity
        yield window
    yield [(int(i), int(start[i]), int(left[i])) for i in np.flatnonzero(left)]


def _pack(ranking: Ranking, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # doc_id, start, ids, doc_tokens
        size = SHARD

        def rows(windows: list[list[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal number
            found = []
            for window in windows:
                offset = 0
                for text, start, length in window:
                    doc_id, first, ids, doc_tokens = held[text]
                    piece = ids[4 * start : 4 * (start + length)]
                    found.append((doc_id, first + start, length, piece, doc_tokens, number, offset))
                    offset += length
                number += 2
            return _batch(found, _PIECE)

        for batch in slices(batches, "ids"):
            held += zip(*(batch.column(name).to_pylist() for name in ("doc_id", "start", "ids", "doc_tokens")))
            while len(held) >= size:
                more, held = held[size:], held[:size]
                *windows, rest = _fill(held, ranking, capacity)
                yield rows(windows)
                held = [_part(*held[text], start, length) for text, start, length in rest] + more
                size *= 1 if windows else 2  # texts so short that a shard of them doesn't fill a window
        *windows, rest = _fill(held, ranking, capacity)
        yield rows([*windows, *powers_of_two(rest)])

    return pack


def _part(doc_id: int | None, first: int, ids: bytes, doc_tokens: int, start: int, length: int) -> tuple:
    return doc_id, first + start, ids[4 * start : 4 * (start + length)], doc_tokens


def _fill(held: list[tuple], ranking: Ranking, capacity: int) -> list[list[tuple[int, int, int]]]:
    shard = Shard([ids for _, _, ids, _ in held], ranking)
    return list(fill_windows([len(ids) // 4 for _, _, ids, _ in held], shard.scores, capacity))


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut pieces into windows whose lengths are falling powers of two, which need no padding."""
    windows, left = [], sum(length for _, _, length in pieces)
    pieces = pieces[::-1]
    while left:
        room = size = 1 << left.bit_length() - 1
        window = []
        while room:
            text, start, length = pieces.pop()
            window.append((text, start, min(length, room)))
            if length > room:
                pieces.append((text, start + room, length - room))
            room -= window[-1][2]
        windows.append(window)
        left -= size
    return windows


def _ranking(rest: DataFrame) -> Ranking:
    """Corpus counts of :class:`Ranking`; the driver gets one number for each token of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(1, "int64")
        for batch in slices(batches, "ids"):
            more = np.bincount(term_counts(batch.column("ids").to_pylist())[1], minlength=len(holders))
            more[: len(holders)] += holders
            holders = more
        tokens = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"token": pa.array(tokens), "texts": pa.array(holders[tokens])})

    holders = rest.select("ids").mapInArrow(count, "token long, texts long").groupBy("token").agg(F.sum("texts").alias("texts"))
    n, mean = rest.agg(F.count("*"), F.avg("length")).first()
    return Ranking({row["token"]: row["texts"] for row in holders.collect()}, n, mean or 1)


def pack_by_retrieval(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``capacity``, related documents together.

    Every document gets ``end_id`` appended. Whole windows of long documents
    stand alone; everything else is sorted by its rarest tokens and dealt
    to tasks in ranges, which part even a large group of copies. Every sequence
    is full, but for a few at the end of each task, which have the length of a
    power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is a document of ``end_id`` alone. Rows that repeat are packed
    each on its own, a null ``doc_id`` stays null, and an empty table gives an
    empty result.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens (of the
    whole document), sequence_id and offset (its place there, without gaps).
    """
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(tokenizer, capacity, end_id), _CUT)
    cut = materialize(cut, "retrieval-pieces", compression="zstd")
    rest = cut.where("sequence_id is null")
    ranking = _ranking(rest)
    dealt = rest.repartitionByRange("topic", F.xxhash64("doc_id", "start")).sortWithinPartitions("topic", "doc_id", "ids")
    packed = dealt.select("doc_id", "start", "ids", "doc_tokens").mapInArrow(_pack(ranking, capacity), _PIECE)
    return cut.where("sequence_id is not null").drop("topic").unionByName(materialize(packed, "retrieval-packed", compression="zstd"))
