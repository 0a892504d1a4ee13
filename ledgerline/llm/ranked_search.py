"""Exact ranked search: the highest-scoring documents for every query text.

A document is a sparse vector of term impacts, a query one of term weights, and
a score their inner product. Every task sorts its documents into ball trees. For
all documents in a ball of centre c and radius r, ``q.c + |q| r`` bounds the
score; balls are opened best first until no bound reaches the scores found.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import raw_texts, slices
from ledgerline.sources.writer import materialize

#: Letters, digits and all that isn't ASCII make terms, A-Z in lower case; other bytes part them.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries searched at once, and their different terms unless one query has more.
QUERIES, TERMS = 256, 20_000
#: Documents of one tree, and of a leaf.
TREE, LEAF = 4096, 64
#: Numbers that the centres of a tree hold at most; with very many terms leaves grow instead.
CENTRES = 4_000_000


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    """How much a term counts that ``holders`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Documents:
    """Sparse vectors: document i holds the different terms ``term[first[i]:first[i + 1]]``, with the impacts beside them."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.ids, self.first, self.term, self.impact = ids, first, term, impact

    def take(self, rows: np.ndarray) -> "Documents":
        sizes = (self.first[1:] - self.first[:-1])[rows]
        first = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.first[rows] - first[:-1], sizes) + np.arange(first[-1])
        return Documents(self.ids[rows], first, self.term[at], self.impact[at])

    def times(self, query: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """The inner product of every document with a dense vector; exact for whole numbers."""
        return np.add.reduceat((self.impact if values is None else values) * query[self.term], self.first[:-1])


class BallTree:
    """Nested balls over documents. ``scale`` gives each term's share of its weight on the document side.

    A node is (first document, end, left child, right child), a leaf has no
    children. Halves are equal in size, so copies don't deepen the tree.
    """

    def __init__(self, docs: Documents, scale: np.ndarray):
        leaf = max(LEAF, -(-2 * len(docs.ids) * len(scale) // CENTRES))
        self.nodes: list[tuple[int, int, int, int]] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._parts: list[np.ndarray] = []
        self._build(docs, np.arange(len(docs.ids)), scale, leaf, 0)
        self.docs = docs.take(np.concatenate(self._parts))

    def _build(self, docs: Documents, rows: np.ndarray, scale: np.ndarray, leaf: int, start: int) -> int:
        values = docs.impact * scale[docs.term]
        squares = np.add.reduceat(values * values, docs.first[:-1])
        centre = np.bincount(docs.term, values, len(scale)) / len(rows)
        gaps = self._gaps(docs, values, squares, centre)
        number = len(self.nodes)
        self.nodes.append((start, start + len(rows), -1, -1))
        self.centres.append(centre)
        # The difference of large squares is rounded; the margin keeps the ball around all its documents.
        self.radii.append(math.sqrt(max(gaps.max(), 0) + 1e-10 * (squares.max() + centre @ centre)))
        if len(rows) <= leaf or gaps.max() <= 1e-10 * squares.max():
            self._parts.append(rows)
            return number
        # Two documents far apart attract one half each.
        from_one = self._gaps(docs, values, squares, self._dense(docs, values, gaps.argmax(), len(scale)))
        from_other = self._gaps(docs, values, squares, self._dense(docs, values, from_one.argmax(), len(scale)))
        order = np.argsort(from_one - from_other, kind="stable")
        halves = order[: len(rows) // 2], order[len(rows) // 2 :]
        left = self._build(docs.take(halves[0]), rows[halves[0]], scale, leaf, start)
        right = self._build(docs.take(halves[1]), rows[halves[1]], scale, leaf, start + len(halves[0]))
        self.nodes[number] = (start, start + len(rows), left, right)
        return number

    @staticmethod
    def _gaps(docs: Documents, values: np.ndarray, squares: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances of all documents from a point."""
        return squares - 2 * docs.times(point, values) + point @ point

    @staticmethod
    def _dense(docs: Documents, values: np.ndarray, i: int, size: int) -> np.ndarray:
        at = slice(docs.first[i], docs.first[i + 1])
        return np.bincount(docs.term[at], values[at], size)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each node (row) and query (column) a number that no score in the node passes, rounding included."""
        reach = np.outer(self.radii, np.sqrt((queries * queries).sum(1)))
        return (np.array(self.centres) @ queries.T + reach) * (1 + 1e-9) + 1


class Best:
    """The ``k`` best documents for a query so far: higher scores first, then smaller ids."""

    def __init__(self, k: int):
        self.k, self.found, self.score, self.doc_id = k, [], 0, -(2**63)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        better = np.flatnonzero((scores > self.score) | ((scores == self.score) & (ids < self.doc_id)))
        if len(better):
            self.found = heapq.nsmallest(self.k, self.found + list(zip((-scores[better]).tolist(), ids[better].tolist())))
            if len(self.found) == self.k:
                self.score, self.doc_id = -self.found[-1][0], self.found[-1][1]


def search(tree: BallTree, weights: np.ndarray, bounds: np.ndarray, best: Best) -> int:
    """Add a tree's documents to ``best``, balls with the highest bound first; returns how many were scored."""
    docs, scored, open_balls = tree.docs, 0, [(-bounds[0], 0)]
    while open_balls and -open_balls[0][0] >= best.score:
        start, end, left, right = tree.nodes[heapq.heappop(open_balls)[1]]
        if left >= 0:
            heapq.heappush(open_balls, (-bounds[left], left))
            heapq.heappush(open_balls, (-bounds[right], right))
            continue
        at = slice(docs.first[start], docs.first[end])
        scores = np.add.reduceat(docs.impact[at] * weights[docs.term[at]], docs.first[start:end] - docs.first[start])
        best.add(scores, docs.ids[start:end])
        scored += end - start
    return scored


def _vectors(vocabulary: dict[bytes, int]):
    """Each document's length in terms, and which terms of the vocabulary it holds how often."""
    known = vocabulary.get

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lengths, held, times = [], [], []
            for text in raw_texts(batch.column("text")):
                words = terms(text)
                counts = Counter(map(known, words))
                counts.pop(None, None)
                lengths.append(len(words))
                held.append(np.fromiter(counts, "int32", len(counts)).tobytes())
                times.append(np.fromiter(counts.values(), "int32", len(counts)).tobytes())
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "terms", "counts"])

    return count


def _holders(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(size, "int64")
        for batch in batches:
            for held in batch.column("terms").to_pylist():
                holders[np.frombuffer(held, "int32")] += 1
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found), "documents": pa.array(holders[found])})

    return count


def _ranker(items: list, counts: np.ndarray, weights: np.ndarray, documents: int, length: int, k: int):
    """Search a task's documents, one tree after another, for all queries; ``counts`` holds a query a row."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        exact = counts * weights
        scale = np.sqrt(weights)  # half of a term's weight on either side keeps common terms from widening the balls
        for docs in _trees(batches, documents, length):
            tree = BallTree(docs, scale)
            bounds = tree.bounds(counts * scale)
            for i in range(len(items)):
                search(tree, exact[i], bounds[:, i], best[i])
        rows = [(i, items[i], None if doc_id == -(2**63) else doc_id, -score) for i, x in enumerate(best) for score, doc_id in x.found]
        columns = zip(*rows) if rows else [()] * 4
        names = ["query", "item_id", "doc_id", "score"]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    return rank


def _trees(batches: Iterator[pa.RecordBatch], documents: int, length: int) -> Iterator[Documents]:
    """The documents of a task by the thousands, with the impact of each term they hold."""
    for batch in batches:
        for start in range(0, len(batch), TREE):
            part = batch.slice(start, TREE)
            part = part.filter(pa.array([len(x) > 0 for x in part.column("terms").to_pylist()], pa.bool_()))
            if not len(part):
                continue
            held, times = part.column("terms").to_pylist(), part.column("counts").to_pylist()
            sizes = [len(x) // 4 for x in held]
            term, tf = np.frombuffer(b"".join(held), "int32"), np.frombuffer(b"".join(times), "int32").astype("int64")
            share = np.repeat([75 + 25 * n * documents // length for n in part.column("n").to_pylist()], sizes)
            ids = part.column("doc_id").fill_null(-(2**63)).to_numpy()
            yield Documents(ids, np.append(0, np.cumsum(sizes)), term, 1_000_000_000 * tf // (1000 * tf + 12 * share))


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[Counter], dict[bytes, int]]]:
    """Queries in blocks that fit a task: their ids, their terms with counts, and a number for each term."""
    items, texts, vocabulary = [], [], {}
    for row in queries.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        text = Counter(terms((row["text"] or "").encode()))
        if items and (len(items) == QUERIES or len(vocabulary.keys() | text.keys()) > TERMS):
            yield items, texts, vocabulary
            items, texts, vocabulary = [], [], {}
        items.append(row["item_id"])
        texts.append(text)
        for term in text:
            vocabulary.setdefault(term, len(vocabulary))
    if vocabulary:
        yield items, texts, vocabulary


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query, exactly.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored. A term that ``df`` of the N documents
    with terms hold weighs floor(1000 ln((2N + 2) / (2 df + 1))), times its
    occurrences in the query. A document holding it ``tf`` times adds that times
    10^9 tf / (1000 tf + 12 m), where m is 75 plus 25 times the document's
    length over the mean length; all in whole numbers, rounded down.

    Queries pass through the driver in blocks of at most ``QUERIES``; each block
    reads the documents once. From every task at most ``k`` documents a query go on.

    A null or empty text has no terms: such a document is never found, such a
    query finds nothing. Only scores above 0 count. Equal scores rank by
    ascending ``doc_id``, a null one first. Rows that repeat are ranked each on
    their own. Empty tables give an empty result.

    Returns item_id, rank (from 1), doc_id and score.
    """
    found = [_rank_block(docs, *block, k) for block in _blocks(queries)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _rank_block(docs: DataFrame, items: list, texts: list[Counter], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    vectors = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_vectors(vocabulary), "doc_id long, n long, terms binary, counts binary")
    vectors = materialize(vectors, "search-vectors", compression="zstd")
    documents, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = vectors.select("terms").mapInArrow(_holders(len(vocabulary)), "term long, documents long")
    weights = np.full(len(vocabulary), term_weight(documents, 0), "int64")
    for row in holders.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        weights[row["term"]] = term_weight(documents, row["documents"])
    counts = np.zeros((len(items), len(vocabulary)), "int64")
    for i, text in enumerate(texts):
        counts[i, [vocabulary[term] for term in text]] = list(text.values())
    ranker = _ranker(items, counts, weights, documents, length, k)
    best = vectors.mapInArrow(ranker, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return materialize(ranked.select("item_id", "rank", "doc_id", "score"), "search-results")
