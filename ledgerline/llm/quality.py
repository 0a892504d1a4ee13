"""A quality score learnt from pairs of documents (Bradley-Terry)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts

_ALL = bytes(range(256))
_CLASSES = [
    bytes(set(_ALL) - set(keep))
    for keep in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!", b"|", b"#$%&*@^~=+<>{}[]\\/_", b".,;:?'\"()-", b" \t\r\n")
]


def features(text: str) -> list[float]:
    """What a text looks like, whatever its language: shares of character classes, repetition, word lengths."""
    data, words = text.encode(), text.lower().split()
    size, n = max(1, len(data)), max(1, len(words))
    shares = [len(data.translate(None, rest)) / size for rest in _CLASSES]
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    return [
        *shares,
        *(math.sqrt(x) for x in shares[:5]),
        repeated,
        math.sqrt(repeated),
        distinct,
        distinct * math.log1p(n),
        math.log1p(n),
        size / n / 10,
        float(not words),
    ]


@dataclass
class PairwiseRanker:
    """score = sigmoid(weights . features - cut), with 0.3 at the quantile that parts the labels."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        strength = np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength, -40, 40)))


#: The score from which a document counts as good.
GOOD = 0.3


def _dealt(items: np.ndarray, n: int, pick: np.random.Generator) -> np.ndarray:
    """``n`` items in random order, each as often as any other, give or take one."""
    return pick.permutation(np.resize(pick.permutation(items), n))


def fit_ranker(rows: np.ndarray, good: np.ndarray, pairs: int = 100_000, penalty: float = 1.0, seed: int = 7) -> PairwiseRanker:
    """Learn weights under which good documents beat bad ones.

    Each of ``pairs`` comparisons (more if there are more documents) sets a good
    document against a bad one in random order, and every document takes part; the loss is log(1 + exp(-weights . difference)). The cut is the
    quantile of the scores at the share of bad documents. With labels of one
    kind only there is nothing to compare, and all scores are alike.
    """
    centre, scale = rows.mean(0), np.maximum(rows.std(0), 1e-6)
    known, weights = np.clip((rows - centre) / scale, -8, 8), np.zeros(rows.shape[1])
    if good.all() or not good.any():
        return PairwiseRanker(centre, scale, weights, -5.0 if good.all() else 5.0)
    pick, pairs = np.random.default_rng(seed), max(pairs, len(good))
    differences = known[_dealt(np.flatnonzero(good), pairs, pick)] - known[_dealt(np.flatnonzero(~good), pairs, pick)]
    for _ in range(25):
        wins = 1 / (1 + np.exp(-np.clip(differences @ weights, -40, 40)))
        slope = differences.T @ (1 - wins) - penalty * weights
        curve = (differences * (wins * (1 - wins))[:, None]).T @ differences + penalty * np.eye(len(weights))
        weights += (step := np.linalg.solve(curve, slope))
        if np.abs(step).max() < 1e-6:
            break
    strengths = known @ weights
    return PairwiseRanker(centre, scale, weights, float(np.quantile(strengths, 1 - good.mean()) - math.log(GOOD / (1 - GOOD))))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        measured = pa.array([features(text) for text in texts(batch.column("text"))], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), measured], names=["doc_id", "features"])


def _fit_group(rows: pa.Table) -> pa.Table:
    """A ranker for one group; it counts by the number of documents of the rarer kind, next to nothing without any."""
    measured, good = np.array(rows["features"].to_pylist()), np.array(rows["good"].to_pylist())
    order = np.lexsort([good, *measured.T])
    ranker = fit_ranker(measured[order], good[order])
    weight = max(1e-9, float(min(good.sum(), (~good).sum())))
    values = np.concatenate([ranker.centre, ranker.scale, ranker.weights, [ranker.cut]])
    return pa.table({"weight": [weight], "ranker": pa.array([values.tolist()], pa.list_(pa.float64()))})


def learn_quality(docs: DataFrame, labels: DataFrame, group_rows: int = 20_000) -> PairwiseRanker:
    """Fit a ranker on all labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; rows without it are left out, and repeated ids
    count by their mean). Documents are dealt by hash into groups of about
    ``group_rows``; each group fits a ranker, and the result is their mean.
    Without any labelled document all scores are 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    groups = 1 + known.count() // group_rows
    measured = docs.select("doc_id", "text").mapInArrow(_measure, docs.select("doc_id", F.array(F.lit(0.0)).alias("features")).schema)
    rows = measured.join(known, "doc_id").select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "good", "features")
    fitted = rows.groupBy("group").applyInArrow(_fit_group, "weight double, ranker array<double>")
    means = fitted.select("weight", F.posexplode("ranker").alias("place", "value")).groupBy("place").agg((F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("mean"))
    found = np.array([row["mean"] for row in means.orderBy("place").collect()])
    if not len(found):
        none = np.zeros(len(features("")))
        return PairwiseRanker(none, none + 1, none, 0.0)
    return PairwiseRanker(*np.split(found[:-1], 3), float(found[-1]))


def score_quality(docs: DataFrame, ranker: PairwiseRanker) -> DataFrame:
    """Score every whole text; null counts as empty, and equal texts score alike.

    Returns the columns of ``docs`` and ``quality_score`` (0 to 1), which
    replaces a column of that name.
    """
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = ranker.scores(np.array([features(text) for text in texts(batch.column("text"))]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("quality_score")).schema)
