"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(docs, queries, k):
    held = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    held = [x for x in held if x[1]]
    n, length = len(held), sum(sum(x[1].values()) for x in held)
    df = Counter(term for _, counts in held for term in counts)
    rows = []
    for item_id, text in queries:
        scores = []
        for doc_id, counts in held:
            m = 100 - 25 + 25 * sum(counts.values()) * n // length
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if term in counts:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_scoring_everything(spark, monkeypatch):
    """Made-up texts with copies, odd letters, empty and null ones, and queries in several blocks."""
    monkeypatch.setattr(ranked_search, "QUERIES", 7)
    pick = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "X-ray", "a_b", "K9"]
    text = lambda n: " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(700)] + [(i, "w1 w2 W3 same") for i in range(900, 1100)]
    docs += [(2000, None), (2001, ""), (2002, " .-\n"), (2003, "w5 " * 5000), (None, "w7 w7 K9"), (5, docs[5][1])]
    queries = [(i, text(pick.randint(1, 12))) for i in range(16)] + [(50, "same w1"), (51, None), (52, "unknown"), (50, "same w1")]
    frame = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(3)
    found = ranked_search.rank_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), k=20)
    assert sorted(map(tuple, found.collect()), key=repr) == brute(docs, queries, 20)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), queries).collect() == []
    assert ranked_search.rank_documents(docs, queries.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_bounds_hold_and_prune(seed):
    """No document passes the bound of any ball around it, and far groups are never scored."""
    pick = np.random.default_rng(seed)
    sizes = pick.integers(1, 8, 600)
    group = np.repeat(np.arange(600) % 4, sizes)
    term = group * 10 + np.concatenate([pick.permutation(10)[:size] for size in sizes])
    docs = ranked_search.Documents(np.arange(600), np.append(0, np.cumsum(sizes)), term, pick.integers(1, 10**6, len(term)))
    scale = np.sqrt(pick.integers(0, 9000, 40))
    tree = ranked_search.BallTree(docs, scale)
    query = np.zeros((1, 40))
    query[0, :10] = pick.integers(0, 3, 10)
    bounds, weights = tree.bounds(query * scale), (query[0] * scale**2).round().astype("int64")
    scores = tree.docs.times(weights)
    for (start, end, _, _), bound in zip(tree.nodes, bounds[:, 0]):
        assert scores[start:end].max() <= bound
    best = ranked_search.Best(5)
    assert ranked_search.search(tree, weights, bounds[:, 0], best) < 600
    assert [-score for score, _ in best.found] == sorted(scores, reverse=True)[:5]
