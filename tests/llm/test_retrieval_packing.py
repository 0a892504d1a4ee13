"""Sequences of related documents: every token once, full windows, and neighbours that share words."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import retrieval_packing
from ledgerline.llm.queries import WORD_TOKENIZER, tokenizer_path

PATH = tokenizer_path(name=WORD_TOKENIZER)
#: Made-up texts about two things, ordered so that neighbours in the table differ; copies, very short and very long ones.
HARBOUR, ORCHARD = "the ship left the harbour under full sail ", "the apple orchard needs pruning every winter "
TEXTS = [*(x * (2 + i % 3) for i in range(60) for x in (HARBOUR, ORCHARD)), *["same words again"] * 90, None, "", " \n", "word " * 3000]


def check(rows, capacity):
    """Pieces tile their documents and their sequences; returns the padding needed."""
    tokenizer = Tokenizer.from_file(PATH)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == 4 * row["length"] > 0
        documents[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, pieces in documents.items():
        pieces.sort(key=lambda x: x["start"])
        ids = np.frombuffer(b"".join(x["ids"] for x in pieces), "<u4").tolist()
        assert [x["start"] for x in pieces] == [0, *np.cumsum([x["length"] for x in pieces])[:-1]]
        assert ids == [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1]
        assert {x["doc_tokens"] for x in pieces} == {len(ids)}
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
        padding += 0 if end & end - 1 == 0 else capacity - end
    assert set(documents) == set(range(len(TEXTS)))
    return padding


@pytest.mark.parametrize("shard", [64, 2048])
def test_every_token_once_without_padding(spark, monkeypatch, shard):
    monkeypatch.setattr(retrieval_packing, "SHARD", shard)
    docs = spark.createDataFrame([(i, x, 0, "a") for i, x in enumerate(TEXTS)], "doc_id long, text string, start int, ids string")
    rows = retrieval_packing.pack_by_retrieval(docs.repartition(3), PATH, capacity=64).collect()
    assert check(rows, 64) == 0


def test_windows_hold_related_documents():
    texts = [np.array(x, "<u4").tobytes() for x in ([1, 2, 3, 9], [5, 6, 7, 9], [2, 3, 4, 9], [6, 7, 8, 9], [1, 3, 4, 9], [5, 7, 8, 9])]
    ranking = retrieval_packing.Ranking({i: 2 for i in range(1, 9)} | {9: 6}, 6, 4.0)
    shard = retrieval_packing.Shard(texts, ranking)
    *windows, rest = retrieval_packing.fill_windows([4] * 6, shard.scores, 12)
    assert [{text for text, _, _ in window} for window in windows] == [{0, 2, 4}, {1, 3, 5}] and rest == []


def test_scores_equal_the_formula():
    texts = [[1, 2, 2, 3], [2, 3, 3], [4], [1, 1, 4, 5, 6]]
    ranking = retrieval_packing.Ranking({1: 2, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1}, 9, 3.0)
    shard = retrieval_packing.Shard([np.array(x, "<u4").tobytes() for x in texts], ranking)
    for seed in range(4):
        for i, text in enumerate(texts):
            long = 1.2 * (0.25 + 0.75 * len(text) / 3.0)
            rarity = {t: np.log((9 - n + 0.5) / (n + 0.5)) for t, n in {1: 2, 2: 2, 3: 2, 4: 2, 5: 1, 6: 1}.items()}
            expected = sum(rarity[t] * text.count(t) * 2.2 / (text.count(t) + long) for t in set(texts[seed]) if t in text)
            assert shard.scores(seed)[i] == pytest.approx(expected)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id long, text string")
    rows = retrieval_packing.pack_by_retrieval(docs, PATH, capacity=8).collect()
    assert sum(r["length"] for r in rows) == 10 and sum(r["length"] for r in rows if r["doc_id"] is None) == 2
    assert retrieval_packing.pack_by_retrieval(docs.limit(0), PATH).collect() == []
