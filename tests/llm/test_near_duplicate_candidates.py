import pyarrow as pa

from ledgerline.llm import near_duplicates as near


def test_phrases_shared_with_many_texts_make_no_candidates():
    """Only texts that share enough with a single other one are compared in full."""
    # Made-up words: each pair of texts has one phrase in common, so most shingles recur, but never with one partner.
    phrase = lambda i, j: " ".join(f"w{min(i, j)}x{max(i, j)}x{k}" for k in range(12))
    texts = [" ".join(phrase(i, j) for j in range(60) if j != i) for i in range(60)]
    copy = texts[0] + " one more word"
    batch = pa.record_batch({"text": pa.array([*texts, copy])})
    shown = pa.Table.from_batches(near._shown(5, 75, 0)(iter([batch])))
    found = near._similar_somewhere(near._met_again(shown))["set_key"].to_pylist()
    expected = [near._key(x) for x in near.shingle_sets([texts[0].encode(), copy.encode()], 5)]
    assert sorted(found) == sorted(expected)
