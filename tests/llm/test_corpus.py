"""Corpus operations against plain Python versions, over small rows with odd ones among them."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import decontaminate, exact_dedup, language, licenses, line_dedup, near_duplicates, packing, quality, stages, token_files
from ledgerline.llm.main_text import extract_main_text, main_text
from ledgerline.llm.queries import tokenizer_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"word{i * i % 997}" for i in range(6000))
#: Made-up texts: equal up to spaces, nearly equal, shared lines, very long, without letters, empty, null.
TEXTS = [
    LONG, LONG.replace(" ", "  ", 3), LONG + " end", "", None, " \t\n", "12 34", "One line.\nShared  line\n\nlast", "shared  LINE \nother",
    "Released under the MIT License. See the Apache   License, the GNU General Public License and SPDX-License-Identifier: MPL",
    "日本語 テキスト\x1c <|endoftext|> don't", "a b c", "A b c", "a b c d", *(f"Shared  line\nnumber {i} of some" for i in range(10)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids repeat or are null, and other columns bear the names of results."""
    rows = [(i, text, "en", i) for i, text in enumerate(TEXTS)] + [(2, TEXTS[2], None, 0), (None, "a b c", "en", 0), (7, "another text", "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def ids_of(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_token_and_fills_sequences(docs, empty):
    packed = packing.pack_documents(docs, tokenizer_path(), capacity=64, end_id=2).collect()
    texts, places = Counter(), defaultdict(list)
    for piece in sorted(packed, key=lambda x: (x["doc_id"] is None, x["doc_id"] or 0, x["piece"])):
        places[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        assert len(piece["ids"]) == 4 * piece["length"] and (piece["piece"] == 0 or piece["length"] == 64)
        texts[piece["doc_id"]] += piece["length"]
    for doc_id, text in [(0, TEXTS[0]), (3, ""), (4, None), (10, TEXTS[10])]:
        assert texts[doc_id] == len(ids_of(text)) + 1
        whole = b"".join(x["ids"] for x in sorted((x for x in packed if x["doc_id"] == doc_id), key=lambda x: x["piece"]))
        assert np.frombuffer(whole, "<u4").tolist() == [*ids_of(text), 2]
    for pieces in places.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 64
    assert len(places) <= -(-sum(texts.values()) // 64) + 1
    assert rows(packing.pack_documents(empty, tokenizer_path())) == []


def test_bin_plan_places_every_piece_once():
    counts = {int(n): int(c) for n, c in zip(range(1, 65), np.random.default_rng(1).integers(0, 50, 64))}
    used = defaultdict(list)
    for length, places in packing.plan_bins(counts, 64).items():
        ends = [first for first, _, _ in places[1:]] + [counts[length]]
        for (first, first_bin, offset), end in zip(places, ends):
            for i in range(end - first):
                used[first_bin + i].append((offset, length))
    assert sum(map(len, used.values())) == sum(counts.values())
    for pieces in used.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(n for _, n in pieces) <= 64


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_path(), end_id=0)
    found = sorted(token_files.read_token_files(files).collect(), key=lambda x: x["start"])
    assert [x["start"] for x in found] == np.cumsum([0, *(x["n_tokens"] for x in found)])[:-1].tolist()
    assert [x["doc_id"] for x in found] == sorted((x["doc_id"] for x in docs.collect()), key=lambda x: (x is not None, x))
    assert np.frombuffer(next(x["ids"] for x in found if x["doc_id"] == 10), "<u4").tolist() == [*ids_of(TEXTS[10]), 0]
    path = files.first()["path"]
    with open(path, "r+b") as stream:
        stream.seek(12)
        stream.write(b"\xff\xff")
    with pytest.raises(Exception):
        token_files.read_token_files(files).collect()
    assert rows(token_files.read_token_files(token_files.write_token_files(empty, str(tmp_path / "none"), tokenizer_path()))) == []


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_exact_duplicates(docs, empty, digest_bytes):
    """A digest of one byte makes different chunks collide; the groups stay right."""
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "")].append(row["doc_id"])
    found = exact_dedup.exact_duplicates(docs, digest_bytes).collect()
    by_text = defaultdict(list)
    for row in found:
        by_text[row["text_sha256"]].append(row)
    assert len(by_text) == len(groups)
    for text, ids in groups.items():
        same = by_text[hashlib.sha256(text.encode()).hexdigest()]
        assert {(x["keep_id"], x["group_size"]) for x in same} == {(min(i for i in ids if i is not None), len(ids))}
        assert [x["doc_id"] for x in same if x["kept"]] == [same[0]["keep_id"]]
    assert rows(exact_dedup.exact_duplicates(empty, digest_bytes)) == []


def test_common_lines(docs, empty):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    texts = [row["text"] or "" for row in docs.collect()]
    counts = Counter(x for text in texts for x in {key(line) for line in text.split("\n")})
    kept = Counter("\n".join(x for x in text.split("\n") if not key(x) or counts[key(x)] < 10) for text in texts)
    assert Counter(row["text"] for row in line_dedup.drop_common_lines(docs, 10).collect()) == kept
    assert rows(line_dedup.drop_common_lines(empty)) == []


def test_near_duplicates(docs, empty):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {row["doc_id"]: row for row in near_duplicates.near_duplicates(docs).collect() if row["doc_id"] not in (None, 7)}
    for i, own in sets.items():
        if i != 7:
            linked = [j for j, other in sets.items() if own & other and 100 * len(own & other) >= 75 * len(own | other)]
            assert (found[i]["n_shingles"], found[i]["component_id"]) == (len(own), min([i, *linked]))
    assert rows(near_duplicates.near_duplicates(empty)) == []


def test_near_duplicates_in_blocks_equal_those_in_one(spark):
    """A chain of texts, each close to the next alone, cut into many blocks."""
    words = [f"w{i}" for i in range(400)]
    chain = spark.createDataFrame([(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(60)], "doc_id long, text string")
    whole, cut = (rows(near_duplicates.near_duplicates(chain, block=block)) for block in (1000, 7))
    assert whole == cut and {row[2] for row in whole} == {0}


def test_contamination(spark, docs, empty):
    items = [(1, " ".join(LONG.split()[50:65])), (2, "Line number"), (3, "A, B"), (4, None), (5, "nowhere at all"), (3, "A, B")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    expected = Counter()
    for row in docs.collect():
        words, hit, names = split(row["text"]), set(), set()
        for item, text in items:
            item_words = split(text)
            size = min(10, len(item_words))
            for i in range(len(item_words) - size + 1) if size else ():
                for k in range(len(words) - size + 1):
                    if words[k : k + size] == item_words[i : i + size]:
                        hit.update(range(k, k + size))
                        names.add(str(item))
        expected[row["doc_id"], len(words), len(hit), tuple(sorted(names))] += 1
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert Counter((x["doc_id"], x["n_words"], x["n_hit"], tuple(x["items"])) for x in found) == expected
    assert rows(decontaminate.find_contamination(empty, benchmark)) == []
    assert all(row["n_hit"] == 0 for row in decontaminate.find_contamination(docs, benchmark.limit(0)).collect())


def test_licenses(docs, empty):
    found = {row["doc_id"]: row["licenses"] for row in licenses.scan_licenses(docs).collect()}
    assert found[9].asDict() == {
        "n_words": 19, "n_base": 3, "first_word": 3, "last_word": 11, "base_labels": "apache,gpl,mit", "labels": "apache,gpl,mit,mpl", "score": 1.0,
    }
    assert (found[4]["n_words"], found[4]["n_base"], found[4]["first_word"], found[4]["labels"], found[4]["score"]) == (0, 0, None, "", 0.0)
    assert rows(licenses.scan_licenses(empty)) == []


def test_main_text(spark):
    """Made-up pages; the box repeats on a site without saying what it is."""
    box = "<section><p>Call now</p></section>"
    page = "<body><nav>Menu</nav><article><h1>T &amp; {0}</h1><p>One <i>two</i>\n three<p>Yes.</p>" + box + "<div class='comments'>nice</div></article><footer>x</footer>"
    rows_in = [(i, f"http://Site.example/{i}", page.format(i)) for i in range(12)] + [(20, None, None), (21, "http://b.example/", "<p>" + "<div>" * 3000 + "deep"), (22, "", "plain")]
    pages = spark.createDataFrame(rows_in, "page_id long, url string, html string")
    found = {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()}
    assert found == {i: f"T & {i}\nOne two three\nYes." for i in range(12)} | {20: "", 21: "deep", 22: "plain"}
    assert rows(extract_main_text(pages.limit(0))) == []


def test_main_text_keeps_articles_that_recur_as_a_whole(spark):
    """Made-up pages: one article at many addresses, wrapped in a container."""
    page = "<article><div><h1>Title</h1><p>All of the text.</p></div></article>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i in range(12)], "page_id long, url string, html string")
    assert [row["text"] for row in extract_main_text(pages).collect()] == ["Title\nAll of the text."] * 12


def test_main_text_keeps_articles_that_nearly_recur(spark):
    """Made-up pages: one story beside a counter that differs, and a box in different articles."""
    story, box = "<div><p>The harbour was empty.</p><p>Nobody knew why.</p></div>", "<div>Call now</div>"
    near = [(i, f"http://a.example/{i}", f"<article><h1>News</h1>{story}<p>Read {i} times</p></article>") for i in range(12)]
    own = [(i, f"http://a.example/{i}", f"<article><p>{'Another tale. ' * i}</p>{box}</article>") for i in range(20, 32)]
    pages = spark.createDataFrame(near + own, "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()} == {
        **{i: f"News\nThe harbour was empty.\nNobody knew why.\nRead {i} times" for i in range(12)},
        **{i: ("Another tale. " * i).strip() for i in range(20, 32)},
    }


def test_texts_without_letters_or_labels(spark):
    """Fractions, circled and Roman numerals are no letters; without labels all documents score alike."""
    classifier = language.CompressionClassifier({"en": b"the ship left the harbour", "de": b"das schiff verliess den hafen"})
    odd = spark.createDataFrame([(i, text) for i, text in enumerate(["12 \u00bd", "\u2460 \u2167", "a"])], "doc_id long, text string")
    found = {r["doc_id"]: r["language"]["lang_pred"] for r in language.identify_languages(odd, classifier).collect()}
    assert found[0] == found[1] == "und" != found[2]
    ranker = quality.learn_quality(odd.limit(0), odd.selectExpr("doc_id", "1 quality"))
    assert {r["quality_score"] for r in quality.score_quality(odd, ranker).collect()} == {0.5}


def test_main_text_drops_template_blocks_of_one_section_of_a_large_site(spark):
    """Made-up pages: 12 of 400 hold the same box."""
    page = "<article><p>Text {0}</p>{1}</article>"
    rows_in = [(i, f"http://a.example/{i}", page.format(i, "<div>Call now</div>" if i < 12 else "")) for i in range(400)]
    pages = spark.createDataFrame(rows_in, "page_id long, url string, html string")
    assert {row["page_id"]: row["text"] for row in extract_main_text(pages).collect()} == {i: f"Text {i}" for i in range(400)}


@pytest.mark.parametrize("skipped", [
    "<script>for(i=0;i<n;i++){s+=i}</script>", "<nav><script>if(a<b)c='</nav>'</script>Menu</nav>", "<p class=ad>Buy<p>", "<p class=ad>Buy<div></div>",
    "<ul><li class=share>Share<li>", "<ul><li class=share><p>Share<li>", "<ul><li class=share>Share</ul>", "<table><tr class=ad><td>Buy<tr><td>", "<table><td class=ad><div>Buy<td>",
    "<div><p class=ad>Buy</div>", "<svg><svg></svg><title>Icon</title>x</svg>",
])
def test_main_text_goes_on_after_skipped_elements(skipped):
    """Made-up pages."""
    assert main_text(f"<article><p>Before</p>{skipped}After<p>More</p><p>End</p></article>") == "Before\nAfter\nMore\nEnd"


@pytest.mark.parametrize("wrapper", [
    "div class='content has-sidebar'", "div id=no-comments", "div class=social-studies", "div class='with-header'", "div class=sidebar", "form id=page", "div data-id=menu",
])
def test_main_text_keeps_what_wrappers_hold(wrapper):
    """Made-up pages."""
    story, beside = "<article><p>Story</p></article>", "<div class=related-posts><article>Other</article></div><ol id=comment-list><li><article class=comment-body>Nice</article></ol>"
    assert main_text(f"<head><title>T</title><body><{wrapper}>{story}{beside}</div></form>") == "Story"
    if wrapper not in ("div class=sidebar", "form id=page"):
        assert main_text(f"<{wrapper}><p>Story</p><div class='site-footer'>Imprint</div><div class='ad-300x250'>Buy</div></div>") == "Story"


def test_languages_and_quality_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    classifier = language.CompressionClassifier(language.learn_dictionaries(docs.where("doc_id % 3 > 0")))
    held_out = language.identify_languages(docs.where("doc_id % 3 = 0"), classifier)
    assert held_out.selectExpr("avg(int(language.lang_pred = lang))").first()[0] > 0.95
    assert classifier.classify("12 !")[0] == classifier.classify("")[0] == "und"
    ranker = quality.learn_quality(docs, labels.where("doc_id % 3 > 0"))
    scored = quality.score_quality(docs.where("doc_id % 3 = 0"), ranker).join(labels, "doc_id")
    assert scored.selectExpr("avg(int((quality_score >= 0.3) = (quality = 1)))").first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= row["quality_score"] <= 1 for row in quality.score_quality(odd, ranker).collect())


def test_quality_is_learnt_from_every_labelled_document(spark):
    """Made-up texts in several groups; whichever alone holds bars, the model knows of bars."""
    texts = ["A plain sentence about the weather. " * (1 + i % 7) if i % 2 else "BUY NOW!!! $$$ " * (1 + i % 5) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "doc_id % 2 quality")
    last = docs.orderBy(F.xxhash64("doc_id").desc()).first()["doc_id"]
    docs = docs.withColumn("text", F.when(F.col("doc_id") == last, F.concat("text", F.lit("|||"))).otherwise(F.col("text")))
    ranker = quality.learn_quality(docs, labels, 50)
    assert ranker.centre[3] > 0
    assert all((row["quality_score"] >= 0.3) == row["doc_id"] % 2 for row in quality.score_quality(docs, ranker).collect())


def test_dictionaries_hold_different_texts(spark):
    docs = spark.createDataFrame([("en", text) for text in ["one", "two", "three"] for _ in range(5)], "lang string, text string")
    assert sorted(language.learn_dictionaries(docs, 3)["en"].split()) == [b"one", b"three", b"two"]


def test_language_stage_drops_texts_without_clear_lead(spark):
    """Made-up texts: one in each language and one in both, in parts of nearly equal length."""
    english = "The children are in the house and the others went out to play in the garden with their friends. " * 5
    german = "Die Kinder sind heute zu Hause, aber unsere Nachbarn gehen lieber mit ihrem Hund durch den Wald. " * 5
    docs = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, english + german, None)], "doc_id long, text string, lang string")
    assert sorted(row["doc_id"] for row in stages.keep_known_language(docs).collect()) == [1, 2]


def test_stages_keep_clean_documents_and_columns(docs):
    kept = stages.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or "") for row in kept.collect())
    assert set(texts.values()) == {1} and len(texts) == len({re.sub(r"[\x20\x09-\x0D]+", " ", x["text"] or "") for x in docs.collect()})


def test_pipeline_packs_what_the_stages_keep(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = corpus_pipeline.run(spark, root)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{root}/documents.parquet").count()
