"""Each corpus operation over the tables of a data folder, reduced to comparable columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontaminate,
    exact_dedup,
    language,
    licenses,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    retrieval_packing,
    token_files,
    whitening,
)
from ledgerline.sources.writer import remove_at_exit, scratch_path

TOKENIZER = "byte_bpe_50k.json"
#: Lower case and without white space, which suits comparing texts by their words.
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack(docs: DataFrame) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1,024 tokens."""
    packed = packing.pack_documents(docs, tokenizer_path(), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed."""
    return pack(_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and list what they hold when read back."""
    folder = scratch_path(spark, "token-file-set")
    files = token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_path(), end_id=0)
    remove_at_exit(spark, folder)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to the removal of shared lines, and a digest of the rest."""
    cleaned = line_dedup.drop_common_lines(_table(spark, root, "documents"), min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside fold 0 of 5."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    ranker = quality.learn_quality(docs, labels.where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    score = F.col("quality_score")
    scored = quality.score_quality(docs.select("doc_id", "text"), ranker)
    return scored.select("doc_id", held_out, score.alias("score"), (score >= quality.GOOD).cast("int").alias("predicted"))


def _language_classifier(docs: DataFrame) -> language.CompressionClassifier:
    """Learnt from documents outside fold 2 of 4."""
    return language.CompressionClassifier(language.learn_dictionaries(docs.where(_fold(4) != 2)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from documents outside fold 2 of 4."""
    docs = _table(spark, root, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), _language_classifier(docs))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "language.lang_pred", "language.score")


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.extract_main_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), size=5, share=75)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontaminate.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        digest.alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened components of every valid embedding, one a row."""
    vectors = whitening.fixed_point(_table(spark, root, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    learnt = whitening.learn_whitening(vectors, components=16)
    if learnt is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    shares = F.array(*(F.lit(float(value / learnt.trace)) for value in learnt.values))
    rows = whitening.whiten(vectors, learnt).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learnt.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(learnt.identity_error).alias("identity_error"),
    )


def related_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens that hold related documents."""
    tokenizer = tokenizer_path(name=WORD_TOKENIZER)
    packed = retrieval_packing.pack_by_retrieval(_table(spark, root, "documents"), tokenizer, capacity=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=20)
