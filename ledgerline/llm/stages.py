"""Corpus operations as filters: documents in, the documents worth keeping out.

Every function returns the columns of its input. Documents are recognised by
``doc_id``; rows that share one stay or go together, except for repeated equal
texts, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import find_contamination
from ledgerline.llm.exact_dedup import exact_duplicates
from ledgerline.llm.language import CompressionClassifier, identify_languages, learn_dictionaries
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.sources.writer import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not among ``dropped``; ids compare as in GROUP BY, null with null."""
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["_dropped_id"]), "left_anti")


def keep_known_language(docs: DataFrame) -> DataFrame:
    """Drop texts that no language fits clearly better than the others, among them those without letters.

    The languages are learnt from the column ``lang`` of the same documents.
    """
    found = identify_languages(docs, CompressionClassifier(learn_dictionaries(docs)))
    return found.where(~F.col("language.rejected")).select(docs.columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id of each group of equal texts."""
    groups = materialize(exact_duplicates(docs), "exact-duplicates")
    again = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept")).where("kept > 0 and rows > kept")
    rest = _without(docs, groups.where("not kept").select("doc_id").join(again.select("doc_id"), "doc_id", "left_anti"))
    if again.isEmpty():
        return rest
    # Rows that repeat an id: of those with equal texts one stays.
    again = again.select(F.col("doc_id").alias("_repeated_id"))
    same_id = docs["doc_id"].eqNullSafe(again["_repeated_id"])
    repeated = docs.join(again, same_id, "left_semi")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    kept = groups.where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
    repeated = repeated.withColumn("_text", F.sha2(text.cast("binary"), 256)).dropDuplicates(["doc_id", "_text"])
    repeated = repeated.join(kept, repeated["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.col("_text") == F.col("_kept_text")), "left_semi")
    return rest.join(again, same_id, "left_anti").unionByName(repeated.drop("_text"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents in which any ten consecutive words of a benchmark item stand."""
    return _without(docs, find_contamination(docs, benchmark).where("n_hit > 0"))
