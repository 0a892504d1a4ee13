"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices, texts

UNKNOWN = "und"
#: ASCII characters other than a-z say nothing about the language.
_LETTERS_ONLY = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of text that are judged together, about a paragraph.
SEGMENT = 400
#: Lead that a prediction needs. Labelled texts that stay below are a few words long or of mixed language.
MIN_LEAD = 0.1


def _words(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def learn_dictionaries(labelled: DataFrame, texts_per_language: int = 100) -> dict[str, bytes]:
    """Example text of each language, for use as a raw-content dictionary.

    ``labelled`` has ``text`` and ``lang``. A language is represented by at most
    ``texts_per_language`` different whole texts, those with the smallest hashes, so what
    comes to the driver depends on the number of languages alone. Rows without
    language or text teach nothing.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Chosen by hash alone, so that only the texts that teach are moved.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = known.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= texts_per_language).drop("rank")
    rows = known.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").collect()
    found: dict[str, list[bytes]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(_words(row["text"]))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


@dataclass
class CompressionClassifier:
    """Names the language whose dictionary lets a text shrink most.

    A text is judged paragraph by paragraph, and the languages share its length
    by how small each makes the paragraphs: a long quotation in another
    language, which only that language's dictionary shortens much, then counts
    no more than its length.
    """

    dictionaries: dict[str, bytes]
    #: Bytes by which one more saved byte multiplies the odds of a language by e.
    temperature: float = 4.0

    def __post_init__(self):
        self._languages = sorted(self.dictionaries)
        self._compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self):
        return {**self.__dict__, "_compressors": []}

    def _prepare(self) -> None:
        settings = zstandard.ZstdCompressionParameters(
            window_log=19, chain_log=17, hash_log=17, search_log=2, min_match=4, target_length=16,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=False,
        )
        for language in self._languages:
            words = zstandard.ZstdCompressionDict(self.dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))

    def classify(self, text: str) -> tuple[str, float, float]:
        """(language, its share of the text, its lead over the second); ties go to the first in order."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        if not self._compressors:
            self._prepare()
        data = _words(text) or text.encode()
        step = -(-len(data) // max(1, round(len(data) / SEGMENT)))
        shares = np.zeros(len(self._languages))
        for start in range(0, len(data), step):
            part = data[start : start + step]
            sizes = np.array([len(x.compress(part)) for x in self._compressors])
            odds = np.exp((sizes.min() - sizes) / self.temperature)
            shares += odds * (len(part) / len(data) / odds.sum())
        best = int(shares.argmax())
        second = np.partition(shares, -2)[-2] if len(shares) > 1 else 0.0
        return self._languages[best], min(1.0, float(shares[best])), float(shares[best] - second)


def identify_languages(docs: DataFrame, classifier: CompressionClassifier, min_lead: float = MIN_LEAD) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``text``. A text that is null or has no letter is ``und``. A
    prediction is marked as rejected if it is ``und`` or its share of the text is
    not more than ``min_lead`` ahead of the second-best language's.

    Returns the columns of ``docs`` and a struct ``language`` of lang_pred,
    score (0 to 1), lead and rejected; it replaces a column of that name.
    Repeated rows are judged alike.
    """
    docs = docs.drop("language")
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("lead", pa.float64()), ("rejected", pa.bool_())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [classifier.classify(text) for text in texts(batch.column("text"))]
            rows = [{"lang_pred": x, "score": y, "lead": z, "rejected": x == UNKNOWN or z <= min_lead} for x, y, z in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, result)], names=[*batch.schema.names, "language"])

    schema = docs.select("*", F.expr("named_struct('lang_pred', '', 'score', 0D, 'lead', 0D, 'rejected', true)").alias("language")).schema
    return docs.mapInArrow(predict, schema)
