"""License texts that do not name their license; the surrounding words are made up."""

import re

from ledgerline.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including the rights to use it."""
BSD = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products
 * derived from this software without permission."""
APACHE = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OF ANY KIND."""
ZERO = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["licenses"] for row in licenses.scan_licenses(docs).collect()}
    return [(found[i]["labels"], found[i]["base_labels"], found[i]["score"]) for i in range(len(texts))]


def test_unnamed_texts_get_their_labels(spark):
    texts = [MIT, BSD, APACHE, f"{MIT}\n{BSD}", "Distributed software is useful; permission was granted.", "x " * 50_000 + MIT]
    assert labels(spark, texts) == [("mit", "", 0.9), ("bsd", "", 0.9), ("apache", "", 0.9), ("bsd,mit", "", 0.9), ("", "", 0.0), ("mit", "", 0.9)]


def test_the_longer_of_two_overlapping_sentences_counts(spark):
    longer = ZERO + ", provided that the above copyright notice appears in all copies."
    assert [found for found, *_ in labels(spark, [ZERO + ".", longer])] == ["0bsd", "isc"]


def test_every_sentence_is_found_alone(spark):
    texts = [words.replace("...", "some made-up holder") for _, words in licenses.SENTENCES]
    assert [words for words in texts if not re.search(licenses._GATE, words)] == []
    missing = [(label, found) for (label, _), (found, *_) in zip(licenses.SENTENCES, labels(spark, texts)) if label not in found.split(",")]
    assert missing == []
