"""License detection by ordered signature rules, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: label: what the license is called, in lower-case words.
LICENSES = {
    "0bsd": ["0bsd", "zero clause bsd"],
    "afl": ["afl", "academic free"],
    "agpl": ["agpl", "affero general public", "gnu affero general public"],
    "apache": ["apache"],
    "apsl": ["apsl", "apple public source"],
    "artistic": ["artistic"],
    "blueoak": ["blue oak model"],
    "bsd": ["bsd"],
    "bsl": ["bsl", "boost software"],
    "busl": ["busl", "business source"],
    "bzip2": ["bzip2"],
    "cc-by": ["cc by", "creative commons attribution"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-nc-nd": ["cc by nc nd", "creative commons attribution noncommercial noderivatives"],
    "cc-by-nc-sa": ["cc by nc sa", "creative commons attribution noncommercial sharealike"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc0": ["cc0", "creative commons zero"],
    "cddl": ["cddl", "common development and distribution"],
    "cecill": ["cecill"],
    "cpl": ["cpl", "common public"],
    "ecl": ["ecl", "educational community"],
    "efl": ["eiffel forum"],
    "elastic": ["elastic"],
    "epl": ["epl", "eclipse public"],
    "eupl": ["eupl", "european union public"],
    "fdl": ["gfdl", "free documentation", "gnu free documentation"],
    "gpl": ["gpl", "general public", "gnu general public"],
    "ijg": ["ijg", "independent jpeg group"],
    "imagemagick": ["imagemagick"],
    "isc": ["isc"],
    "lgpl": ["lgpl", "lesser general public", "gnu lesser general public", "library general public"],
    "lppl": ["lppl", "latex project public"],
    "mit": ["mit", "expat"],
    "mpl": ["mpl", "mozilla public"],
    "ms-pl": ["ms pl", "microsoft public"],
    "ms-rl": ["ms rl", "microsoft reciprocal"],
    "mulan": ["mulan psl", "mulan permissive software"],
    "ncsa": ["ncsa"],
    "odbl": ["odbl", "open database"],
    "ofl": ["ofl", "sil open font"],
    "openssl": ["openssl"],
    "osl": ["osl", "open software"],
    "php": ["php"],
    "postgresql": ["postgresql"],
    "python": ["psf", "python software foundation"],
    "qpl": ["qpl", "q public"],
    "ruby": ["ruby"],
    "sspl": ["sspl", "server side public"],
    "unlicense": ["unlicense"],
    "vim": ["vim"],
    "w3c": ["w3c software"],
    "wtfpl": ["wtfpl"],
    "x11": ["x11"],
    "zlib": ["zlib"],
    "zpl": ["zpl", "zope public"],
}
#: Ways to name a license, surest first: a pattern around the name and its confidence.
FORMS = [
    ("spdx license identifier {}", 1.0),
    ("(?:licen[sc]ed|released|distributed|available|provided|published) (?:\\w+ ){{0,3}}under (?:the )?(?:terms of the )?{}(?: licen[sc]e)?", 0.95),
    ("{}(?: public| software)? licen[sc]e", 0.85),
    ("licen[sc]e (?:is |as )?(?:the )?{}", 0.7),
]
#: Sentences that tell a license whose text does not name it: (label, words), where ... stands for up to 12 words.
SENTENCES = [
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("agpl", "prominently offer all users interacting with it remotely through a computer network"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "neither the name of ... nor the names of ... contributors may be used to endorse or promote products derived from this software"),
    ("bsd", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsl", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl", "grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc0", "to the extent possible under law ... has waived all copyright and related or neighboring rights"),
    ("elastic", "you may not provide the software to third parties as a hosted or managed service"),
    ("fdl", "to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ijg", "this software is based in part on the work of the independent jpeg group"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("json", "the software shall be used for good not evil"),
    ("lgpl", "this library is distributed in the hope that it will be useful but without any warranty"),
    ("mit", "to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("ncsa", "to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("ofl", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("python", "psf is making python available to licensee on an as is basis"),
    ("sspl", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("x11", "except as contained in this notice the name of ... shall not be used in advertising or otherwise to promote the sale"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
]
#: Phrases that always count: (words, label).
BASE = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: What stands between words: ASCII characters other than digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What a text must contain for any rule to apply.
_GATE = r"(?i)licen[sc]e|spdx|\bunder\b|software|permi|distribut|this\s+notice|hereby|third\s+parties|computer\s+network|useful\s+document"


def rules() -> list[tuple[int, str, list[str], str, float]]:
    """(priority, label, keywords of which a text must hold one, pattern, confidence).

    One rule for every sentence, then one for every form and license.
    """
    gap = " (?:[^ ]+ ){0,12}?"
    sentences = [(0, label, [words.split(" ... ")[0]], f"(?<= ){words.replace(' ... ', gap)}(?= )", 0.9) for label, words in SENTENCES]
    return sentences + [
        (form, label, names, "(?<= )" + around.format("(?:" + "|".join(sorted(names, key=len, reverse=True)) + ")") + "(?= )", confidence)
        for form, (around, confidence) in enumerate(FORMS, 1)
        for label, names in LICENSES.items()
    ]


def _starts(text: Column, pattern: Column) -> Column:
    """(first word, word after the last) of every match of a pattern in words joined by single spaces."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    words = lambda part: F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))
    found = F.aggregate(
        F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, match: F.struct(words(gap).alias("gap"), words(match).alias("match"))),
        F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + x["gap"] + x["match"]).alias("at"),
            F.concat(done["spans"], F.array(F.struct((done["at"] + x["gap"]).alias("first"), (done["at"] + x["gap"] + x["match"] + 1).alias("last")))).alias("spans"),
        ),
    )
    return found["spans"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license mentions in every whole text.

    A text is reduced to its words. Most texts lack the words that every rule
    needs and end there. For the rest, each rule whose keyword occurs is
    matched. Of overlapping finds, one that lies within another is dropped, and
    of finds with the same span the rule that comes first stays. The phrases of
    ``BASE`` count wherever their words stand in a row, whatever else is found.

    ``docs`` needs ``text``; null has no words. Each row is judged on its own.

    Returns the columns of ``docs`` and a struct ``licenses``, which replaces a
    column of that name: n_words, n_base, first_word and last_word (smallest and
    largest start of a base phrase, from 0, else null), base_labels and labels
    (distinct, sorted, joined by commas) and score (the highest confidence among
    the finds; 1 for a base phrase, 0 for none).
    """
    docs = docs.drop("licenses")
    # The spaces make every text begin and end with a separator, so that the parts are "", the words, "".
    parts = F.split(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")), _BETWEEN, -1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    named = F.col("text").rlike(_GATE)
    joined = F.when(named, F.translate(F.array_join("_parts", " "), upper, lower))
    known = F.array(*(
        F.struct(F.lit(i).alias("form"), F.lit(label).alias("label"), F.array(*(F.lit(f" {name} ") for name in names)).alias("words"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"))
        for i, label, names, pattern, sure in rules()
    ))
    base = F.array(*(
        F.struct(F.lit(-1).alias("form"), F.lit(label).alias("label"), F.array(F.lit(f" {phrase} ")).alias("words"), F.lit(f"(?<= ){phrase}(?= )").alias("pattern"), F.lit(1.0).alias("sure"))
        for phrase, label in BASE
    ))

    def finds(table: Column) -> Column:
        near = F.filter(table, lambda rule: F.exists(rule["words"], lambda name: F.contains(F.col("_joined"), name)))
        return F.flatten(F.transform(near, lambda rule: F.transform(
            _starts(F.col("_joined"), rule["pattern"]),
            lambda span: F.struct(span["first"].alias("first"), (-span["last"]).alias("end"), rule["form"].alias("form"), rule["label"].alias("label"), rule["sure"].alias("sure")),
        )))

    # Sorted by first word, longest first: a find lies within an earlier one if it ends no later.
    kept = F.aggregate(
        F.array_sort(finds(known)),
        F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure")),
        lambda done, x: F.when(-x["end"] <= done["reach"], done).otherwise(F.struct(
            (-x["end"]).alias("reach"), F.array_union(done["labels"], F.array(x["label"])).alias("labels"), F.greatest(done["sure"], x["sure"]).alias("sure")
        )),
    )
    own = docs.columns
    found = docs.withColumn("_parts", parts).select(*own, (F.size("_parts") - 2).cast("long").alias("_n_words"), joined.alias("_joined"))
    found = found.select(*own, "_n_words", F.when(F.col("_joined").isNotNull(), F.struct(finds(base).alias("base"), kept.alias("kept"))).alias("_found"))
    starts = F.transform("_found.base", lambda x: x["first"].cast("long"))
    labels = F.coalesce(F.array_distinct(F.transform("_found.base", lambda x: x["label"])), F.array().cast("array<string>"))
    others = F.coalesce(F.col("_found.kept.labels"), F.array().cast("array<string>"))
    return found.select(*own, F.struct(
        F.col("_n_words").alias("n_words"),
        F.coalesce(F.size("_found.base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, others)), ",").alias("labels"),
        F.when(F.size(labels) > 0, 1.0).otherwise(F.coalesce(F.col("_found.kept.sure"), F.lit(0.0))).alias("score"),
    ).alias("licenses"))
