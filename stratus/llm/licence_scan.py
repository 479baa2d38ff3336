"""Find licence notices in documents.

The words of a document and of each notice are cut into five-word shingles.
For every length of notice the document is covered by overlapping windows, laid
so that a notice anywhere in the text lies whole inside some window and makes up
at least four fifths of it.  Windows and notices are compared by MinHash in bands
of one value: with a similarity of 0.64 or more (a notice with a fifth of its
shingles changed) eight bands agree somewhere with a probability over 0.9997.
What is retrieved is then verified: at least ``containment`` of the notice's own
shingles must stand in the window.

Signatures are only computed for texts that hold one of the words without which
no notice can reach the required containment (the longest word of each shingle
that a match cannot do without), so nothing is lost by it.

The notices given here cover MIT, Apache-2.0, GPL (2.0, 3.0 or no version), LGPL
and AGPL (any version), BSD, ISC, MPL-2.0, Unlicense, CC0-1.0 and the six Creative
Commons 4.0 licences, in English.  Others are only found with notices of one's own.

Only DataFrame functions are used, and every document is handled in its own row
without a join or shuffle.  NULL, empty and very short texts have no licence (a
text or notice of fewer than five words is one shingle); repeated rows and rows
without an id are scanned like any others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text_spans import let

SHINGLE, BANDS = 5, 8

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Licences and the wording of their usual notices.  Where only the last words tell two licences or versions apart,
# a notice has at most eight words: then all its shingles are needed for 0.8 containment.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    *((f"GPL-{v}.0", f"{start} the GNU General Public License {version}{v}")
      for v in (2, 3) for start, version in (("under", "version "), ("of", "version "), ("under", "v"))),
    ("LGPL", "under the GNU Lesser General Public License"),
    ("LGPL", "terms of the GNU Lesser General Public License"),
    ("LGPL", "terms of the GNU Library General Public License"),
    ("AGPL", "under the GNU Affero General Public License"),
    ("AGPL", "terms of the GNU Affero General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Licensed under the BSD 2-Clause"),
    ("BSD", "Licensed under the BSD 3-Clause"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "under the CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in _CREATIVE_COMMONS),
    *((f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International License") for kind, name in _CREATIVE_COMMONS.items()),
)


@dataclass(frozen=True)
class Template:
    licence: str
    words: list[str]
    shingles: list[int]
    signature: list[int]


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all five-word shingles in order."""
    def hashed(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.array_join(F.slice(words, i + 1, F.lit(SHINGLE)), " ")))
        return F.when(F.size(words) > 0, hashes).otherwise(F.expr("cast(array() as array<bigint>)"))

    return let(words, hashed)


def _permuted(shingles: Column) -> Column:
    """The shingles' values under each of the hash functions."""
    def under(band: int) -> Column:
        return F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band)))

    return F.array(*map(under, range(BANDS)))


def _least(values: Column, start: Column, size: Column) -> Column:
    return F.array_min(F.slice(values, start + 1, size))


def compile_notices(spark: SparkSession, notices=NOTICES) -> list[Template]:
    """Shingles and signatures of a given list of notices."""
    rows = spark.createDataFrame([(name, text) for name, text in notices], "licence string, text string")
    rows = rows.select("licence", words_of(F.col("text")).alias("words")).withColumn("shingles", shingles_of(F.col("words")))
    rows = rows.withColumn("signature", F.transform(_permuted(F.col("shingles")), F.array_min))
    return [Template(r.licence, r.words, r.shingles, r.signature) for r in rows.where("size(words) > 0").collect()]


def necessary_words(templates: list[Template], containment: float) -> list[str]:
    """Words of which any text that contains enough of some notice holds at least one."""
    found = set()
    for t in templates:
        n = len(t.shingles)
        spare = n - ceil(containment * n) + 1  # a match holds one of any so many shingles
        groups = [t.words[i:i + SHINGLE] for i in range(n)]
        best = sorted(groups, key=lambda g: -max(map(len, g)))[:spare]
        found.update(max(g, key=len) for g in best)
    return sorted(found)


def licences_in(text: Column, templates: list[Template], containment: float = 0.8) -> Column:
    """Sorted array of the licences whose notices stand in the text."""
    def longs(values) -> Column:
        return F.array(*[F.lit(v) for v in values])

    def in_document(shingles: Column) -> Column:
        def retrieved(permuted: Column) -> Column:
            return F.array(*[F.when(has_notice(shingles, permuted, t), F.lit(t.licence)) for t in templates])

        return let(_permuted(shingles), retrieved)

    def has_notice(shingles: Column, permuted: Column, t: Template) -> Column:
        n = len(t.shingles)
        step = n // 4 + 1
        size, needed = F.lit(n + step - 1), ceil(containment * n)

        def matches(start: Column) -> Column:
            alike = reduce(or_, (_least(permuted[b], start, size) == t.signature[b] for b in range(BANDS)))
            shared = F.size(F.array_intersect(F.slice(shingles, start + 1, size), longs(t.shingles)))
            return F.when(alike, shared >= needed).otherwise(False)

        # A match holds one of any n - needed + 1 shingles of the notice.
        possible = F.arrays_overlap(shingles, longs(t.shingles[:n - needed + 1]))
        return possible & F.exists(F.sequence(F.lit(0), F.greatest(F.size(shingles) - 1, F.lit(0)), F.lit(step)), matches)

    gate = let(F.lower(text), lambda t: reduce(or_, (F.contains(t, F.lit(w)) for w in necessary_words(templates, containment))))
    found = let(shingles_of(words_of(text)), lambda s: F.when(F.size(s) > 0, in_document(s)))
    none = F.expr("cast(array() as array<string>)")
    return F.coalesce(F.when(gate, F.array_sort(F.array_distinct(F.array_compact(found)))), none)


def scan(docs: DataFrame, templates: list[Template] | None = None, containment: float = 0.8) -> DataFrame:
    """(row, licences) for every row of ``docs``."""
    templates = compile_notices(docs.sparkSession) if templates is None else templates
    return docs.select(F.struct("*").alias("row"), licences_in(F.col("text"), templates, containment).alias("licences"))
