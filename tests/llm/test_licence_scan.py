import random

from stratus.llm.licence_scan import NOTICES, compile_notices, scan
from tests.llm.conftest import made_up_text


def test_notices_are_found_anywhere_and_only_if_nearly_whole(spark):
    rng = random.Random(6)
    rows = []
    for i, (name, text) in enumerate(NOTICES):
        before, after = made_up_text(rng, rng.randint(0, 300)), made_up_text(rng, rng.randint(0, 300))
        rows.append((i, f"{before}\n{text.upper()}\n{after}", name))
        words = text.split()
        if len(words) > 20:
            rows.append((100 + i, " ".join([before, *words[:-2], "other", "words", after]), name))
        rows.append((200 + i, " ".join([before, *words[:len(words) // 2], after]), None))
    rows += [(300, "", None), (301, None, None), (302, "Licensed", None), (None, "licensed " * 500, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, licences string")
    found = scan(docs).collect()
    assert len(found) == len(rows)
    assert [(r.row.doc_id, r.licences) for r in found if r.licences != ([r.row.licences] if r.row.licences else [])] == []


def test_own_notices_and_no_documents(spark):
    own = compile_notices(spark, [("house", "free for all uses in this house"), ("nothing", " . ")])
    docs = spark.createDataFrame([(1, "It is free for all uses, in this house!"), (2, "free for all")], "doc_id bigint, text string")
    assert {r.row.doc_id: r.licences for r in scan(docs, own).collect()} == {1: ["house"], 2: []}
    assert scan(docs.where("false"), own).collect() == []


def test_usual_wordings_of_common_licences(spark):
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License {}as published by the Free Software Foundation"
    known = [
        ("GPL", gnu.format("program", "", "")), ("GPL-2.0", gnu.format("program", "", "version 2 ")), ("LGPL", gnu.format("library", "Lesser ", "")),
        ("AGPL", gnu.format("program", "Affero ", "")), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC0-1.0", "Licensed under CC0 1.0."), ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ]
    docs = spark.createDataFrame([(name, f"One two three. {text} Four five six.") for name, text in known], "licence string, text string")
    assert [(r.row.licence, r.licences) for r in scan(docs).collect() if r.licences != [r.row.licence]] == []
