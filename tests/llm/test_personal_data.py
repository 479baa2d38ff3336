import random
import re

import pytest
from pyspark.sql import functions as F

from stratus.llm.personal_data import KINDS, disclosing_terms, find_personal_data, sanitised, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up personal data.
TEXTS = [
    "write to a.b@c-d.example.org, or x@y.z_q@r.st.", "@a.b a@b a@b. .@c.d..@e.f é@f.g ü.h@i.jé", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.0255.0 1..2.3.4.5",
    "4539 1488 0343 6467 and 4539148803436467, 4539-1488-0343-6468", "5 4539148803436467", "4539148803436467 1", "4--4539148803436467",
    "45391488034364674539148803436467", "+1 (555) 010-9999. +49 30 123 +1234567890123456 ++4930123456-", "😀😀 a@b.cd 😀 +4930123456 9.9.9.9", "", None,
    " ".join(f"u{i}@host{i}.net" for i in range(300)), "7" * 50_000, "a" * 50_000 + "@", "1 " * 3000,
]


def luhn(digits):
    return sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        if kind != "email" or len(text or "") < 40_000:  # the plain pattern takes too long on one endless word
            found += [(m.start(), KINDS.index(kind), m.end(), kind) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


@pytest.fixture()
def texts(spark):
    rng = random.Random(8)
    noise = ["".join(rng.choices("0123456789 .-+()@aB_", k=200)) for _ in range(300)]
    return spark.createDataFrame(list(enumerate(TEXTS + noise)) + [(None, "q@r.st")], "doc_id bigint, text string")


def test_direct_identifiers_equal_the_plain_patterns(texts):
    rows = find_personal_data(texts).select("row.*", span_list(F.col("base")).alias("found")).collect()
    assert len(rows) == texts.count()
    assert [(r.doc_id, r.found) for r in rows if r.found != plain_spans(r.text)] == []


def test_a_name_that_gives_an_address_away_is_found_everywhere(spark):
    # Made-up people and addresses.
    rows = [(i, f"On day {i} Mirabel wrote from mira@post.example about The {'abcdefgh'[i]} Garden") for i in range(6)]
    rows += [(10 + i, f"The weather {i} is fine and The garden grows") for i in range(40)]
    rows += [(100 + i, f"On day {i} somebody wrote from home about the rain") for i in range(40)]
    rows += [(60, "Nobody saw Mirabel today"), (61, None), (None, "Mirabel again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {t for r in disclosing_terms(docs).collect() for t in r.terms} == {"Mirabel", "Garden"}
    found = {r.doc_id: r for r in find_personal_data(docs).select("row.*", "spans", sanitised(F.col("row.text"), F.col("spans")).alias("clean")).collect()}
    assert found[60].clean == "Nobody saw [term] today"
    assert found[0].clean == "On day 0 [term] wrote from [email] about The a [term]"
    assert found[None].spans == [] and found[61].spans == []


def test_copies_are_no_evidence(spark):
    docs = spark.createDataFrame([(i, "Mirabel has mira@post.example") for i in range(9)], "doc_id bigint, text string")
    assert disclosing_terms(docs).collect() == []
    assert find_personal_data(docs.where("false")).collect() == []


def test_copies_do_not_hide_a_disclosing_name(spark):
    # Made-up people and addresses.
    told = [f"{word} Mirabel mira@post.example" for word in ("today", "later", "never")]
    rows = [(i, told[i % 3]) for i in range(60)] + [(100 + i, f"the weather of day {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.terms for r in disclosing_terms(docs).collect()} == {i: ["Mirabel"] for i in range(60)}


def test_names_of_any_script_and_case_are_found(spark):
    # Made-up people and addresses.
    names = ["mira_k92", "mirabel", "Bo", "ميرابيل", "मीराबेल", "米拉贝"]
    rows = [(10 * n + i, f"{'abc'[i]} {name} u{n}@post.example") for n, name in enumerate(names[:5]) for i in range(3)]
    rows += [(50 + i, f"{'晴雨雪'[i]}天{names[5]}u5@post.example") for i in range(3)]
    rows += [(100 + i, f"the weather of day {i} 今天") for i in range(200)]
    rows += [(400 + n, f"we saw {name}, again") for n, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_personal_data(docs).where("row.doc_id >= 100").select("row.doc_id", sanitised(F.col("row.text"), F.col("spans")).alias("clean"), "row.text")
    assert {r.clean for r in found.collect() if r.clean != r.text} == {"we saw [term], again"}
    assert {r.doc_id for r in found.collect() if r.clean != r.text} == {400 + n for n in range(6)}
