import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm.exact_dedup import drop_duplicates, mark_duplicates, sha256_hex


def weak_digest(text):
    """A digest that many different texts share."""
    return F.substring(F.sha2(text, 256), 1, 1)


@pytest.mark.parametrize("digest", [sha256_hex, weak_digest])
def test_groups_equal_those_of_a_plain_comparison(documents, odd_texts, digest):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[text or ""].append(doc_id)
    wanted = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        code = hashlib.sha256(text.encode()).hexdigest()[:64 if digest is sha256_hex else 1]
        wanted += [(str(i), str(keep), len(ids), i == keep, code) for i in ids]
    rows = mark_duplicates(documents, salts=3, digest=digest).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.digest) for r in rows) == sorted(wanted)


def test_one_row_of_each_text_stays(documents, odd_texts):
    kept = drop_duplicates(documents, salts=3)
    assert kept.dtypes == documents.dtypes
    best = {}
    for doc_id, text in odd_texts:
        best[text or ""] = max(best.get(text or "", -1), -1 if doc_id is None else doc_id)
    rows = kept.collect()
    assert {r.text or "": -1 if r.doc_id is None else r.doc_id for r in rows} == best and len(rows) == len(best)
    assert all((r.id, r.found, r.digest, r.no_text, r.row) == ("a", 1, "x", "b", "c") for r in rows)


def test_no_documents(no_documents):
    assert mark_duplicates(no_documents).collect() == [] and drop_duplicates(no_documents).collect() == []
