import random
import re

import pytest

from stratus.llm.decontamination import benchmark_hits, drop_contaminated, hit_words
from tests.llm.conftest import made_up_text


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        known = plain_words(passage)
        for i in range(max(len(known) - size, 0) + 1 if known else 0):
            window = known[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    if item is not None:
                        found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.fixture()
def benchmark(odd_texts):
    rng = random.Random(4)
    passages = [made_up_text(rng, 14) for _ in range(12)]
    return [(i, p) for i, p in enumerate(passages)] + [
        (20, odd_texts[2][1]), (21, "École, naïve"), (22, ""), (23, None), (None, passages[0]), (24, passages[1]), (24, passages[2])]


@pytest.mark.parametrize("block", [500_000, 7])
def test_hits_equal_a_plain_search(spark, documents, odd_texts, benchmark, block):
    extra = [(100 + i, f"{made_up_text(random.Random(i), 9)}. {p} - {p}!" if p else p, "a", 1, "x", "b", "c") for i, p in benchmark if i is not None]
    docs = documents.where("length(text) < 5000 or text is null").unionByName(spark.createDataFrame(extra, documents.schema))
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    for r in benchmark_hits(docs, items, window=10, block_windows=block).select("*", hit_words("found").alias("n")).collect():
        assert (r.found.n_words, r.n, r.found["items"]) == plain_hits(r.row.text, benchmark, 10)


def test_clean_documents_stay(spark, documents, no_documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert drop_contaminated(documents, none).count() == documents.count()
    text = made_up_text(random.Random(9), 30)
    items = spark.createDataFrame([(1, text)], "item_id int, text string")
    tainted = spark.createDataFrame([(999, "so " + text, "a", 1, "x", "b", "c")], documents.schema)
    kept = drop_contaminated(documents.unionByName(tainted), items)
    assert kept.dtypes == documents.dtypes and kept.count() == documents.count() and not kept.where("doc_id = 999").count()
    assert drop_contaminated(no_documents, items).collect() == []
