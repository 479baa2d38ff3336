import random

import numpy as np
from pyspark.sql import functions as F

from stratus.llm.quality_trees import fit_trees, quality_score, train
from tests.llm.conftest import made_up_text


def walk(model, row):
    total = model.base
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
        total += leaf[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_scores_equal_a_plain_walk_and_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:2000], y[:2000], trees=40)
    scores = model.scores(x[2000:])
    assert np.allclose(scores[:50], [walk(model, r) for r in x[2000:2050]])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(5)
    good = [made_up_text(rng, 60).capitalize() + "." for _ in range(300)]
    junk = [" ".join(w.upper() + "!!" for w in made_up_text(rng, 60).split()) for _ in range(300)]
    rows = [(i, t, int(t in good)) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, truth int")
    labels = docs.where("doc_id % 3 > 0").select("doc_id", F.col("truth").alias("quality"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (10**9, 0), (1, None)], "doc_id bigint, quality int"))
    model = train(docs, labels, max_rows=300)
    rest = docs.where("doc_id % 3 = 0").select("truth", quality_score(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.truth == 1) for r in rest]) > 0.97


def test_odd_texts_and_missing_labels(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = train(documents, labels)
    scores = [r[0] for r in documents.select(quality_score(model, F.col("text"))).collect()]
    assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)
    assert no_documents.select(quality_score(model, F.col("text"))).collect() == []
