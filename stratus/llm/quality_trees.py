"""Document quality by histogram gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents and flattened
into three arrays (feature, threshold, leaf value).  Scoring walks all trees
for a whole batch of documents at once with numpy indexing, inside Spark tasks.

Texts that are NULL or empty have all statistics zero and get a score like any
other row.  Labels that are NULL, or that belong to no document, are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.text_statistics import FEATURES, statistics_table


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), dtype=np.int64)
        inner = self.feature.shape[1]
        rows = np.arange(len(x))[:, None]
        while node.size and node[0, 0] < inner:
            right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.15,
              ridge: float = 2.0) -> Trees:
    """Fit boosted trees to labels 0 and 1 with gradient histograms over quantile bins."""
    rows, width = x.shape
    share = (y.sum() + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if rows else np.zeros((width, bins - 1))
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    columns = np.arange(width) * bins
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, inner + 1)), np.full(rows, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width * bins + columns + binned).ravel()

            def histogram(v: np.ndarray) -> np.ndarray:
                return np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins)

            g, h = histogram(gradient).cumsum(axis=2), histogram(weight).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            f, b = best // bins, best % bins
            feature[t, first:first + nodes] = f
            threshold[t, first:first + nodes] = np.where(useful, cuts[f, np.minimum(b, bins - 2)], np.inf)
            at = node - first
            node = 2 * node + 1 + (x[np.arange(rows), f[at]] > threshold[t, node])
        value = np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + ridge)
        leaf[t] = rate * value
        total += leaf[t][node - inner]
    return Trees(feature, threshold, leaf, base)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> Trees:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")

    def measured(batches):
        for batch in batches:
            table = pd.DataFrame(statistics_table(batch["text"]), columns=list(FEATURES))
            yield table.assign(label=batch["label"].to_numpy())

    schema = ", ".join(f"{c} float" for c in FEATURES) + ", label double"
    sample = texts.mapInPandas(measured, schema).toPandas()
    sample = sample.sort_values(list(sample.columns), ignore_index=True)
    return fit_trees(sample[list(FEATURES)].to_numpy(np.float32), sample["label"].to_numpy())


def quality_score(model: Trees, text: Column) -> Column:
    """Probability that a text has label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(statistics_table(texts)))

    return score(text)
