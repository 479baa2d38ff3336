"""Compress vectors to one small code per part (product quantisation), in exact integers.

Components are scaled and floored to integers, and vectors are cut into equal parts.
Each part position has a codebook of a few entries, fitted by k-means: every part
goes to its nearest entry, then every entry moves to the mean of its parts.

Vectors are saved in blocks, each with a metric tree per part position
(``metric_tree``).  A round reads the trees and adds up sums and counts, so Spark
only moves a few numbers per task, and only the codebooks, whose size is fixed,
pass through the driver.

Rows whose vector is missing, or holds a missing or non-finite component, are left
out; so are vectors that cannot be cut into the same parts as the first one.
Repeated rows each get the same code.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.metric_tree import MetricTree, build, nearest_entries
from stratus.llm.storage import saved

BLOCK_ROWS = 4096
SCALE = 4096
CODED = "id string, label string, code string, error bigint"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (id, label, vector) whose vectors have components, all of them finite."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & whole)


def _integers(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.array([np.asarray(v, dtype=float) for v in vectors])).astype(np.int64)


def fit_and_encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes (id, label, code, error) for the rows (id, label, vector), and the codebook of each part position.

    Codebooks start as the parts of the vectors with the smallest ids.  A code is two
    hexadecimal digits per part; ``error`` is the squared distance to the coded vector.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select("id", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector")))
    by_id = [F.col("id").asc_nulls_last(), "vector"]
    smallest = vectors.orderBy(*by_id).first()
    size = len(smallest.vector) if smallest else 0
    if not size or size % parts:
        return spark.createDataFrame([], CODED.replace("id string", "id bigint")), []
    vectors = vectors.where(F.size("vector") == size)
    first = vectors.orderBy(*by_id).limit(entries).toPandas()
    books = np.split(_integers(first["vector"]), parts, axis=1)

    def planted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch[at:at + BLOCK_ROWS]
                trees = [build(part).packed() for part in np.split(_integers(block["vector"]), parts, axis=1)]
                yield pd.DataFrame([(list(block["id"]), list(block["label"]), trees)], columns=["ids", "labels", "trees"])

    named = vectors.select(F.col("id").cast("string"), "label", "vector")  # as text, ids pass through Python unchanged
    blocks = saved(named.mapInPandas(planted, "ids array<string>, labels array<string>, trees array<binary>"), "vector_trees")

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), dtype=np.int64) for b in books]
        for batch in batches:
            for trees in batch["trees"]:
                for p, tree in enumerate(trees):
                    _, more, n = nearest_entries(MetricTree.unpacked(tree), books[p])
                    sums[p], counts[p] = sums[p] + more, counts[p] + n
        yield pd.DataFrame([(p, e, d, int(sums[p][e, d]), int(counts[p][e]))
                            for p in range(parts) for e in range(len(books[p])) for d in range(books[p].shape[1])],
                           columns=["part", "entry", "place", "total", "n"])

    for _ in range(rounds):
        moved = blocks.select("trees").mapInPandas(totals, "part int, entry int, place int, total bigint, n bigint")
        moved = moved.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
        after = [b.copy() for b in books]
        for part, entry, place, total, n in moved.collect():  # a number per component of a codebook
            if n:
                after[part][entry, place] = int(total) // n
        books = after

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, errors = np.empty((len(ids), parts), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for p, packed in enumerate(trees):
                    tree = MetricTree.unpacked(packed)
                    nearest, _, _ = nearest_entries(tree, books[p])
                    codes[tree.order, p] = nearest
                    errors[tree.order] += ((tree.points - books[p][nearest]) ** 2).sum(axis=1)
                yield pd.DataFrame({"id": ids, "label": labels, "code": [c.tobytes().hex() for c in codes], "error": errors})

    return saved(blocks.mapInPandas(coded, CODED).withColumn("id", F.col("id").cast("bigint")), "vector_codes"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
