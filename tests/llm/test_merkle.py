import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stratus.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root of a list of digests, and for each leaf its siblings from the bottom up."""
    proofs, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        parents, above = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for k, members in enumerate(below[i:i + 8]):
                for leaf in members:
                    proofs[leaf] += run[:k] + run[k + 1:]
            parents.append(digest("".join(run)))
            above.append([leaf for members in below[i:i + 8] for leaf in members])
        nodes, below = parents, above
    return nodes[0], proofs


def plain_manifest(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(field(doc_id) + field(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([d for *_, d in sorted(groups[g])]) for g in names]
    root, upper = plain_tree([r for r, _ in trees])
    return sorted((leaf[2], subroot, root, digest("".join(proof + up)))
                  for g, (subroot, proofs), up in zip(names, trees, upper) for leaf, proof in zip(sorted(groups[g]), proofs))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 3}, {"a": 8, "b": 9, "é": 1}, {"a": 700, None: 65, "z": 64, "zz": 8},
                                   {f"g{i}": 1 + i % 3 for i in range(20)}, {"deep": 4200}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle, "NEAR", 1)  # ancestors are dealt out from two levels up
    rng = random.Random(3)
    rows = [(i * 7, lang, rng.choice(["", None, "text", "Ünï", "x" * 500])) for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [rows[0], (None, rows[0][1], "no id")] if len(rows) > 3 else []
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, lang string, text string, tree int, digest string").repartition(3)
    changed = merkle.row_digest(F.col("doc_id"), F.concat("text", F.lit("!")))
    found = merkle.manifest(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), F.col("lang"), F.col("doc_id"),
                            {"changed": changed, "has_text": F.col("text").isNotNull()})
    got = found.select(
        *[merkle.hex_text(F.col(c)) for c in ("leaf", "subroot", "root")], F.sha2(merkle.hex_text(merkle.siblings(F.col("path"))), 256),
        merkle.folded(F.col("leaf"), F.col("path")) == F.col("root"),
        (merkle.folded(F.col("changed"), F.col("path")) != F.col("root")) == F.col("has_text")).collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows)
    assert all(r[4] and r[5] for r in got)


def test_no_rows_no_root(spark, no_documents):
    assert merkle.manifest(no_documents, merkle.row_digest(F.col("text")), F.lit("a"), F.col("doc_id")).collect() == []
