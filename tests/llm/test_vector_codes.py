import random

import numpy as np
import pytest

from stratus.llm.metric_tree import MetricTree, build, nearest_entries
from stratus.llm.vector_codes import codebook_digest, fit_and_encode


def plain_nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("n, spread", [(1, 5), (24, 3), (500, 2), (3000, 900), (2000, 1), (1500, 100_000)])
def test_tree_search_equals_a_plain_search(n, spread):
    rng = np.random.default_rng(n)
    points = rng.integers(-spread, spread + 1, (n, 4)) + rng.integers(0, 4, (n, 1)) * 3 * spread
    tree = MetricTree.unpacked(build(points).packed())
    assert (tree.points == points[tree.order]).all() and sorted(tree.order) == list(range(n))
    for k in (1, 2, 16):
        entries = points[rng.integers(0, n, k)]  # ties and equal entries included
        nearest, sums, counts = nearest_entries(tree, entries)
        assert (nearest == plain_nearest(tree.points, entries)).all()
        assert [list(s) for s in sums] == [list(tree.points[nearest == e].sum(axis=0)) for e in range(k)]
        assert list(counts) == list(np.bincount(nearest, minlength=k))


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, np.floor(4096 * np.array(v)).astype(np.int64)) for i, v in rows)
    points = np.array([v for _, v in rows])
    books, codes, errors = [], [], np.zeros(len(rows), dtype=np.int64)
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            near = plain_nearest(part, book)
            book = np.array([part[near == e].sum(axis=0) // max((near == e).sum(), 1) if (near == e).any() else book[e] for e in range(len(book))])
        near = plain_nearest(part, book)
        errors += ((part - book[near]) ** 2).sum(axis=1)
        books.append(book)
        codes.append(near)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, (i, _) in enumerate(rows)}, books


@pytest.mark.parametrize("n", [5, 700])
def test_codes_equal_plain_k_means(spark, n):
    rng = random.Random(n)
    rows = [(i * 3, [rng.choice([-0.25, 0.5, rng.gauss(0, 1)]) for _ in range(8)]) for i in range(n)]
    odd = [(1, None, "a"), (2, [0.5] * 7 + [None], "a"), (4, [0.5] * 7 + [float("nan")], "a"), (5, [float("-inf")] * 8, None), (7, [], "b"), (8, [1.0] * 6, "b")]
    table = [(i, v, rng.choice(["a", "b", None])) for i, v in rows] + odd
    table = spark.createDataFrame([(*r, 1, 2) for r in table], "id bigint, vector array<float>, label string, trees int, code int").repartition(3)
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    found, books = fit_and_encode(table, parts=4)
    wanted, plain_books = plain_codes(rows, 4, 16, 6)
    assert {r.id: (r.code, r.error) for r in found.collect()} == wanted
    assert codebook_digest(books) == codebook_digest(plain_books)


def test_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, "a", [1.0, 2.0])] * 3 + [(None, None, [1.0, 3.0])], "id bigint, label string, vector array<double>")
    found, books = fit_and_encode(table, parts=2)
    rows = found.collect()
    assert len(rows) == 4 and len({r.error for r in rows if r.id == 1}) == 1 and [r.label for r in rows if r.id is None] == [None]
    assert fit_and_encode(table.where("false"))[0].collect() == []
