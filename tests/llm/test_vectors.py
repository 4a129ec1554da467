"""Vector searches against comparisons of all rows in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from partgather.llm import nearest, negatives, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score int, id string"  # extra columns named like inner ones


def made_up_rows(seed: int, n: int, dims: int = 20):
    """Clusters with copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = [(i, (centres[i % 6] * (i % 3) / 4 + rng.normal(size=dims) / 4).tolist(), i % 4) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3) for i in range(40)]
    odd = [None, [None] * dims, [math.nan] * dims, [math.inf, *[0.0] * (dims - 1)], [1.0, 2.0], [1.0, -2.0], []]
    rows += [(10 * (n + i), v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1), (5 * n, rows[3][1], None), rows[20]]
    random.Random(seed).shuffle(rows)
    return [(i, v, label, 9, "x") for i, v, label in rows]


def usable(rows):
    """id -> whole-number vector and label, as Spark stores single-precision components."""
    return {
        i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, *_ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


def best(a, among, k):
    """The first k ids of ``among`` by score, ties by id, of vectors as long as ``a``'s."""
    scores = [(-product(a[1], v), i) for i, v in among if i != a[0] and len(v) == len(a[1])]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize(("cell", "block", "scale"), [(1 << 16, (1024, 2048), 1), (60, (7, 16), 1), (1 << 16, (8, 64), 3e4), (1 << 16, (8, 64), 3e5)])
def test_nearest_equal_a_comparison_of_all(spark, monkeypatch, cell, block, scale):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(nearest, "BLOCK", block)
    rows = [(i, v and [x and x * scale for x in v], *rest) for i, v, *rest in made_up_rows(1, 400)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest.find_nearest(df.where("vec_id % 10 = 0"), df, k=5)
    all_rows = [(i, v) for i, (v, _) in usable(rows).items()]
    expected = {(i, r, x, s) for i, v in all_rows if i % 10 == 0 for r, (x, s) in enumerate(best((i, v), all_rows, 5), 1)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize(("cell", "scale"), [(1 << 16, 1), (60, 1), (1 << 16, 3e5)])
def test_hard_negatives_equal_a_comparison_of_all(spark, monkeypatch, cell, scale):
    monkeypatch.setattr(vectors, "CELL", cell)
    rows = [(i, v and [x and x * scale for x in v], *rest) for i, v, *rest in made_up_rows(2, 400)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = negatives.mine_hard_negatives(df.where("vec_id % 10 = 0"), df)
    labelled = {i: x for i, x in usable(rows).items() if x[1] is not None}
    expected = []
    for i, (v, label) in labelled.items():
        if i % 10 == 0:
            others = best((i, v), [(j, w) for j, (w, own) in labelled.items() if own != label], len(labelled))
            for j, score in best((i, v), [(j, w) for j, (w, own) in labelled.items() if own == label], 5):
                inside = [(x, s) for x, s in others if 50 * score <= 100 * s <= 95 * score][:3]
                expected += [(i, j, rank, x, score, s) for rank, (x, s) in enumerate(inside, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 100


def test_bounds_are_never_below_the_product():
    rng = np.random.default_rng(3)
    a, b = np.floor(256 * rng.normal(size=(2, 50, 30)))
    for segments in (1, 4, 16):
        bound = nearest.segment_statistics(a, segments) @ nearest.segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-5 * bound.max()).all()


def test_searches_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest.find_nearest(empty, empty).count() == 0
    assert negatives.mine_hard_negatives(empty, empty).count() == 0
