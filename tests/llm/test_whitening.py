import math

import numpy as np
import pytest

from carepulse.llm.whitening import embedding_components, whiten


def brute(rows):
    """Exact grid vectors, their sums and the covariance of the distinct ones, worked out in Python's own numbers."""
    grid = [(i, [math.floor(256 * float(c)) for c in x]) for i, x in rows if x and all(c is not None and math.isfinite(c) for c in x)]
    distinct = sorted({tuple(x) for _, x in grid})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    off = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in distinct])
    return grid, n, sums, off.T @ off / n


def check(got, rows, k=4):
    grid, n, sums, covariance = brute(rows)
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in grid)
    values, vectors = np.linalg.eigh(covariance)
    by_id = {i: x for i, x in grid}
    signs = None
    for r in got:
        x = by_id[r.vec_id]
        assert (r.n, r.deviation) == (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)))
        want = (np.array(x) - np.array(sums) / n) @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k])
        if signs is None:
            signs = np.sign(want) * np.sign(r.whitened)
        np.testing.assert_allclose(r.whitened, want * signs, rtol=1e-8, atol=1e-8)
        np.testing.assert_allclose(r.explained, values[::-1][:k] / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9


def test_equals_brute_force_on_odd_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, 1] + 100).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(300)]  # many copies of one vector
    odd = [(2000, None), (2001, []), (2002, [None] + [1.0] * 5), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [-0.0] * 6)]
    table = spark.createDataFrame([(i, x, 1) for i, x in rows + odd], "vec_id bigint, embedding array<double>, x int").repartition(7)
    check(whiten(table).collect(), rows + odd)


def test_large_entries_and_few_dimensions(spark):
    rows = [(i, [float(i % 13) * 2**40, 2.0**45 - i * 2**30, 1.0]) for i in range(50)]
    other = [(100, [1.0]), (101, [2.0]), (102, [2.0])]
    got = {r.vec_id: r for r in whiten(spark.createDataFrame(rows + other, "vec_id bigint, embedding array<double>")).collect()}
    _, n, sums, _ = brute(rows)
    exact = sum((n * math.floor(256 * c) - s) ** 2 for c, s in zip(rows[7][1], sums))
    assert exact > 2**63 and got[7].deviation is None and len(got[7].whitened) == 3 and got[7].whitened[2] is None
    assert [abs(got[i].whitened[0]) for i in (100, 101, 102)] == pytest.approx([1, 1, 1]) and got[100].n == 2


def test_same_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened) for r in whiten(same).collect()] == [(1, 0, [None, None])] * 2
    assert whiten(same.limit(0)).count() == 0


def test_components_of_a_table(spark, documents):
    got = embedding_components(spark, documents).collect()
    rows = spark.read.parquet(f"{documents}/embeddings.parquet").collect()
    assert len(got) == 4 * len(rows) and {r.component for r in got} == {1, 2, 3, 4}
    white = {(r.vec_id, r.component): r.whitened for r in got}
    ids = sorted({r.vec_id for r in got})
    assert np.allclose(np.cov([[white[i, k] for i in ids] for k in (1, 2, 3, 4)], bias=True), np.eye(4), atol=1e-9)
