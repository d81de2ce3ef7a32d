import numpy as np

from carepulse.llm import vector_search
from carepulse.llm.vector_search import embedding_neighbours, nearest_neighbours


def brute(rows, k=20, step=20):
    out = []
    for q, x in rows.items():
        if q % step == 0:
            score = sorted((-float((np.array(y, np.float64) * np.array(x, np.float64)).sum()), v) for v, y in rows.items() if v != q and len(y) == len(x))
            out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(score[:k])]
    return sorted(out)


def same(got, want):
    assert [r[:3] for r in got] == [r[:3] for r in want]
    np.testing.assert_allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12, atol=1e-15)


def test_equals_brute_force(spark, documents):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{documents}/embeddings.parquet").collect()}
    same(sorted(map(tuple, embedding_neighbours(spark, documents).collect())), brute(rows))


def test_odd_vectors_ties_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "_TILE", 16)
    rng = np.random.default_rng(3)
    rows = {i: rng.normal(size=8).tolist() for i in range(150)} | {i: [0.5] * 8 for i in range(150, 260)} | {260: [1e6] * 8, 261: [1.0, 2.0], 262: [3.0, 1.0], 280: [1.0, 1.0], -20: [-0.1] * 8}
    odd = [(300, None, 1), (320, [0.0] * 8, 1), (340, [None] + [1.0] * 7, 1), (360, [float("nan")] * 8, 1), (380, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (400, [], 1), (0, rows[0], 1)]
    table = spark.createDataFrame([(i, x, 1) for i, x in rows.items()] + odd, "vec_id bigint, embedding array<double>, rank int")
    same(sorted(map(tuple, nearest_neighbours(table).collect())), brute(rows))
    assert nearest_neighbours(table.limit(0)).count() == 0
