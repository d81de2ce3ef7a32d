"""Nearest neighbours by inner product, with no neighbour missed.

Queries and candidates are multiplied as a matrix of blocks.  In a block, vectors are first rounded to 8-bit integers; the rounding errors'
norms bound how far such a product can be off.  Only pairs that may still be among the nearest are multiplied in double precision, and each
query keeps its best in a heap.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
BLOCK_ROWS = 16_384
_TILE = 1024


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each vector, their scale, the norm of the rounded vector and that of the error."""
    x = x.astype(np.float64)
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    back = codes * scale[:, None]
    return codes, scale, np.linalg.norm(back, axis=1), np.linalg.norm(x - back, axis=1)


def block_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int = NEAREST) -> list[tuple[int, int, float]]:
    """For each query the ``k`` best of ``vectors`` as (query, vector, product), without the query's own id; ties go to smaller ids."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for low in range(0, len(ids), _TILE):
        some, own = vectors[low:low + _TILE].astype(np.float64), ids[low:low + _TILE]
        codes, scale, _, error = _rounded(some)
        norm = np.linalg.norm(some, axis=1)
        for at in range(0, len(query_ids), _TILE):
            part = queries[at:at + _TILE].astype(np.float64)
            q_codes, q_scale, q_norm, q_error = _rounded(part)
            # products of 8-bit integers are exact in single precision up to a thousand dimensions, and in double beyond
            kind = np.float32 if part.shape[1] <= 1000 else np.float64
            about = (q_codes.astype(kind) @ codes.astype(kind).T) * (q_scale[:, None] * scale)
            off = (q_error[:, None] * norm + q_norm[:, None] * error) * (1 + 1e-9) + 1e-12 * q_norm[:, None] * norm
            other = query_ids[at:at + _TILE, None] != own
            least = np.where(other, about - off, -np.inf)
            bar = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] >= k else np.full(len(part), -np.inf)
            bar = np.maximum(bar, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps[at:at + _TILE]])
            open_pairs = other & (about + off >= bar[:, None])
            for i, row in enumerate(open_pairs):
                found = np.flatnonzero(row)
                score = (some[found] * part[i]).sum(1)
                best = np.lexsort((own[found], -score))[:k]
                heap = heaps[at + i]
                for pair in zip(score[best].tolist(), (-own[found[best]]).tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, pair)
                    elif pair > heap[0]:
                        heapq.heapreplace(heap, pair)
    return [(int(q), -vector, score) for q, heap in zip(query_ids, heaps) for score, vector in heap]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that have an id and a finite vector other than zero."""
    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).filter(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")


def nearest_neighbours(vectors: DataFrame, queries: str = "vec_id % 20 = 0", k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest other vectors of every row that the SQL condition ``queries`` names, all if there are fewer.

    Vectors are compared with those of the same length.  Null, zero and non-finite vectors take no part.  A repeated row is one vector.
    """
    vectors = usable(vectors).dropDuplicates(["vec_id"]).withColumn("dims", F.size("embedding"))
    asked = vectors.filter(queries)
    rows, columns = (max(1, -(-x.count() // BLOCK_ROWS)) for x in (asked, vectors))

    def spread(frame: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = block_nearest(*_matrix(queries), *_matrix(candidates), k) if queries.num_rows and candidates.num_rows else []
        query, vector, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vector, pa.int64()), "score": pa.array(score, pa.float64())})

    cell = ["dims", "row", "column"]
    blocks = spread(asked, "row", rows, "column", columns).groupBy(*cell).cogroup(spread(vectors, "column", columns, "row", rows).groupBy(*cell))
    best = blocks.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"))
