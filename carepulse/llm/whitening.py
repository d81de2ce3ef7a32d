"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are taken on a grid of 1/256, as whole numbers, and each distinct one counts once.  The covariance comes from variances alone: for
two dimensions, the variance of their sum less the variance of each is twice their covariance.  All squares are summed as whole numbers,
so the covariance matrix is exact whatever the order of the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import run_dir

COMPONENTS = 4
GRID = 256
_LIMBS, _LIMB = 6, 32  # sums travel as so many numbers of so many bits, for columns that Spark can add up
_BATCH_VALUES = 1 << 21


class Whitening(NamedTuple):
    """What turns grid vectors of one length into components."""

    n: int  # distinct vectors
    sums: list[int]  # of every dimension
    values: np.ndarray  # variances of the components, falling
    vectors: np.ndarray  # components by column
    total: float  # variance of all dimensions

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x``; those without variance are not a number."""
        kept = self.values > 1e-12 * self.total
        scale = np.where(kept, np.sqrt(np.where(kept, self.values, 1)), np.nan)
        return (x - np.array([s / self.n for s in self.sums])) @ self.vectors / scale


def on_grid(vectors: DataFrame) -> DataFrame:
    """The rows with a usable vector, and its whole numbers ``x``: not null, not empty, with finite entries alone."""
    entries = F.col("embedding").cast("array<double>")
    return vectors.withColumn("x", F.transform(entries, lambda c: F.floor(GRID * c))).filter(
        F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each batch by the length of their vectors, in pieces of bounded size."""
    for batch in batches:
        sizes = batch["x"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            step = max(1, _BATCH_VALUES // int(size))
            for low in range(0, own.num_rows, step):
                piece = own.slice(low, step)
                yield piece, piece["x"].flatten().to_numpy().reshape(piece.num_rows, size)


def _wide(x: np.ndarray, largest: int) -> np.ndarray:
    """The same numbers, as Python's own if sums up to ``largest`` could overflow."""
    return x if largest < 2**62 else x.astype(object)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.max())), abs(int(x.min()))) if x.size else 0


def _summed(frame: DataFrame, partial) -> dict[int, dict[tuple[int, int], int]]:
    """Exact totals over all rows of what ``partial`` adds up for a matrix, by vector length and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], int] = defaultdict(int)
        for _, x in _matrices(batches):
            for (i, j), value in partial(x):
                totals[x.shape[1], i, j] += int(value)
        mask = (1 << _LIMB) - 1
        limbs = [[v >> (_LIMB * k) & (mask if k < _LIMBS - 1 else -1) for v in totals.values()] for k in range(_LIMBS)]
        keys = np.array(list(totals), np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*keys, *limbs)], names)

    limbs = [f"l{k}" for k in range(_LIMBS)]
    names = ["size", "i", "j", *limbs]
    rows = frame.select("x").mapInArrow(run, ", ".join(f"{x} bigint" for x in names)).groupBy("size", "i", "j").agg(*(F.sum(x).alias(x) for x in limbs))
    found: dict[int, dict[tuple[int, int], int]] = defaultdict(dict)
    for size, i, j, *values in rows.toLocalIterator():
        found[size][i, j] = sum(v << (_LIMB * k) for k, v in enumerate(values))
    return found


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of the distinct grid vectors ``x``, for each length of vector.

    The driver gets one number for each pair of dimensions, however many rows there are.
    """

    def sums(x: np.ndarray):
        yield (-1, -1), len(x)
        for i, value in enumerate(_wide(x, _largest(x) * len(x)).sum(0)):
            yield (i, -1), value

    first = _summed(distinct, sums)
    count = {size: found.pop((-1, -1)) for size, found in first.items()}
    centre = {size: [(2 * found[i, -1] + count[size]) // (2 * count[size]) for i in range(size)] for size, found in first.items()}  # means as whole numbers

    def squares(x: np.ndarray):
        mean = centre[x.shape[1]]
        z = _wide(x, _largest(x) + max(map(abs, mean)))
        z = np.ascontiguousarray((z - np.array(mean, z.dtype)).T)
        z = _wide(z, 4 * _largest(z) ** 2 * z.shape[1])
        for i in range(len(z)):
            pair = z[i:] + z[i]
            pair[0] = z[i]
            for j, value in enumerate((pair * pair).sum(1), i):
                yield (i, j), value

    second = _summed(distinct, squares)
    return {size: _whitening(count[size], [first[size][i, -1] for i in range(size)], centre[size], second[size], components) for size in first}


def _whitening(n: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int], components: int) -> Whitening:
    """Variances of dimensions and of their sums to covariances, and these to components."""
    size = len(sums)
    rest = [s - n * c for s, c in zip(sums, centre)]  # sums of the centred values
    own = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]  # variance times the square of n
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    return Whitening(n, sums, np.maximum(values[::-1][:components], 0), vectors[:, ::-1][:, :components], float(np.trace(covariance)))


def _identity_errors(distinct: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches):
            white = models[x.shape[1]].apply(x)
            sums = np.concatenate([white.sum(0), (white.T @ white).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([x.shape[1]] * len(sums), pa.int64()), pa.array(range(len(sums)), pa.int64()), pa.array(sums)], ["size", "k", "value"])

    rows = distinct.select("x").mapInArrow(run, "size bigint, k bigint, value double").groupBy("size", "k").agg(F.sum("value")).collect()
    errors = {}
    for size, model in models.items():
        own = np.array([v for _, _, v in sorted(r for r in map(tuple, rows) if r[0] == size)]) / model.n
        k = len(model.values)
        off = np.abs(own[k:].reshape(k, k) - np.outer(own[:k], own[:k]) - np.eye(k))
        errors[size] = float(np.nanmax(off)) if not np.isnan(off).all() else 0.0
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of every row's ``embedding``, by falling variance.

    Rows whose vector is null, empty, or has null or non-finite entries are left out; repeated rows each have their result, but count once in
    the statistics.  Vectors of different lengths are whitened apart.  Result: ``vec_id``; ``n``, the distinct vectors; ``deviation``, the exact
    sum of (n x - S)^2 over the dimensions, where S are the sums of the distinct vectors (null beyond 64 bits); ``whitened``, null where a component has no
    variance; ``explained``, each one's share of the variance; ``identity_error``, the largest error of the whitened vectors' covariance.
    """
    spark, path = vectors.sparkSession, run_dir(vectors.sparkSession, "distinct_vectors")
    rows = on_grid(vectors).select("vec_id", "x")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    models = fit_whitening(distinct, components)
    errors = _identity_errors(distinct, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            model, m = models[x.shape[1]], batch.num_rows
            white = model.apply(x)
            k = white.shape[1]
            wide = _wide(x, x.shape[1] * (model.n * _largest(x) + max(map(abs, model.sums))) ** 2)
            off = wide * model.n - np.array(model.sums, wide.dtype)
            deviation = [v if v < 2**63 else None for v in (off * off).sum(1).tolist()]
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, m * k + 1, k), pa.int32()), pa.array(v.ravel(), from_pandas=True))
                     for v in (white, np.tile(model.values / model.total if model.total else np.full(k, np.nan), (m, 1)))]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([model.n] * m, pa.int64()), pa.array(deviation, pa.int64()), *lists, pa.array([errors[x.shape[1]]] * m)],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, "vec_id bigint, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double")


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """The whitened components of all embeddings, one row for each."""
    white = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("k", "own")
    return white.select("*", each).select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), "n", "deviation", F.col("own.whitened").alias("whitened"), F.col("own.explained").alias("explained"), "identity_error")
