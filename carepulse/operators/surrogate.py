"""Local surrogate explanations (LIME-style) of a score, computed per patient.

For every patient, ``n_samples`` perturbed copies are generated next to the
patient's row (``explode(sequence)``): each feature is redrawn from one of its
population quartile bins, chosen uniformly, with a uniform value inside the
bin.  The interpretable representation z_j is 1 when the drawn bin equals the
patient's own bin.  Samples are scored with the same Spark expression as the
real model, weighted by an exponential kernel on the distance in z-space, and
a weighted ridge regression of score on z is fitted per patient.

Random draws are hashes of (patient, sample, feature, seed), so results do
not depend on partitioning.  The regression needs only per-patient weighted
sums: tasks add up the samples where they are made, so only a patient's sums
are shuffled.  The small (p+1)x(p+1) solve runs in a vectorised pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from carepulse.functions.ranks import exact_quantiles


def _u(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1_000_003)) / F.lit(1_000_003.0)


def quartile_edges(inputs: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Min, quartiles and max per feature (one small collected table)."""
    longf = inputs.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("kv")
    ).select("kv.*")
    q = exact_quantiles(longf, ["feature"], "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    edges: dict[str, list[float]] = {f: [0.0] * 5 for f in features}
    order = {0.0: 0, 0.25: 1, 0.5: 2, 0.75: 3, 1.0: 4}
    for r in q:
        edges[r["feature"]][order[r["q"]]] = float(r["value"])
    return edges


def _bin_of(x: Column, e: list[float]) -> Column:
    return F.when(x <= e[1], 0).when(x <= e[2], 1).when(x <= e[3], 2).otherwise(3)


@pandas_udf(ArrayType(DoubleType()))
def _solve(gram: pd.Series, rhs: pd.Series, dim: pd.Series) -> pd.Series:
    out = []
    for g, b, d in zip(gram, rhs, dim):
        d = int(d)
        a = np.asarray(g, dtype=float).reshape(d, d)
        ridge = np.eye(d)
        ridge[0, 0] = 0.0  # the intercept is not penalised
        out.append(np.linalg.solve(a + ridge, np.asarray(b, dtype=float)).tolist())
    return pd.Series(out)


def _partial_sums(p: int, width: float) -> Callable:
    """Weighted sums over each run of one patient's samples: the upper half of the Gram matrix of (1, z), its products with y, and that of y with itself."""
    upper = np.triu_indices(p + 1)

    def sums(batches):
        for part in batches:
            ids = part["patient_id"]
            starts = np.flatnonzero((ids != ids.shift()).to_numpy())
            z = np.column_stack([np.ones(len(part)), part[[f"_z{j}" for j in range(p)]].to_numpy(float)])
            y, own = part["_y"].to_numpy(float), part["_own"].to_numpy(bool)
            zw = z * np.exp((z.sum(1) - p - 1) / width**2)[:, None]
            found, scores = [], []
            for a, b in zip(starts, [*starts[1:], len(part)]):
                gram, rhs = zw[a:b].T @ z[a:b], zw[a:b].T @ y[a:b]
                found.append(np.concatenate([gram[upper], rhs, [zw[a:b, 0] @ y[a:b] ** 2]]))
                scores.append(y[a:b][own[a:b]].max(initial=-np.inf))
            scores = pd.Series(scores, dtype=float)
            yield pd.DataFrame({"patient_id": ids.iloc[starts].to_numpy(), "_sums": found, "model_score": scores.where(scores > -np.inf)})

    return sums


def local_surrogate(inputs: DataFrame, features: Sequence[str], score: Callable[[dict[str, Column]], Column],
                    n_samples: int = 200, seed: int = 42, kernel_width: float | None = None) -> DataFrame:
    """Per patient and feature: ridge weight, plus intercept, weighted R^2 and the model score."""
    feats = list(features)
    p = len(feats)
    width = kernel_width or 0.75 * np.sqrt(p)
    edges = quartile_edges(inputs, feats)
    # few bytes a patient, but much work; what a patient's samples share is worked out before they are made
    base = inputs.select("patient_id", *[F.col(f).cast("double").alias(f) for f in feats]) \
        .repartition(4 * inputs.sparkSession.sparkContext.defaultParallelism) \
        .select("*", *[_bin_of(F.col(f), edges[f]).alias(f"_own{j}") for j, f in enumerate(feats)])
    s = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_samples - 1))).alias("_s"))
    # the drawn bins are columns of their own: written out at each use, they make the generated code too long to be compiled
    s = s.select("*", *[F.least(F.floor(_u(F.col("patient_id"), F.col("_s"), F.lit(j), F.lit(seed)) * 4), F.lit(3)).cast("int").alias(f"_b{j}") for j in range(p)])
    cols: dict[str, Column] = {}
    zs = []
    for j, f in enumerate(feats):
        e, b = edges[f], F.col(f"_b{j}")
        lo = F.element_at(F.array(*[F.lit(v) for v in e[:4]]), b + 1)
        width_of = F.element_at(F.array(*[F.lit(hi - low) for low, hi in zip(e, e[1:])]), b + 1)
        val = lo + width_of * _u(F.col("patient_id"), F.col("_s"), F.lit(j), F.lit(seed + 1))
        # sample 0 is the patient itself
        cols[f] = F.when(F.col("_s") == 0, F.col(f)).otherwise(val)
        zs.append(((F.col("_s") == 0) | (b == F.col(f"_own{j}"))).alias(f"_z{j}"))
    sampled = s.select("patient_id", "_s", *[c.alias(f"_x_{f}") for f, c in cols.items()], *zs)
    y = score({f: F.coalesce(F.col(f"_x_{f}"), F.lit(0.0)) for f in feats})
    d = p + 1
    pairs = [(i, k) for i in range(d) for k in range(i, d)]
    rows = sampled.select("patient_id", (F.col("_s") == 0).alias("_own"), y.cast("double").alias("_y"), *[F.col(f"_z{j}") for j in range(p)])
    parts = rows.mapInPandas(_partial_sums(p, float(width)), f"patient_id {inputs.schema['patient_id'].dataType.simpleString()}, _sums array<double>, model_score double")
    total = [F.sum(F.col("_sums")[i]) for i in range(len(pairs) + d + 1)]
    at = {pair: i for i, pair in enumerate(pairs)}
    sums = parts.groupBy("patient_id").agg(F.array(*total).alias("_t"), F.max("model_score").alias("model_score")).select(
        "patient_id", F.array(*[F.col("_t")[at[min(i, k), max(i, k)]] for i in range(d) for k in range(d)]).alias("gram"),
        F.slice("_t", len(pairs) + 1, d).alias("rhs"), F.col("_t")[0].alias("sw"), F.col("_t")[len(pairs)].alias("swy"),
        F.col("_t")[len(pairs) + d].alias("swyy"), "model_score")
    solved = sums.withColumn("beta", _solve("gram", "rhs", F.lit(d)))
    # weighted R^2 = 1 - SSE/SST with SSE = sum w(y - z.beta)^2 expanded through the sums
    bz = F.aggregate(F.sequence(F.lit(0), F.lit(d - 1)), F.lit(0.0),
                     lambda acc, i: acc + F.element_at("beta", i + 1) * F.element_at("rhs", i + 1))
    btgb = F.aggregate(F.sequence(F.lit(0), F.lit(d * d - 1)), F.lit(0.0),
                       lambda acc, i: acc + F.element_at("beta", F.floor(i / d).cast("int") + 1)
                       * F.element_at("gram", i + 1) * F.element_at("beta", F.pmod(i, F.lit(d)) + 1))
    sse = F.col("swyy") - F.lit(2.0) * bz + btgb
    sst = F.col("swyy") - F.col("swy") * F.col("swy") / F.col("sw")
    r2 = F.when(sst > 1e-12, F.lit(1.0) - sse / sst)
    local = F.aggregate(F.col("beta"), F.lit(0.0), lambda acc, b: acc + b)
    return solved.select(
        "patient_id", F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.element_at("beta", j + 2).alias("weight")) for j, f in enumerate(feats)
        ])).alias("c"), F.element_at("beta", 1).alias("intercept"), r2.alias("r2"),
        local.alias("local_prediction"), "model_score",
    ).select("patient_id", "c.feature", "c.weight", "intercept", "r2", "local_prediction", "model_score")
