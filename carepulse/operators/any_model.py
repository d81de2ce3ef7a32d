"""Explanations of any model from its scores alone.

A model is a function that adds a column ``score`` to rows of features, such as :func:`scorer` makes of a saved pipeline.

:func:`shapley_values` is Kernel SHAP: it scores rows in which some features are those of the explained row and the others
those of a background row, and fits additive attributions to the scores by weighted least squares.  All rows share one plan of feature
sets and background rows, so the solution is a fixed weighted sum of scores.  A model that tasks can score by themselves, from arrays, is
spared a Spark row for each of a row's thousands of mixtures; any other costs one aggregation.

:func:`local_surrogates` fits a linear model to perturbed copies.  Their values are drawn without regard to the explained row, so the
copies are scored once, and rows in the same bins share one model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.ranks import exact_quantiles

Score = Callable[[DataFrame], DataFrame]
BACKGROUND_ROWS = 20_000  # chosen by hash; means and quartiles are taken over all rows
SEED = 42


class PipelineScores:
    """Adds a pipeline's scores to rows of features."""

    def __init__(self, model: PipelineModel):
        self.model = model

    def __call__(self, rows: DataFrame) -> DataFrame:
        out = self.model.transform(rows)
        value = vector_to_array("probability")[1] if "probability" in out.columns else F.col("prediction")
        return out.select(*rows.columns, value.cast("double").alias("score"))

    def of_arrays(self, features: Sequence[str]) -> Callable[[np.ndarray], np.ndarray] | None:
        """The same scores for a matrix with a column per feature, if the pipeline is no more than a two-class logistic regression on some of them."""
        stages = self.model.stages
        if [type(x) for x in stages] != [VectorAssembler, LogisticRegressionModel] or stages[1].coefficientMatrix.numRows != 1:
            return None
        used, names = stages[0].getInputCols(), list(features)
        if not set(used) <= set(names) or len(used) != stages[1].numFeatures:
            return None
        slopes, intercept = np.zeros(len(names)), float(stages[1].intercept)
        for name, slope in zip(used, stages[1].coefficients.toArray()):
            slopes[names.index(name)] += slope

        def scores(x: np.ndarray) -> np.ndarray:
            with np.errstate(over="ignore"):  # the probability is then 0
                return 1 / (1 + np.exp(-(x @ slopes + intercept)))

        return scores


def scorer(model: PipelineModel) -> PipelineScores:
    """Scores of a saved pipeline: the probability of the second class, or the prediction of a regression."""
    return PipelineScores(model)


def _sample(rows: DataFrame, features: Sequence[str], key: str, most: int) -> pd.DataFrame:
    """At most ``most`` rows, the same in every run, with ``features`` and any ``score``."""
    kept = [x for x in (*features, "score") if x in rows.columns]
    return rows.select(*kept, F.xxhash64(key, F.lit(SEED)).alias("_at"), key).orderBy("_at", key).limit(most).toPandas()[kept]


def _feature_sets(m: int, pairs: int, rng: np.random.Generator) -> np.ndarray:
    """Random sets of features by the Shapley kernel's weights, each followed by its complement."""
    sizes = np.arange(1, m)
    weights = 1 / (sizes * (m - sizes))
    drawn = rng.choice(sizes, pairs, p=weights / weights.sum())
    first = rng.random((pairs, m)).argsort(1) < drawn[:, None]
    return np.stack([first, ~first], axis=1).reshape(-1, m)


def _attributions(scores: Callable[[np.ndarray], np.ndarray], rows: DataFrame, features: Sequence[str], key: str, sets: np.ndarray, others: np.ndarray,
                  known: np.ndarray, weights: np.ndarray, share: np.ndarray, base: float) -> DataFrame:
    """The result of :func:`shapley_values` for a plan of feature sets and background rows, where each task scores the mixtures of its own rows."""
    names, m, at_once = list(features), len(features), 16  # rows whose mixtures are in memory together

    def explain(batches):
        for part in batches:
            x = part[names].to_numpy(float)
            if np.isnan(x).any():
                raise ValueError("a feature of an explained row is unknown")
            own, phi = scores(x), np.empty_like(x)
            for start in range(0, len(x), at_once):
                mixed = np.where(sets, x[start:start + at_once, None, :], others)
                phi[start:start + at_once] = (scores(mixed.reshape(-1, m)).reshape(len(mixed), -1) - known) @ weights.T
            phi += np.outer(own - base, share)
            yield pd.DataFrame({key: part[key].repeat(m).to_numpy(), "feature": names * len(x), "value": x.reshape(-1), "score": own.repeat(m),
                                "phi": phi.reshape(-1), "base_value": base})

    kind, tasks = rows.schema[key].dataType.simpleString(), 4 * rows.sparkSession.sparkContext.defaultParallelism  # few bytes a row, but much work
    return rows.select(key, *(F.col(x).cast("double").alias(x) for x in names)).repartition(tasks).mapInPandas(
        explain, f"{key} {kind}, feature string, value double, score double, phi double, base_value double")


def shapley_values(score: Score, rows: DataFrame, background: DataFrame, features: Sequence[str], key: str, background_key: str,
                   pairs: int = 2048) -> DataFrame:
    """Shapley values of every row's score, where features outside a set take the values of one random background row together.

    ``rows`` has a unique ``key`` and the ``features`` as numbers without nulls, ``background`` likewise.  Result, by ``key`` and ``feature``: its ``value``,
    the row's ``score``, the attribution ``phi`` and ``base_value``, the background's mean score.  A row's attributions and the base value add up to
    its score; each attribution has a sampling error that falls with the root of ``pairs``, the number of background rows used.
    """
    spark, m, rng = rows.sparkSession, len(features), np.random.default_rng(SEED)
    if m < 2:
        raise ValueError("attributions need two features at least")
    scored = score(background.select(background_key, *features))
    base = scored.agg(F.avg("score")).first()[0]
    if base is None:
        raise ValueError("the background has no rows")
    sample = _sample(scored, features, background_key, BACKGROUND_ROWS).sort_values(["score", *features], ignore_index=True)
    even = ((np.arange(pairs) + 0.5) * len(sample) / pairs).astype(int)  # all levels of the score have their share
    chosen = sample.iloc[np.repeat(rng.permutation(even), 2)]
    sets = _feature_sets(m, pairs, rng)
    inverse = np.linalg.pinv(sets.T.astype(float) @ sets)
    share = inverse.sum(1) / inverse.sum()  # how what is left to explain is dealt out, so that attributions add up
    weights = inverse @ sets.T
    weights -= np.outer(share, weights.sum(0))
    of_arrays = score.of_arrays(features) if isinstance(score, PipelineScores) else None
    if of_arrays:
        return _attributions(of_arrays, rows, features, key, sets, chosen[list(features)].to_numpy(float), chosen["score"].to_numpy(float), weights, share, base)
    plan = spark.createDataFrame(
        [(-1, [True] * m, [0.0] * m, 0.0, [0.0] * m)] + [
            (k, own.tolist(), other.tolist(), float(known), w.tolist())
            for k, (own, other, known, w) in enumerate(zip(sets, chosen[list(features)].to_numpy(float), chosen["score"], weights.T))],
        "_k int, _own array<boolean>, _other array<double>, _known double, _weights array<double>")
    numbered = rows.select(key, *(F.col(x).cast("double").alias(x) for x in features)).withColumn("_k", F.explode(F.sequence(F.lit(-1), F.lit(2 * pairs - 1))))
    mixed = numbered.join(F.broadcast(plan), "_k").select(  # the plan has a fixed number of rows
        key, "_k", "_known", "_weights", *(F.when(F.col("_own")[j], F.col(x)).otherwise(F.col("_other")[j]).alias(x) for j, x in enumerate(features)))
    own = F.col("_k") == -1
    sums = score(mixed).groupBy(key).agg(
        F.max(F.when(own, F.col("score"))).alias("score"), *(F.max(F.when(own, F.col(x))).alias(x) for x in features),
        *(F.sum(F.col("_weights")[j] * (F.col("score") - F.col("_known"))).alias(f"_phi{j}") for j in range(m)))
    each = F.explode(F.array(*(
        F.struct(F.lit(x).alias("feature"), F.col(x).alias("value"), (F.col(f"_phi{j}") + float(share[j]) * (F.col("score") - base)).alias("phi"))
        for j, x in enumerate(features)))).alias("_each")
    return sums.select(key, "score", each).select(key, "_each.feature", "_each.value", "score", "_each.phi", F.lit(base).alias("base_value"))


def local_surrogates(score: Score, rows: DataFrame, background: DataFrame, features: Sequence[str], key: str, background_key: str,
                     copies: int = BACKGROUND_ROWS) -> DataFrame:
    """A linear model near every row, on whether a feature stays in the row's quartile bin of the background.

    Copies take each feature's value from a random background row of its own.  One with k features outside the row's bins weighs
    exp(-k / (1.125 m)) for m features.  Result, by ``key`` and ``feature``: ``coefficient``, 0 for a feature that never leaves the bin, and the row's ``intercept`` and
    ``r2``, the weighted share of the copies' variance that the model explains, null if they all score the same.
    """
    spark, m, rng = rows.sparkSession, len(features), np.random.default_rng(SEED)
    long = background.select(F.explode(F.array(*(F.struct(F.lit(x).alias("feature"), F.col(x).cast("double").alias("value")) for x in features))).alias("x")).select("x.*")
    edges: dict[str, list[float]] = {x: [] for x in features}
    for r in exact_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75]).collect():
        edges[r["feature"]].append(r["value"])
    cuts = [np.unique(edges[x]) for x in features]
    sample = _sample(background, features, background_key, BACKGROUND_ROWS).to_numpy(float)
    drawn = np.stack([sample[rng.permutation(copies) % len(sample), j] for j in range(m)], axis=1)
    found = score(spark.createDataFrame(pd.DataFrame(drawn, columns=list(features)).assign(_k=range(copies)))).select("_k", "score").toPandas()
    target = found.sort_values("_k")["score"].to_numpy()

    def bins(values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, values[:, j], "left") for j, cut in enumerate(cuts)], axis=1).astype(np.int8)

    # copies that stay in the same ones of the row's bins weigh the same, so their number and the sums of their scores tell all
    places, offset = bins(drawn), target.mean()
    sums = (target - offset, (target - offset) ** 2)
    all_kinds = np.arange(2**m)[:, None] >> np.arange(m) & 1 if m <= 12 else None

    def fit(cell: tuple[int, ...]) -> tuple[np.ndarray, float, float | None]:
        stays = places == np.array(cell, np.int8)
        kinds, kind = np.unique(stays, axis=0, return_inverse=True) if all_kinds is None else (all_kinds, stays @ (1 << np.arange(m)))
        n, total, squares = (np.bincount(kind, x, len(kinds)) for x in (None, *sums))
        met = n > 0
        same, n, total, squares = kinds[met].astype(float), n[met], total[met], squares[met]
        scale = np.exp((same.sum(1) - m) / (1.125 * m))
        scale /= scale @ n
        weight, level = scale * n, scale @ total
        means = weight @ same
        z, y = same - means, total - n * level
        coefficients = np.linalg.lstsq((z.T * weight) @ z, z.T @ (scale * y), rcond=1e-10)[0]
        fitted = z @ coefficients
        spread = scale @ (squares - 2 * level * total + n * level**2)
        r2 = 1 - (spread - 2 * fitted @ (scale * y) + weight @ fitted**2) / spread if spread > 1e-18 else None
        return coefficients, float(offset + level - means @ coefficients), r2

    def models_of(batches):
        for part in batches:
            coefficients, intercepts, r2 = zip(*(fit(tuple(cell)) for cell in part["_cell"])) if len(part) else ((), (), ())
            yield part.assign(_coefficients=list(coefficients), intercept=np.array(intercepts, float), r2=np.array(r2, float))

    # one fit for each cell of bins, however many rows and tasks meet it
    cell = F.array(*(sum((F.when(F.col(x).cast("double") > float(c), 1).otherwise(0) for c in cut), F.lit(0)) for x, cut in zip(features, cuts)))
    placed = rows.select(key, cell.alias("_cell"))
    models = placed.select("_cell").distinct().repartition(2 * spark.sparkContext.defaultParallelism, "_cell") \
        .mapInPandas(models_of, "_cell array<int>, _coefficients array<double>, intercept double, r2 double")
    each = F.explode(F.arrays_zip(F.array(*map(F.lit, features)).alias("feature"), F.col("_coefficients").alias("coefficient"))).alias("_each")
    return placed.join(models, "_cell").select(key, each, "intercept", "r2").select(key, "_each.feature", "_each.coefficient", "intercept", "r2")
