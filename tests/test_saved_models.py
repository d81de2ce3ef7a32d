"""Explanations that see only a model's scores, against exact values."""

from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from carepulse.operators.any_model import local_surrogates, scorer, shapley_values
from carepulse.plans import saved_models
from carepulse.plans.saved_models import risk_model, saved_model_explanation_job, saved_model_surrogate
from carepulse.session import latest_run
from carepulse.sources.tables import Tables

NAMES = ["a", "b", "c", "d"]


def exact_shapley(f, x, background):
    """Shapley values by all feature sets, with the others from every background row."""
    m = len(x)

    def value(own):
        mixed = background.copy()
        mixed[:, list(own)] = x[list(own)]
        return f(mixed).mean()

    phi = np.zeros(m)
    for i in range(m):
        rest = [j for j in range(m) if j != i]
        for size in range(m):
            for own in combinations(rest, size):
                phi[i] += factorial(size) * factorial(m - size - 1) / factorial(m) * (value((*own, i)) - value(own))
    return phi


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(600, 4)), 3)
    x[:, 3] = x[:, 3] > 0.5
    return x, spark.createDataFrame([(i, *r) for i, r in enumerate(x.tolist())], "id bigint, a double, b double, c double, d double")


def curved(x):
    return 1 / (1 + np.exp(-(x[:, 0] + 2 * x[:, 1] * x[:, 3] - 0.5 * x[:, 2])))


def with_curve(df):
    return df.withColumn("score", 1 / (1 + F.exp(-(F.col("a") + 2 * F.col("b") * F.col("d") - 0.5 * F.col("c")))))


def test_shapley_values_equal_brute_force(rows):
    x, df = rows
    got = shapley_values(with_curve, df.filter("id < 25"), df, NAMES, "id", "id").toPandas()
    assert got["base_value"].unique() == pytest.approx([curved(x).mean()])
    for i, own in got.groupby("id"):
        phi = own.set_index("feature")["phi"][NAMES].to_numpy()
        np.testing.assert_allclose(phi, exact_shapley(curved, x[i], x), atol=0.03)
        assert phi.sum() + own["base_value"].iloc[0] == pytest.approx(own["score"].iloc[0], abs=1e-9) == pytest.approx(curved(x[i:i + 1])[0])


def test_linear_models_have_exact_attributions_and_known_surrogates(rows):
    x, df = rows
    linear = lambda d: d.withColumn("score", 3 * F.col("a") - F.col("b") + 0.0 * F.col("c"))
    got = shapley_values(linear, df.filter("id < 5"), df, NAMES, "id", "id", pairs=4096).toPandas().pivot(index="id", columns="feature", values="phi")
    np.testing.assert_allclose(got["a"], 3 * (x[:5, 0] - x[:, 0].mean()), atol=0.15)
    np.testing.assert_allclose(got["d"], 0, atol=0.15)
    cuts = np.quantile(x[:, 0], [0.25, 0.5, 0.75])
    step = lambda d: d.withColumn("score", F.when(F.col("a") <= float(cuts[0]), 5.0).otherwise(2.0))
    near = local_surrogates(step, df.filter(F.col("a") <= float(cuts[0])).limit(3), df, NAMES, "id", "id").toPandas()
    assert near[near.feature == "a"]["coefficient"].tolist() == pytest.approx([3] * 3)
    assert near[near.feature != "a"]["coefficient"].tolist() == pytest.approx([0] * 9, abs=1e-9)
    assert near["intercept"].tolist() == pytest.approx([2] * 12) and near["r2"].tolist() == pytest.approx([1] * 12)
    flat = local_surrogates(lambda d: d.withColumn("score", F.lit(1.0)), df.limit(1), df, NAMES, "id", "id").collect()
    assert [(r.coefficient, r.intercept, r.r2) for r in flat] == [(pytest.approx(0), pytest.approx(1), None)] * 4


def test_any_saved_pipeline_can_be_explained(rows):
    x, df = rows
    train = df.withColumn("label", ((F.col("a") > 0) | (F.col("d") == 1)).cast("double"))
    trees = Pipeline(stages=[VectorAssembler(inputCols=NAMES, outputCol="features"), GBTClassifier(maxIter=3, maxDepth=3, seed=1)]).fit(train)
    got = shapley_values(scorer(trees), df.filter("id < 10"), df, NAMES, "id", "id", pairs=512).toPandas()
    sums = got.groupby("id").agg({"phi": "sum", "score": "first", "base_value": "first"})
    np.testing.assert_allclose(sums["phi"] + sums["base_value"], sums["score"], atol=1e-9)
    assert got.groupby("feature")["phi"].apply(lambda p: p.abs().mean()).nlargest(2).index.tolist() in (["a", "d"], ["d", "a"])


def test_tasks_score_the_mixtures_of_a_logistic_regression_by_themselves(rows):
    x, df = rows
    train = df.withColumn("label", ((F.col("a") + F.col("d") - F.col("b")) > F.rand(3)).cast("double"))
    score = scorer(Pipeline(stages=[VectorAssembler(inputCols=["d", "a", "b"], outputCol="features"), LogisticRegression()]).fit(train))
    few = df.filter("id < 20")
    np.testing.assert_allclose(score.of_arrays(NAMES)(x[:20]), score(few).orderBy("id").toPandas()["score"], atol=1e-12)
    assert score.of_arrays(["a", "b"]) is None
    quick = shapley_values(score, few, df, NAMES, "id", "id", pairs=256)
    assert "Generate" not in quick._jdf.queryExecution().optimizedPlan().toString()  # no Spark row for each mixture
    one_by_one = shapley_values(lambda d: score(d), few, df, NAMES, "id", "id", pairs=256)
    by = ["id", "feature"]
    pd.testing.assert_frame_equal(quick.toPandas().sort_values(by, ignore_index=True), one_by_one.toPandas().sort_values(by, ignore_index=True), atol=1e-9)


def test_surrogates_of_many_features(rows):
    _, df = rows
    wide = df.select("id", *(F.col(NAMES[j % 3]).alias(f"x{j}") for j in range(14)))
    names = wide.columns[1:]
    low = wide.approxQuantile("x0", [0.25], 0)[0] - 0.05
    near = local_surrogates(lambda d: d.withColumn("score", F.when(F.col("x0") <= low, 5.0).otherwise(2.0)), wide.filter(F.col("x0") <= low).limit(2), wide, names, "id", "id").toPandas()
    assert len(near) == 28 and (near[near.feature == "x0"]["coefficient"] > 2).all() and (near[near.feature != "x0"]["coefficient"].abs() < 0.2).all()


def test_risk_model_is_saved_and_explained(spark, testdata, out_dir):
    root = f"{testdata}/sf0.001"
    got = saved_model_explanation_job(spark, root, out_dir).toPandas()
    model = risk_model(spark, root, out_dir).stages[-1]
    means = got.groupby("patient_id").agg({"phi": "sum", "probability": "first", "base_value": "first", "feature": "count"})
    np.testing.assert_allclose(means["phi"] + means["base_value"], means["probability"], atol=1e-6)
    assert set(means["feature"]) == {8} and got["base_value"].nunique() == 1 and not got["value"].isna().any()
    values = got.pivot(index="patient_id", columns="feature", values="value")[["age", "cholesterol", "blood_pressure", "bmi", "diabetes", "smoking", "family_history", "exercise_frequency"]]
    want = 1 / (1 + np.exp(-(values.to_numpy() @ model.coefficients.toArray() + model.intercept)))
    np.testing.assert_allclose(means["probability"], want, atol=1e-9)
    near = saved_model_surrogate(spark, root, out_dir).toPandas()
    assert len(near) == len(got) and near["r2"].between(0, 1).all()


def test_retraining_promotes_better_models_only(spark, testdata, out_dir, monkeypatch):
    monkeypatch.setattr(saved_models, "RETRAINING_TREES", dict(maxIter=3, maxDepth=3))
    root, cutoffs = f"{testdata}/sf0.01", ("2023-01-01", "2024-07-01", "2024-10-01", "2025-01-01")
    got = saved_models.model_retraining_job(spark, root, cutoffs, out_dir).collect()
    log = Tables(spark, root).prediction_log.filter("ground_truth in (0, 1)").dropDuplicates(["prediction_id"]).filter(F.col("input_features").startswith("{")).toPandas()
    present, stages = None, {}
    for r in got:
        end = pd.Timestamp(r.cutoff)
        usable = log[(log.logged_at < end) & (log.prediction_date < end)]
        held = usable.prediction_date >= end - pd.DateOffset(months=3)
        assert abs(r.train_rows - (~held).sum()) <= 5 and abs(r.validation_rows - held.sum()) <= 5  # a few payloads are cut off
        assert r.promoted == (r.candidate_auroc is not None and (r.production_auroc is None or r.production_auroc < r.candidate_auroc))
        assert (r.production_auroc is None) == (present is None)
        if r.train_rows:
            stages[str(r.cutoff)] = "production" if r.promoted else "rejected"
        if r.promoted:
            stages |= {present: "retired"} if present else {}
            present = str(r.cutoff)
    assert got[0].train_rows == 0 and got[0].candidate_auroc is None and present
    run = latest_run(spark, "model_registry", out_dir, marker="registry/_SUCCESS")
    assert {r.version: r.stage for r in spark.read.parquet(f"{run}/registry").collect()} == stages
    assert scorer(PipelineModel.load(f"{run}/models/{present}"))(spark.read.parquet(f"{run}/inputs")).filter("score between 0 and 1").count() > 0
