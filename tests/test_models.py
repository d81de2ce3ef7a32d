"""Model, explanation and evaluation laws."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepulse.operators import model as M
from carepulse.operators import treeshap as TS
from carepulse.plans import cardio
from oracle_util import data_dir


def test_treeshap_matches_brute_force_shapley():
    # one depth-2 tree over 3 features with uneven covers
    nodes = [
        {"treeID": 0, "tree_weight": 1.0, "id": 0, "prediction": 0.0, "impurityStats": [10.0], "leftChild": 1,
         "rightChild": 2, "split": {"featureIndex": 0, "leftCategoriesOrThreshold": [0.5]}},
        {"treeID": 0, "tree_weight": 1.0, "id": 1, "prediction": 0.0, "impurityStats": [6.0], "leftChild": 3,
         "rightChild": 4, "split": {"featureIndex": 1, "leftCategoriesOrThreshold": [0.5]}},
        {"treeID": 0, "tree_weight": 1.0, "id": 2, "prediction": 0.0, "impurityStats": [4.0], "leftChild": 5,
         "rightChild": 6, "split": {"featureIndex": 0, "leftCategoriesOrThreshold": [1.5]}},
        *[{"treeID": 0, "tree_weight": 1.0, "id": i, "prediction": v, "impurityStats": [c], "leftChild": -1,
           "rightChild": -1, "split": None} for i, v, c in ((3, 1.0, 2.0), (4, 3.0, 4.0), (5, -2.0, 1.0), (6, 5.0, 3.0))],
    ]
    ens = TS.build_ensemble(nodes)
    x = np.array([[0.0, 1.0, 7.0], [1.0, 0.0, 0.0], [2.0, 0.0, 0.0]])
    phi = TS.shap_batch(x, ens)

    def value(row, subset):  # path-dependent expectation with known features in subset
        def walk(nid):
            n = {r["id"]: r for r in nodes}[nid]
            if n["leftChild"] < 0:
                return n["prediction"]
            f, thr = n["split"]["featureIndex"], n["split"]["leftCategoriesOrThreshold"][0]
            if f in subset:
                return walk(n["leftChild"] if row[f] <= thr else n["rightChild"])
            l, r = {rr["id"]: rr for rr in nodes}[n["leftChild"]], {rr["id"]: rr for rr in nodes}[n["rightChild"]]
            c = n["impurityStats"][0]
            return (l["impurityStats"][0] * walk(l["id"]) + r["impurityStats"][0] * walk(r["id"])) / c
        return walk(0)

    from itertools import combinations
    from math import factorial
    for k, row in enumerate(x):
        for i in range(3):
            others = [j for j in range(3) if j != i]
            brute = sum(factorial(len(s)) * factorial(2 - len(s)) / factorial(3)
                        * (value(row, set(s) | {i}) - value(row, set(s)))
                        for m in range(3) for s in combinations(others, m))
            assert phi[k, i] == pytest.approx(brute)
        assert TS.expected_value(ens) + phi[k].sum() == pytest.approx(value(row, {0, 1, 2}))


def test_training_explanations_and_scoring(spark, out_dir):
    root = data_dir("sf0.001")
    metrics = {r["metric_name"]: r for r in cardio.cardio_training_job(spark, root, out_dir).collect()}
    assert set(metrics) >= {"accuracy", "precision", "recall", "specificity", "f1_score", "calibration_error"}
    model, path, version = cardio.load_model(spark, root, out_dir)
    shap = cardio.tree_shap_values(spark, root, out_dir)
    sums = shap.groupBy("patient_id", "event_timestamp").agg((F.sum("phi") + F.first("base_value")).alias("s"))
    train = cardio.training_table(spark, root, out_dir).filter(F.col("split") == "train")
    margins = M.score(model, train).select("patient_id", "event_timestamp", "margin")
    err = sums.join(margins, ["patient_id", "event_timestamp"]).agg(F.max(F.abs(F.col("s") - F.col("margin")))).first()[0]
    assert err < 1e-6
    used = {r["feature"]: r["splits"] for r in cardio.split_importance(spark, root, out_dir).collect()}
    assert sum(used.values()) == (model.stages[-1].totalNumNodes - sum(
        t.numNodes // 2 + 1 for t in model.stages[-1].trees))
    unused = set(M.FEATURES) - set(used)
    if unused:
        zero = shap.filter(F.col("feature").isin(list(unused))).agg(F.max(F.abs("phi"))).first()[0]
        assert zero == 0.0
    scores = cardio.batch_score(spark, root, out_dir=out_dir)
    bad = scores.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                        | ((F.col("probability") > 0.5).cast("int") != F.col("predicted_class")))
    assert bad.count() == 0 and scores.select("model_version").distinct().count() == 1


def test_split_is_deterministic_and_keeps_patients_together(spark):
    root = data_dir("sf0.01")
    a = cardio.train_test_split(spark, root)
    b = cardio.train_test_split(spark, root).repartition(7)
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("patient_id").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0


def test_folds_are_stratified_and_keep_patients_whole(spark):
    rows = [(p, float(p % 10 == 0 and i == 0)) for p in range(200) for i in range(3)]
    got = M.assign_folds(spark.createDataFrame(rows, "patient_id bigint, label double"), 5).collect()
    assert len(got) == 600 and len({(r.patient_id, r.fold) for r in got}) == 200
    positive = [sum(r.label for r in got if r.fold == f) for f in range(5)]
    assert sum(positive) == 20 and max(positive) - min(positive) <= 1


STUMP = [{"treeID": 0, "tree_weight": 1.0, "id": i, "prediction": v, "impurityStats": [c], "leftChild": l, "rightChild": r,
          "split": {"featureIndex": 0, "leftCategoriesOrThreshold": [0.5]} if l > 0 else None}
         for i, v, c, l, r in ((0, 0.0, 10.0, 1, 2), (1, 1.0, 6.0, -1, -1), (2, 3.0, 4.0, -1, -1))]


def test_treeshap_works_out_each_pattern_once(monkeypatch):
    seen, values = [], TS._path_values
    monkeypatch.setattr(TS, "_path_values", lambda o, z: seen.append(len(o)) or values(o, z))
    phi = TS.shap_batch(np.tile([[0.0], [1.0]], (5000, 1)), TS.build_ensemble(STUMP))
    assert seen == [2, 2]  # two leaves with one feature each, for 10,000 rows
    assert phi[:2, 0] == pytest.approx([-0.8, 1.2]) and np.array_equal(phi, np.tile(phi[:2], (5000, 1)))


def test_attributions_of_many_features_leave_in_small_parts(monkeypatch):
    class Rows:  # in place of Spark's: hands back the function that tasks run
        collect = lambda self: STUMP
        transform = select = lambda self, *columns: self
        mapInPandas = lambda self, function, schema: function

    monkeypatch.setattr(M, "tree_nodes", lambda *args: Rows())
    names = [f"x{i}" for i in range(300)]
    explain = cardio.tree_attributions(None, SimpleNamespace(stages=[Rows()]), "", None, names, {"patient_id": "long"})
    batch = pd.DataFrame(0.0, index=range(1000), columns=[f"f_{x}" for x in names]).assign(patient_id=range(1000))
    parts = list(explain([batch]))
    assert max(map(len, parts)) <= 100_000
    got = pd.concat(parts)
    assert got["patient_id"].tolist() == np.repeat(range(1000), 300).tolist() and got["feature"].tolist() == names * 1000


def test_early_stopping_keeps_the_leading_trees_of_one_fit(spark, tmp_path, monkeypatch):
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import GBTClassifier

    rows = spark.range(400).select(F.col("id").alias("patient_id"), *(F.rand(j).alias(f"x_{x}") for j, x in enumerate("ab"))) \
        .withColumn("label", (F.col("x_a") + F.rand(5) > 1).cast("int")).localCheckpoint()
    fits, fit = [], GBTClassifier._fit
    monkeypatch.setattr(GBTClassifier, "_fit", lambda self, data: fits.append(fit(self, data)) or fits[-1])
    monkeypatch.setattr(M, "MIN_TREES", 1)
    kept = M.fit_gbt(rows, val_share=0.3, params=dict(maxIter=12, maxDepth=5, stepSize=1.0, minWeightFractionPerNode=0.0), features=["a", "b"])
    n = kept.stages[-1].getNumTrees
    assert len(fits) == 1 and n < 12  # noisy labels are soon overfitted
    short = M.leading_trees(fits[0], 3)
    again = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", **dict(M.GBT_PARAMS, maxIter=3, maxDepth=5, stepSize=1.0, minWeightFractionPerNode=0.0))
    data = kept.stages[1].transform(kept.stages[0].transform(rows.filter(M.hash_unit("patient_id", 43) >= 0.3).withColumn("weight", M.class_weight_col(rows)).withColumn("label", F.col("label").cast("double"))))
    assert fit(again, data).toDebugString.split("\n")[1:] == short.toDebugString.split("\n")[1:]
    kept.write().save(f"{tmp_path}/model")
    assert PipelineModel.load(f"{tmp_path}/model").stages[-1].getNumTrees == n
