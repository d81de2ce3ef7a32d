"""Cardiovascular model jobs: training set, training, validation, scoring and tree explanations."""

from __future__ import annotations

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import band3
from carepulse.operators import evaluation as V
from carepulse.operators import feature_store as FS
from carepulse.operators import model as M
from carepulse.operators import scorecards as S
from carepulse.operators import treeshap as TS
from carepulse.plans.feature_store import training_features, view_tables
from carepulse.session import AS_OF, append_run, files_stamp, latest_run, output_root, run_dir
from carepulse.sources.tables import table_path


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time features of prediction entities with the rule score and label."""
    return S.cardio_label(training_features(spark, root))


def cardio_label(spark: SparkSession, root: str) -> DataFrame:
    """Rule label for each training entity from its point-in-time features."""
    return labelled_features(spark, root).select("patient_id", "event_timestamp", "score", "label")


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Deterministic per-patient 80/20 split of the training entities."""
    return M.assign_split(cardio_label(spark, root), seed).select("patient_id", "event_timestamp", "label", "split")


TRAINING_TABLES = ["prediction_log", "demographics_features", "lab_features", "lifestyle_features", "wearable_readings"]


def data_version(spark: SparkSession, root: str) -> str:
    """Version of a model trained on the tables as they are now: it changes with their files."""
    return M.model_version(f"{root.rstrip('/')} {files_stamp(spark, [table_path(root, t) for t in TRAINING_TABLES])}")


def training_table(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Encoded, labelled and split training rows, written once and read back (lineage cut).

    The newest completed training set made from the present files of the tables with this seed is
    reused; otherwise a new one is written to a fresh folder.
    """
    job = f"training_sets/{data_version(spark, root)}-{seed}"
    path = latest_run(spark, job, out_dir)
    if path is None:
        path = run_dir(spark, job, out_dir)
        M.assign_split(M.encode(labelled_features(spark, root)), seed).write.parquet(path)
    return spark.read.parquet(path)


def _model_job(spark: SparkSession, root: str) -> str:
    return f"models/{M.MODEL_NAME}/{data_version(spark, root)}"


def evaluate(model: PipelineModel, test: DataFrame, version: str, name: str = M.MODEL_NAME, undefined: bool = False) -> DataFrame:
    scored = M.score(model, test).select(
        F.lit(name).alias("model_name"), F.lit(version).alias("model_version"), "probability",
        F.col("label").cast("int").alias("y"), (F.col("probability") > 0.5).cast("int").alias("yhat"))
    return V.evaluation_rows(scored, undefined=undefined)


def record(spark: SparkSession, metrics: DataFrame, run_id: str, out_dir: str | None = None) -> None:
    """Append test metrics to the model performance history."""
    stamped = metrics.filter(F.col("metric_value").isNotNull()).withColumns({"evaluation_date": F.current_timestamp(), "dataset_type": F.lit("test")})
    append_run(stamped, f"{output_root(spark, out_dir)}/model_performance_history", run_id)


def cardio_training_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train on the train part, evaluate on the held-out test part, save model and metrics.

    The model (with its imputer and scaler) is saved under
    ``<output>/models/cardio_gbt/<version>``; metrics are appended to the model
    performance history with the model name, version and dataset type 'test'.
    """
    rows = training_table(spark, root, out_dir)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = M.fit_gbt(train)
    version = data_version(spark, root)
    path = run_dir(spark, f"models/{M.MODEL_NAME}/{version}", out_dir)
    model.write().save(path)
    run = path.rsplit("/", 1)[-1]
    evaluate(model, test, version, undefined=True).write.parquet(f"{output_root(spark, out_dir)}/model_metrics/{run}")
    metrics = spark.read.parquet(f"{output_root(spark, out_dir)}/model_metrics/{run}")
    record(spark, metrics, run, out_dir)
    return metrics.select("metric_name", "metric_value", "sample_size")


def load_model(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[PipelineModel, str, str]:
    """The newest saved model for this data root, training one first when none is saved yet."""
    path = latest_run(spark, _model_job(spark, root), out_dir, marker="metadata/_SUCCESS")
    if path is None:
        cardio_training_job(spark, root, out_dir).collect()
        path = latest_run(spark, _model_job(spark, root), out_dir, marker="metadata/_SUCCESS")
    return PipelineModel.load(path), path, data_version(spark, root)


def cross_validate(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None,
                   parallelism: int = 5) -> DataFrame:
    """Five-fold accuracy of the boosted-tree model on the training rows (patients kept whole).

    Folds are independent, so up to ``parallelism`` of them are fitted at the
    same time from driver threads; Spark runs their jobs side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    # written once: every fit reads its rows many times, and would deal out the folds anew each time
    path = run_dir(spark, "folds", out_dir)
    M.assign_folds(training_table(spark, root, out_dir).filter(F.col("split") == "train"), k) \
        .select("patient_id", "label", "fold", *(f"x_{c}" for c in M.FEATURES)).write.parquet(path)
    rows = spark.read.parquet(path)

    def fold_accuracy(fold: int) -> tuple[int, float]:
        model = M.fit_gbt(rows.filter(F.col("fold") != fold))
        held = M.score(model, rows.filter(F.col("fold") == fold))
        r = held.agg(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label").cast("int")).cast("double"))
                     .alias("acc")).first()
        return fold, float(r["acc"]) if r["acc"] is not None else 0.0

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
        accs = list(pool.map(fold_accuracy, range(k)))
    df = spark.createDataFrame(accs, "fold int, accuracy double")
    return df.agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg("accuracy").alias("mean_accuracy"),
                  F.stddev_pop("accuracy").alias("std_accuracy"), F.min("accuracy").alias("min_accuracy"),
                  F.max("accuracy").alias("max_accuracy"))


def split_importance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Input features ranked by the number of tree splits using them."""
    model, path, _ = load_model(spark, root, out_dir)
    nodes = M.tree_nodes(spark, model, path).filter(F.col("leftChild") >= 0)
    names = spark.createDataFrame(list(enumerate(M.FEATURES)), "featureIndex int, feature string")
    g = nodes.groupBy(F.col("split.featureIndex").alias("featureIndex")).agg(F.count(F.lit(1)).alias("splits"))
    out = g.join(names, "featureIndex")
    w = Window.orderBy(F.col("splits").desc(), F.col("feature"))
    return out.select("feature", "splits", F.row_number().over(w).alias("rank"))


def batch_score(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Score every patient present in any feature view with the saved model at as_of."""
    model, _, version = load_model(spark, root, out_dir)
    feats = M.encode(FS.latest_features(view_tables(spark, root), FS.SERVICES["training"], as_of))
    scored = M.score(model, feats)
    p = F.col("probability")
    return scored.select("patient_id", p.alias("probability"), (p > 0.5).cast("int").alias("predicted_class"),
                         band3(p).alias("band"), F.lit(version).alias("model_version"))


def tree_shap_values(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exact Tree SHAP of the model's log-odds margin for every training entity.

    Rows stay where Spark partitions them; each task receives the (small,
    bounded by trees x 2^depth nodes) ensemble and explains its rows in
    vectorised batches.
    """
    model, path, _ = load_model(spark, root, out_dir)
    rows = training_table(spark, root, out_dir).filter(F.col("split") == "train")
    return tree_attributions(spark, model, path, rows, M.FEATURES, {"patient_id": "long", "event_timestamp": "timestamp"})


ATTRIBUTIONS_AT_ONCE = 100_000  # rows that a task hands back together, so that its memory does not grow with the number of features


def tree_attributions(spark: SparkSession, model: PipelineModel, path: str, rows: DataFrame, features: list[str],
                      ids: dict[str, str]) -> DataFrame:
    """Tree SHAP values of a saved pipeline for each row and feature, with the row's id columns (name to type)."""
    # ship the (dependency-free) Tree SHAP module with the task closure
    register_pickle_by_value(TS)
    ensemble = TS.build_ensemble(M.tree_nodes(spark, model, path).collect())
    base = 2.0 * TS.expected_value(ensemble)
    inputs, keys, names = [f"f_{c}" for c in features], list(ids), list(features)
    step = max(1, ATTRIBUTIONS_AT_ONCE // len(names))

    def explain(batches):
        for pdf in batches:
            phi = 2.0 * TS.shap_batch(pdf[inputs].to_numpy(dtype=float), ensemble)
            for start in range(0, len(pdf), step):
                part = pdf.iloc[start:start + step]
                yield pd.DataFrame({
                    **{k: part[k].repeat(len(names)).to_numpy() for k in keys},
                    "feature": names * len(part), "phi": phi[start:start + step].reshape(-1), "base_value": base})

    schema = ", ".join(f"{k} {t}" for k, t in ids.items()) + ", feature string, phi double, base_value double"
    return model.stages[0].transform(rows).select(*keys, *inputs).mapInPandas(explain, schema)
