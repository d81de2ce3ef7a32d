"""Models that the feature jobs train: what they save and record."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carepulse.operators import model as M
from carepulse.plans import jobs
from carepulse.session import latest_run
from helpers import write_tables


def test_deterioration_model_is_saved_with_its_attributions(spark, testdata, out_dir, monkeypatch):
    monkeypatch.setattr(jobs, "DETERIORATION_TREES", dict(maxIter=3, maxDepth=3, stepSize=0.1))
    metrics = {r["metric_name"]: r["metric_value"] for r in
               jobs.deterioration_training_job(spark, f"{testdata}/sf0.01", out_dir=out_dir).collect()}
    assert set(metrics) == {"accuracy", "precision", "recall", "specificity", "f1_score", "auroc", "auprc", "calibration_error"}
    run = latest_run(spark, "deterioration_model", out_dir, marker="attributions/_SUCCESS")
    rows = spark.read.parquet(f"{run}/matrix")
    assert "x_steps_sleep_correlation" in rows.columns and "x_score" not in rows.columns
    margins = {r["patient_id"]: r["margin"] for r in M.score(PipelineModel.load(f"{run}/model"), rows).collect()}
    total = spark.read.parquet(f"{run}/attributions").groupBy("patient_id").agg((F.sum("phi") + F.first("base_value")).alias("m"))
    assert {r["patient_id"]: pytest.approx(r["m"], abs=1e-9) for r in total.collect()} == margins
    history = spark.read.parquet(f"{out_dir}/model_performance_history")
    assert {r["model_name"] for r in history.collect()} == {"deterioration_gbt"}


def test_no_patients_no_model(spark, tmp_path, out_dir):
    root = write_tables(spark, str(tmp_path / "in"), {"patients": [], "lab_results": [], "lifestyle_data": []})
    assert jobs.etl_feature_job(spark, root, out_dir=out_dir).count() == 0
    assert latest_run(spark, "etl_features", out_dir, marker="model/metadata/_SUCCESS") is None
    assert jobs.deterioration_training_job(spark, root, out_dir=out_dir).count() == 0
