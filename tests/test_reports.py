"""Reports and jobs that have no reference SQL, against values worked out by hand or in pandas."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepulse.operators import model as M
from carepulse.operators import quality as Q
from carepulse.operators import surrogate
from carepulse.plans import cardio, features, jobs, monitoring, quality_reports, records
from carepulse.session import latest_run
from carepulse.sources.tables import Tables
from helpers import rows_by, ts, write_tables

SMALL_TREES = dict(M.GBT_PARAMS, maxIter=2, maxDepth=2)


@pytest.fixture(scope="module")
def root(testdata):
    return f"{testdata}/sf0.001"


def test_interpolation_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(p, int(d), *(None if rng.random() < 0.5 else float("nan") if rng.random() < 0.1 else float(rng.integers(50)) for _ in "ab"))
            for p in range(8) for d in rng.choice(60, rng.integers(1, 25))]
    frame = spark.createDataFrame(rows, "patient_id int, d int, a double, b double").withColumn("at", F.expr("timestamp '2024-02-01 13:00:00' + make_interval(0, 0, 0, d)"))
    got = Q.interpolate_daily(frame, "at", ["a", "b"]).toPandas()
    start = pd.Timestamp("2024-02-01")
    for p, own in pd.DataFrame(rows, columns=["p", "d", "a", "b"]).groupby("p"):
        known = own.groupby("d")[["a", "b"]].mean()
        full = known.reindex(range(known.index.min(), known.index.max() + 1))
        line = full.interpolate("index", limit_area="inside")
        mine = got[got.patient_id == p].assign(d=lambda x: (pd.to_datetime(x.day) - start).dt.days).set_index("d").sort_index()
        np.testing.assert_allclose(mine[["a", "b"]].to_numpy(float), line.to_numpy(), rtol=1e-12)
        assert mine.interpolated.tolist() == (full.isna() & line.notna()).sum(axis=1).tolist()


def test_evaluation_is_recorded_once_for_a_run(spark, tmp_path):
    # made-up predictions of two models; the second has seen positives only
    rows = [{"prediction_id": i, "patient_id": i, "model_name": "m", "model_version": v, "probability": p, "ground_truth": y, "prediction_date": ts("2024-01-01 00:00:00")}
            for i, (v, p, y) in enumerate([("1", 0.9, 1.0), ("1", 0.2, 1.0), ("1", 0.6, 0.0), ("1", 0.1, 0.0), ("2", 0.7, 1.0), ("2", 1.2, 1.0)])]
    base, out = write_tables(spark, str(tmp_path / "in"), {"prediction_log": rows}), str(tmp_path / "out")
    for _ in range(2):
        got = {(r.model_version, r.metric_name): (r.metric_value, r.sample_size) for r in monitoring.model_evaluation_job(spark, base, out, run_id="monday").collect()}
    assert got["1", "accuracy"] == (0.5, 4) and got["1", "auroc"] == (0.75, 4) and got["2", "recall"] == (1, 1)
    assert ("2", "auroc") not in got and ("2", "auprc") not in got
    history = spark.read.parquet(f"{out}/model_performance_history")
    assert history.count() == len(got) and {r.run_id for r in history.collect()} == {"monday"}
    monitoring.model_evaluation_job(spark, base, out)
    assert spark.read.parquet(f"{out}/model_performance_history").count() == 2 * len(got)


def test_scores_are_stored_once_for_a_run(spark, root, out_dir):
    for _ in range(2):
        scores = records.cohort_scoring_job(spark, root, out_dir, run_id="monday")
    assert spark.read.parquet(f"{out_dir}/scored_predictions").count() == scores.filter("source <> 'stored'").count() > 0


def test_quality_job_grades_tables(spark, root, out_dir):
    got = rows_by(quality_reports.data_quality_job(spark, root, out_dir), "table_name", "metric_name")
    missing = rows_by(quality_reports.missing_share(spark, root), "table_name")
    assert len(got) == 12
    for table in ("patients", "lab_results"):
        row = got[table, "completeness"]
        assert row["metric_value"] == pytest.approx(1 - missing[table]["share"]) and row["threshold_value"] == 0.95
        assert row["status"] == ("pass" if row["metric_value"] >= 0.95 else "warning" if row["metric_value"] >= 0.9 else "fail")
    assert spark.read.parquet(f"{out_dir}/data_quality_history").count() == 12


def test_feature_correlations_equal_pandas(spark, root):
    log = Tables(spark, root).prediction_log.select("prediction_id", "input_features").dropDuplicates(["prediction_id"]).toPandas()

    def payload(text):
        try:
            found = json.loads(text)
        except (TypeError, ValueError):
            return {}
        return {k: float(v) for k, v in found.items() if isinstance(v, (int, float))} if isinstance(found, dict) else {}

    wide = pd.DataFrame([payload(x) for x in log["input_features"]])
    got = rows_by(monitoring.feature_correlation(spark, root), "feature_a", "feature_b")
    assert len(got) == 56
    for (a, b), r in got.items():
        pair = wide[[a, b]].dropna()
        assert r["n"] == len(pair) and r["r"] == pytest.approx(np.corrcoef(pair[a], pair[b])[0, 1], abs=1e-9)


def test_dashboard_sections(spark, root):
    got = monitoring.dashboard_overview(spark, root).toPandas()
    t = Tables(spark, root)
    sizes = got.groupby("section").size()
    assert sizes["active_alerts"] == t.alerts.filter("status = 'active'").count() and sizes["row_counts"] == 7
    for _, own in got.groupby("section"):
        assert sorted(own["rank"]) == list(range(1, len(own) + 1))
    items = {s: [json.loads(x) for x in own.sort_values("rank")["item"]] for s, own in got.groupby("section")}
    assert {x["table_name"]: x["rows"] for x in items["row_counts"]}["patients"] == t.patients.count()
    risks = [x["probability"] for x in items["high_risk"]]
    assert risks == sorted(risks, reverse=True) and min(risks) >= 0.7
    dates = [x["prediction_date"] for x in items["newest_predictions"]]
    assert dates == sorted(dates, reverse=True)


def test_local_surrogate_finds_what_the_score_uses(spark):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, *map(float, rng.normal(size=2))) for i in range(60)], "patient_id bigint, a double, b double")
    low = rows.approxQuantile("a", [0.1], 0)[0]
    got = surrogate.local_surrogate(rows.filter(F.col("a") <= low).unionByName(rows.filter(F.col("a") > low)), ["a", "b"], lambda c: 10 * c["a"], n_samples=400).toPandas()
    weight = got.pivot(index="patient_id", columns="feature", values="weight")
    values = rows.toPandas().set_index("patient_id")["a"]
    assert (weight.loc[values.nsmallest(6).index, "a"] < -3).all() and (weight.loc[values.nlargest(6).index, "a"] > 3).all()
    assert weight["b"].abs().median() < 1 and got["r2"].between(0, 1).all()
    assert got.groupby("patient_id")["model_score"].first().to_dict() == pytest.approx((10 * values).to_dict())


def test_folds_are_fitted_on_the_other_folds(spark, root, out_dir, monkeypatch):
    seen = []

    def fit(train):
        seen.append({r.patient_id for r in train.select("patient_id").distinct().collect()})
        return len(seen) - 1

    def score(model, held):  # says 1 for everyone, so the accuracy is the share of positives
        assert not seen[model] & {r.patient_id for r in held.select("patient_id").distinct().collect()}
        return held.withColumn("probability", F.lit(1.0))

    monkeypatch.setattr(M, "fit_gbt", fit)
    monkeypatch.setattr(M, "score", score)
    r = cardio.cross_validate(spark, root, out_dir=out_dir, parallelism=1).first()
    train = cardio.training_table(spark, root, out_dir).filter("split = 'train'")
    shares = [x[0] for x in M.assign_folds(train, 5).groupBy("fold").agg(F.avg(F.col("label").cast("double"))).select(F.col("avg(CAST(label AS DOUBLE))")).collect()]
    assert r.folds == len(seen) == 5 and len(set.union(*seen)) == train.select("patient_id").distinct().count()
    assert (r.mean_accuracy, r.std_accuracy, r.min_accuracy, r.max_accuracy) == pytest.approx((np.mean(shares), np.std(shares), min(shares), max(shares)))


def test_historical_features_are_written_with_labels(spark, testdata, out_dir):
    root = f"{testdata}/sf0.01"
    got = rows_by(jobs.historical_feature_job(spark, root, out_dir=out_dir), "patient_id")
    labels = rows_by(features.deterioration_scores(spark, root), "patient_id")
    assert {k: v["deterioration_label"] for k, v in got.items()} == {k: v["label"] for k, v in labels.items()} and got
    run = latest_run(spark, "historical_features", out_dir, marker="feature_matrix/_SUCCESS")
    matrix = spark.read.parquet(f"{run}/feature_matrix")
    assert any(c.endswith("_recent_vs_historical") for c in matrix.columns) and not any(c.endswith("_change") for c in matrix.columns)
    assert matrix.count() == len(got) and matrix.dropna().count() == len(got)
    values = rows_by(features.temporal_feature_matrix(spark, root).groupBy("patient_id").count(), "patient_id")
    correlations = ("steps_sleep_correlation", "activity_stress_correlation")
    for patient, row in list(got.items())[:40]:
        assert 0 <= values.get(patient, {"count": 0})["count"] - row["n_lab_features"] - row["n_lifestyle_features"] <= len(correlations)


def test_daily_features_train_a_model(spark, root, out_dir, monkeypatch):
    monkeypatch.setattr(M, "GBT_PARAMS", SMALL_TREES)
    got = jobs.etl_feature_job(spark, root, out_dir=out_dir).toPandas()
    means = features.lab_pivot(spark, root).toPandas().set_index("patient_id")["glucose_mean"]
    want = means.fillna(means.median())
    assert got.set_index("patient_id")["glucose_mean"].to_dict() == pytest.approx(want.to_dict())
    run = latest_run(spark, "etl_features", out_dir, marker="model/metadata/_SUCCESS")
    labs = spark.read.parquet(f"{run}/feature_groups/labs")
    assert labs.count() == len(got) and labs.columns == ["patient_id", "event_timestamp", "glucose_mean", "cholesterol_mean", "hdl_mean", "ldl_mean", "hba1c_mean"]
    assert {r.model_name for r in spark.read.parquet(f"{out_dir}/model_performance_history").collect()} == {"etl_cardio_gbt"}


def test_conditions_with_their_risk(spark, tmp_path):
    # made-up patients; two spellings of one condition count once
    people = [(1, '{"Asthma ": {"severity": "mild"}, "asthma": null, "gout": 3}', '{"aspirin": {"dosage": "10 mg", "frequency": "daily"}}'), (2, '{"ASTHMA": {}}', "{}"), (3, "not json", None), (4, "[1]", '{"aspirin": "x"}')]
    base = write_tables(spark, str(tmp_path / "in"), {
        "patients": [{"patient_id": i, "medical_conditions": c, "medications": m, "age": 50} for i, c, m in people],
        "prediction_log": [{"prediction_id": 1, "patient_id": 1, "probability": 0.9, "prediction_date": ts("2024-01-01")}, {"prediction_id": 2, "patient_id": 2, "probability": 0.5, "prediction_date": ts("2024-01-01")}]})
    got = {(r.kind, r.name): (r.patients, r.n_high, r.mean_risk) for r in records.condition_risk_report(spark, base, str(tmp_path / "out")).collect()}
    assert got == {("condition", "asthma"): (2, 1, pytest.approx(0.7)), ("condition", "gout"): (1, 1, 0.9), ("medication", "aspirin"): (2, 1, pytest.approx((0.9 + 0.5) / 2))}
    register = rows_by(spark.read.parquet(latest_run(spark, "condition_register", str(tmp_path / "out"))), "patient_id", "name")
    assert register[1, "asthma"]["severity"] == "mild" and register[1, "aspirin"]["dosage"] == "10 mg" and register[4, "aspirin"]["frequency"] is None
