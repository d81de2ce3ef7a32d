"""Hand-worked temporal feature cases (fixed as_of, tiny inputs)."""

import datetime as dt
import math

import numpy as np
import pytest

from carepulse.operators import canonical as C
from carepulse.operators import scorecards as S
from carepulse.operators import temporal as T
from carepulse.plans import features
from helpers import rows_by, table, ts

AS_OF = "2024-01-21 00:00:00"


@pytest.fixture()
def patients(spark):
    return table(spark, "patients", [
        {"patient_id": 1, "name": "a", "created_at": ts("2023-10-01 00:00:00")},
        {"patient_id": 2, "name": "b", "created_at": ts("2023-10-01 00:00:00")},
    ])


def lab_rows(spark):
    return table(spark, "lab_results", [
        {"result_id": 1, "patient_id": 1, "test_type": "glucose", "value": 120.0, "test_date": ts("2024-01-01 00:00:00")},
        {"result_id": 2, "patient_id": 1, "test_type": " Glucose", "value": 130.0, "test_date": ts("2024-01-15 00:00:00")},
        {"result_id": 3, "patient_id": 1, "test_type": "cholesterol", "value": 200.0, "test_date": ts("2024-01-10 00:00:00")},
    ])


def test_lab_window_stats_and_trend(spark, patients):
    cohort = T.eligible_cohort(patients, AS_OF)
    stats = T.window_stats(T.lab_observations(lab_rows(spark), cohort, AS_OF), AS_OF)
    got = rows_by(stats, "metric", "window")
    g30 = got[("glucose", "recent_30d")]
    assert g30["mean"] == pytest.approx(125.0)
    assert g30["std"] == pytest.approx(7.071068, abs=1e-6)
    assert g30["count"] == 2 and g30["trend"] == pytest.approx(1.0)
    g7 = got[("glucose", "recent_7d")]
    assert g7["mean"] == pytest.approx(130.0) and g7["std"] is None and g7["trend"] == 0.0
    c30, c7 = got[("cholesterol", "recent_30d")], got[("cholesterol", "recent_7d")]
    assert c30["count"] == 1 and c30["trend"] == 0.0
    assert all(c7[k] is None for k in ("mean", "std", "min", "max", "count", "trend"))
    ch = rows_by(T.recent_vs_historical(stats), "metric", "window")
    assert ch[("glucose", "recent_30d")]["change"] == pytest.approx(0.04)
    assert ch[("cholesterol", "recent_30d")]["change"] is None


def test_lifestyle_stats_cv_and_corr_gate(spark, patients):
    life = table(spark, "lifestyle_data", [
        {"record_id": 1, "patient_id": 1, "recorded_date": ts("2024-01-01 00:00:00"), "steps_daily": 8000, "sleep_hours": 7.5},
        {"record_id": 2, "patient_id": 1, "recorded_date": ts("2024-01-15 00:00:00"), "steps_daily": 7500, "sleep_hours": 8.0},
    ])
    cohort = T.eligible_cohort(patients, AS_OF)
    stats = rows_by(T.window_stats(T.lifestyle_observations(life, cohort, AS_OF), AS_OF), "metric", "window")
    s30 = stats[("steps_daily", "recent_30d")]
    assert s30["mean"] == pytest.approx(7750.0)
    assert s30["cv"] == pytest.approx(0.045620, abs=1e-6)
    assert s30["trend"] == pytest.approx(-1.0)
    # a metric that is always NULL still has its rows, all statistics NULL
    assert stats[("stress_level", "recent_30d")]["count"] is None
    corr = rows_by(T.cross_metric_corr(life, cohort, AS_OF), "patient_id")
    assert corr[1]["steps_sleep_corr"] is None  # two rows is not more than five


def test_cross_corr_five_vs_six_rows(spark, patients):
    base = [{"record_id": i, "patient_id": 1, "recorded_date": ts(f"2024-01-{10 + i:02d} 08:00:00"),
             "steps_daily": 1000 * i, "sleep_hours": float(i)} for i in range(1, 7)]
    cohort = T.eligible_cohort(patients, AS_OF)
    five = rows_by(T.cross_metric_corr(table(spark, "lifestyle_data", base[:5]), cohort, AS_OF), "patient_id")
    six = rows_by(T.cross_metric_corr(table(spark, "lifestyle_data", base), cohort, AS_OF), "patient_id")
    assert five[1]["steps_sleep_corr"] is None
    assert six[1]["steps_sleep_corr"] == pytest.approx(1.0)


def test_constant_series_over_many_partitions_has_zero_trend(spark, patients):
    rows = [{"result_id": i, "patient_id": 1, "test_type": "glucose", "value": 0.1 + 0.2,
             "test_date": ts("2023-12-01 00:00:00").replace(hour=i % 24, day=1 + i % 28)} for i in range(200)]
    labs = table(spark, "lab_results", rows).repartition(16)
    cohort = T.eligible_cohort(patients, AS_OF)
    stats = rows_by(T.window_stats(T.lab_observations(labs, cohort, AS_OF), AS_OF), "metric", "window")
    assert stats[("glucose", "recent_90d")]["trend"] == 0.0


def test_trend_of_many_large_patients(spark):
    first = ts("2023-12-05 06:00:00")
    data = [(p, "glucose", first + dt.timedelta(hours=7 * i + p % 5), float((i * p) % 13), p * 1000 + i)
            for p in range(1, 81) for i in range(60)]
    obs = spark.createDataFrame(data, "patient_id long, metric string, ts timestamp, value double, obs_id long").repartition(8)
    got = rows_by(T.window_stats(obs, AS_OF), "patient_id", "window")
    for p in range(1, 81):
        mine = [r for r in data if r[0] == p]
        start = min(r[2] for r in mine)
        expected = np.corrcoef([(r[2] - start).days for r in mine], [r[3] for r in mine])[0, 1] if len({r[3] for r in mine}) > 1 else 0.0
        assert math.isclose(got[(p, "full_period")]["trend"], expected, abs_tol=1e-9)
        assert got[(p, "full_period")]["count"] == 60


def test_statistics_without_trend_read_the_rows_once(spark, testdata):
    plan = features.lab_window_stats(spark, f"{testdata}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("test_date") and plan.count("lab_results.parquet") == 1


def test_feature_matrix_has_every_feature(spark, testdata, out_dir):
    root = f"{testdata}/sf0.01"
    values = features.temporal_feature_matrix(spark, root, out_dir=out_dir)
    got = {(r["patient_id"], r["feature"]): r["value"] for r in values.collect()}
    assert len(got) == values.count()
    trends = [r for r in features.window_trend(spark, root).collect() if r["trend"] is not None]
    for r in trends:
        assert got.pop((r["patient_id"], f"{r['test_type']}_{r['window']}_trend")) == pytest.approx(r["trend"], abs=1e-9)
    pairs = [r for r in features.cross_metric_corr(spark, root).collect() if r["steps_sleep_corr"] is not None]
    assert trends and pairs
    for r in pairs:
        assert got[(r["patient_id"], "steps_sleep_correlation")] == pytest.approx(r["steps_sleep_corr"], abs=1e-9)


def test_deterioration_scores_of_the_five_patients(spark):
    patients = table(spark, "patients", [
        {"patient_id": i + 1, "name": "x", "age": a, "gender": g, "smoking": s, "exercise": e, "bp": float(bp),
         "cholesterol": float(ch), "diabetes_status": d, "created_at": ts("2023-10-01 00:00:00")}
        for i, (a, g, s, e, bp, ch, d) in enumerate([
            (45, "M", "no", "regular", 120, 180, "no"), (67, "F", "yes", "none", 150, 250, "yes"),
            (52, "M", "no", "moderate", 130, 200, "no"), (73, "F", "yes", "none", 160, 280, "yes"),
            (38, "M", "no", "regular", 110, 160, "no")])])
    canon = C.conform_patients(patients)
    cohort = T.eligible_cohort(patients, AS_OF)
    empty_labs = T.window_stats(T.lab_observations(table(spark, "lab_results", []), cohort, AS_OF), AS_OF)
    empty_life = T.window_stats(T.lifestyle_observations(table(spark, "lifestyle_data", []), cohort, AS_OF), AS_OF)
    det = rows_by(S.deterioration_label(canon, cohort, empty_labs, T.recent_vs_historical(empty_labs), empty_life),
                  "patient_id")
    assert [det[i]["score"] for i in range(1, 6)] == pytest.approx([0, 1.45, 0.1, 1.45, 0])
    assert [det[i]["label"] for i in range(1, 6)] == [0, 1, 0, 1, 0]
    cardio = rows_by(S.cardio_score(canon), "patient_id")
    assert [cardio[i]["score"] for i in range(1, 6)] == pytest.approx([0, 1.0, 0.3, 1.0, 0])


def test_exact_points_do_not_drift_past_threshold(spark):
    # three conditions of 0.2 sum to exactly 0.6, which is not above 0.6
    patients = table(spark, "patients", [{"patient_id": 1, "name": "x", "age": 61,
                                          "created_at": ts("2023-10-01 00:00:00")}])
    labs = table(spark, "lab_results", [
        {"result_id": 1, "patient_id": 1, "test_type": "glucose", "value": 150.0, "test_date": ts("2024-01-20 00:00:00")},
        {"result_id": 2, "patient_id": 1, "test_type": "cholesterol", "value": 250.0, "test_date": ts("2024-01-20 00:00:00")},
    ])
    life = table(spark, "lifestyle_data", [])
    r = S.temporal_scorecard(C.conform_patients(patients), labs, life, AS_OF).first()
    assert r["score"] == 0.6 and r["band"] == "Medium"
