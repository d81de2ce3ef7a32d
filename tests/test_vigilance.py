"""Recent model quality, risk alerts, monitored columns and monitoring extracts."""

import pytest

from carepulse.plans import vigilance
from carepulse.session import latest_run
from carepulse.sources.files import monitoring_extracts, write_extract
from carepulse.sources.tables import Tables
from helpers import rows_by, table, ts, write_tables
from oracle_util import compare, data_dir, duck


def predictions(version, day, outcomes, start):
    """Labelled predictions; an outcome is (probability, truth)."""
    return [{"prediction_id": start + i, "patient_id": 1, "model_name": "m", "model_version": version, "prediction_date": ts(day),
             "probability": p, "ground_truth": float(y)} for i, (p, y) in enumerate(outcomes)]


def test_recent_quality_warns_of_real_drops_only(spark, tmp_path, out_dir):
    right, wrong = (0.9, 1), (0.1, 1)
    rows = (predictions("exact", "2024-12-20", [right] * 18 + [wrong] * 2, 0) + predictions("exact", "2024-12-30", [right] * 17 + [wrong] * 3, 100)
            + predictions("worse", "2024-12-20", [right] * 18 + [wrong] * 2, 200) + predictions("worse", "2024-12-30", [right] * 16 + [wrong] * 4, 300)
            + predictions("new", "2025-01-01", [(0.9, 1), (0.8, 0), (0.2, 0)], 400) + predictions("old", "2024-12-20", [right], 500))
    root = write_tables(spark, str(tmp_path / "in"), {"prediction_log": rows + rows[:5]})
    got = rows_by(vigilance.recent_evaluation_job(spark, root, out_dir=out_dir), "model_version")
    assert set(got) == {"exact", "worse", "new"}
    assert [got[v]["accuracy_drop"] for v in ("exact", "worse", "new")] == [False, True, False]
    assert got["exact"]["previous_accuracy"] == 0.9 and got["exact"]["auroc"] is None
    assert (got["new"]["sample_count"], got["new"]["auroc"], got["new"]["previous_accuracy"]) == (3, 1.0, None)
    run = latest_run(spark, "recent_evaluation", out_dir, marker="alerts/_SUCCESS")
    assert [(r["model_version"], r["alert_type"]) for r in spark.read.parquet(f"{run}/alerts").collect()] == [("worse", "accuracy_drop")]
    assert spark.read.parquet(f"{out_dir}/model_performance_history").filter("model_version = 'new'").count() == 6


def test_risk_alerts_equal_sql_and_are_raised_once(spark, out_dir):
    root = data_dir("sf0.01")
    new = vigilance.risk_alert_job(spark, root, out_dir)
    assert not compare(new, duck(root), vigilance.DUE_RISK_ALERTS, ["patient_id"])
    t, run = Tables(spark, root), latest_run(spark, "risk_alerts", out_dir, marker="alerts.parquet/_SUCCESS")
    alerts = Tables(spark, run).alerts
    assert new.count() > 0 and alerts.count() == t.alerts.count() + new.count()
    assert alerts.select("alert_id").distinct().count() == alerts.count()
    assert vigilance.due_risk_alerts(t.patients, t.prediction_log, alerts).count() == 0


ODD_TEXTS = ["plain", 'a "quoted" word', '"', '""', "a,b", "back\\slash", "end\\", '\\"', "line\nbreak", "old\rbreak", "both\r\nbreaks",
             "  outer  ", "\ttab\t", " ", "", None, "Žofie Müller", "#note", "null", "'", "\n", "a;b|c"]


def test_extracts_come_back_unchanged(spark, tmp_path):
    rows = [(i, text, i / 7 * 1e-5) for i, text in enumerate(ODD_TEXTS)]
    schema = "patient_id BIGINT, name STRING, score DOUBLE"
    write_extract(spark.createDataFrame(rows, schema), f"{tmp_path}/reference.csv")
    with pytest.raises(FileNotFoundError):
        monitoring_extracts(spark, str(tmp_path), schema)
    write_extract(spark.createDataFrame(rows[:3], schema), f"{tmp_path}/current_2024.csv")
    got = monitoring_extracts(spark, str(tmp_path), schema)
    assert sorted(map(tuple, got.filter("side = 'reference'").drop("side").collect())) == rows
    assert sorted(map(tuple, got.filter("side = 'current'").drop("side").collect())) == rows[:3]


def test_reference_extract_is_required(spark, tmp_path):
    write_extract(spark.createDataFrame([(1,)], "patient_id BIGINT"), f"{tmp_path}/current.csv")
    with pytest.raises(FileNotFoundError, match="reference"):
        monitoring_extracts(spark, str(tmp_path), "patient_id BIGINT")
