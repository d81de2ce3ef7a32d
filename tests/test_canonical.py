"""Conforming raw text, blood pressure, BMI edges and ingest de-duplication."""

import pytest

from carepulse.functions.exprs import bmi_class
from carepulse.operators import canonical as C
from helpers import rows_by, table, ts


def test_categories_and_bp_text(spark):
    # made-up patients for the test
    p = table(spark, "patients", [
        {"patient_id": 1, "name": " Ann ", "gender": " f", "smoking": "Yes", "exercise": "moderate",
         "diabetes_status": "type2", "bp_text": " 141 / 88", "family_history": '{"a": false, "b": true}'},
        {"patient_id": 2, "name": "Bo", "gender": "Male", "smoking": "former", "exercise": "NONE",
         "diabetes_status": "prediabetes", "bp": 120.0, "bp_text": "n/a", "family_history": "{not json"},
        {"patient_id": 3, "name": "Cy", "gender": None, "age": 151, "family_history": '{"a": "true"}'},
    ])
    got = rows_by(C.conform_patients(p), "patient_id")
    assert got[1]["gender"] == "F" and got[1]["smoking"] == 1 and got[1]["exercise"] is None
    assert got[1]["diabetes"] == 1 and got[1]["bp"] == 141.0 and got[1]["bp_diastolic"] == 88.0
    assert got[1]["family"] == 1 and got[1]["name"] == "Ann"
    assert got[2]["gender"] == "M" and got[2]["smoking"] is None and got[2]["exercise"] == 0
    assert got[2]["diabetes"] == 0 and got[2]["bp"] == 120.0 and got[2]["bp_diastolic"] is None
    assert got[2]["family"] == 0 and got[3]["family"] == 0  # a string "true" is not a boolean
    assert rows_by(C.patient_quarantine(p), "patient_id")[3]["rule"] == "age_range"
    assert set(rows_by(C.canonical_patients(p), "patient_id")) == {1, 2}


@pytest.mark.parametrize("value,expected", [(18.5, 0), (25.0, 1), (30.0, 2), (30.1, 3), (None, None)])
def test_bmi_edges_are_right_closed(spark, value, expected):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(value,)], "b double")
    assert df.select(bmi_class(F.col("b")).alias("c")).first()["c"] == expected


def test_lab_corrections_and_copies(spark):
    patients = table(spark, "patients", [{"patient_id": 1, "name": "x"}])
    labs = table(spark, "lab_results", [
        {"result_id": 1, "patient_id": 1, "test_type": "HbA1c", "value": 6.0, "test_date": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00")},
        {"result_id": 1, "patient_id": 1, "test_type": "HbA1c", "value": 6.0, "test_date": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00")},
        {"result_id": 2, "patient_id": 1, "test_type": "hba1c ", "value": 6.4, "test_date": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-02-01 00:00:00")},
        {"result_id": 3, "patient_id": 1, "test_type": "glucose", "value": 9999.0, "test_date": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00")},
        {"result_id": 4, "patient_id": 9, "test_type": "glucose", "value": 90.0, "test_date": ts("2024-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00")},
        {"result_id": 5, "patient_id": 1, "test_type": "glucose", "value": 90.0, "test_date": ts("1900-01-01 00:00:00"),
         "received_at": ts("2024-01-02 00:00:00")},
    ])
    obs = C.conform_labs(labs, patients).collect()
    assert len(obs) == 1 and obs[0]["result_id"] == 2 and obs[0]["value"] == 6.4
    reasons = rows_by(C.lab_quarantine(labs, patients), "result_id")
    assert reasons[3]["reason"] == "value_placeholder" and reasons[4]["reason"] == "unknown_patient"
    assert reasons[5]["reason"] == "date_placeholder"


def test_lifestyle_out_of_range_values_become_missing(spark):
    life = table(spark, "lifestyle_data", [
        {"record_id": 1, "patient_id": 1, "recorded_date": ts("2024-01-01 08:00:00"), "heart_rate_avg": 0,
         "stress_level": 11, "steps_daily": 5000, "received_at": ts("2024-01-01 09:00:00")},
        {"record_id": 2, "patient_id": 1, "recorded_date": ts("2024-01-01 08:00:00"), "steps_daily": 6000,
         "received_at": ts("2024-01-03 09:00:00")},
    ])
    kept = rows_by(C.conform_lifestyle(life), "metric")
    assert set(kept) == {"steps_daily"} and kept["steps_daily"]["value"] == 6000.0  # re-synced day wins
    q = rows_by(C.lifestyle_quarantine(table(spark, "lifestyle_data", [life.collect()[0].asDict()])), "metric")
    assert set(q) == {"heart_rate_avg", "stress_level"}
