"""Declared schemas of the raw tables and readers for them.

Tables are read with a declared schema (never inferred), so column pruning and
filter pushdown reach the parquet scan and a drifting file schema fails loudly
instead of silently changing types.  Times are read as ``TIMESTAMP`` with the
session zone pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "patients": (
        "patient_id BIGINT, external_id STRING, name STRING, age INT, gender STRING, "
        "date_of_birth DATE, smoking STRING, exercise STRING, bp DOUBLE, bp_text STRING, "
        "cholesterol DOUBLE, diabetes_status STRING, height DOUBLE, weight DOUBLE, "
        "family_history STRING, medical_conditions STRING, medications STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "patient_updates": (
        "change_id BIGINT, patient_id BIGINT, change_type STRING, changed_at TIMESTAMP, "
        "name STRING, age INT, gender STRING, smoking STRING, exercise STRING, bp DOUBLE, "
        "cholesterol DOUBLE, diabetes_status STRING, weight DOUBLE"
    ),
    "lab_results": (
        "result_id BIGINT, patient_id BIGINT, test_type STRING, test_name STRING, "
        "value DOUBLE, unit STRING, reference_range STRING, status STRING, lab_name STRING, "
        "notes STRING, test_date TIMESTAMP, received_at TIMESTAMP"
    ),
    "lifestyle_data": (
        "record_id BIGINT, patient_id BIGINT, recorded_date TIMESTAMP, steps_daily INT, "
        "sleep_hours DOUBLE, heart_rate_avg INT, activity_level INT, stress_level INT, "
        "exercise_minutes INT, calories_burned INT, weight DOUBLE, bp_systolic INT, "
        "bp_diastolic INT, mood_score INT, source STRING, received_at TIMESTAMP"
    ),
    "wearable_readings": (
        "reading_id BIGINT, patient_id BIGINT, device_id STRING, event_timestamp TIMESTAMP, "
        "hrv_rmssd DOUBLE, hrv_sdnn DOUBLE, resting_heart_rate INT, max_heart_rate INT, "
        "ecg_qt_interval DOUBLE, ecg_pr_interval DOUBLE, ecg_qrs_duration DOUBLE, "
        "sleep_efficiency DOUBLE, deep_sleep_minutes INT, created_timestamp TIMESTAMP"
    ),
    "demographics_features": (
        "patient_id BIGINT, event_timestamp TIMESTAMP, age INT, sex STRING, bmi DOUBLE, "
        "height DOUBLE, weight DOUBLE, created_timestamp TIMESTAMP"
    ),
    "lab_features": (
        "patient_id BIGINT, event_timestamp TIMESTAMP, cholesterol_total DOUBLE, "
        "cholesterol_ldl DOUBLE, cholesterol_hdl DOUBLE, hba1c DOUBLE, glucose_fasting DOUBLE, "
        "systolic_bp INT, diastolic_bp INT, creatinine DOUBLE, bun DOUBLE, "
        "created_timestamp TIMESTAMP"
    ),
    "lifestyle_features": (
        "patient_id BIGINT, event_timestamp TIMESTAMP, smoking_status STRING, "
        "steps_per_day INT, exercise_minutes_per_week INT, alcohol_drinks_per_week INT, "
        "sleep_hours_per_night DOUBLE, stress_level INT, created_timestamp TIMESTAMP"
    ),
    "prediction_log": (
        "prediction_id BIGINT, patient_id BIGINT, prediction_type STRING, "
        "prediction_value STRING, probability DOUBLE, confidence_score DOUBLE, "
        "prediction_date TIMESTAMP, model_name STRING, model_version STRING, "
        "input_features STRING, risk_factors STRING, ground_truth DOUBLE, logged_at TIMESTAMP"
    ),
    "model_performance": (
        "evaluation_id BIGINT, model_name STRING, model_version STRING, "
        "evaluation_date TIMESTAMP, dataset_type STRING, metric_name STRING, "
        "metric_value DOUBLE, sample_size INT, metadata STRING"
    ),
    "alerts": (
        "alert_id BIGINT, patient_id BIGINT, alert_type STRING, severity STRING, title STRING, "
        "description STRING, status STRING, triggered_at TIMESTAMP, acknowledged_at TIMESTAMP, "
        "resolved_at TIMESTAMP, metadata STRING"
    ),
    "alert_updates": (
        "update_id BIGINT, alert_id BIGINT, new_status STRING, updated_at TIMESTAMP, "
        "updated_by STRING"
    ),
    "recommendation_items": (
        "recommendation_id BIGINT, patient_id BIGINT, rule_order INT, type STRING, priority STRING, "
        "title STRING, timeline STRING, category STRING, confidence DOUBLE, created_at TIMESTAMP"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a data root: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the raw tables under one data root.

    ``Tables(spark, root).lab_results`` is a DataFrame; nothing is read until
    an action runs, and each access plans a fresh scan so Catalyst can prune
    columns per use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
