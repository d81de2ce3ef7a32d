"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "patients", "patient_updates", "lab_results", "lifestyle_data", "wearable_readings",
    "demographics_features", "lab_features", "lifestyle_features", "prediction_log",
    "model_performance", "alerts", "alert_updates", "recommendation_items",
]


# key columns of each query's result, used to line rows up
KEYS = {
    "eligible_cohort": ["patient_id"],
    "lab_window_stats": ["patient_id", "test_type", "window"],
    "window_trend": ["patient_id", "test_type", "window"],
    "recent_vs_historical": ["patient_id", "test_type", "window"],
    "lifestyle_window_stats": ["patient_id", "metric", "window"],
    "cross_metric_corr": ["patient_id"],
    "lab_pivot": ["patient_id"],
    "lifestyle_means": ["patient_id"],
    "first_last_change": ["patient_id", "test_type"],
    "trend_slope": ["patient_id", "test_type"],
    "encode_categories": ["patient_id"],
    "bmi_category": ["patient_id"],
    "cardio_score": ["patient_id"],
    "cohort_scorecard": ["patient_id"],
    "temporal_scorecard": ["patient_id"],
    "linear_risk": ["patient_id"],
    "impute_medians": ["patient_id"],
    "point_in_time_join": ["patient_id", "event_timestamp"],
    "feature_lookup": ["patient_id"],
    "classification_metrics": ['model_name', 'model_version'],
    "auroc": ['model_name', 'model_version'],
    "average_precision": ['model_name', 'model_version'],
    "calibration": ['model_name', 'model_version', 'bin'],
    "class_weights": ['label'],
    "metric_grades": ['model_name', 'model_version'],
    "degradation_alerts": ['evaluation_id'],
    "metric_delta": ['model_name', 'dataset_type', 'metric_name'],
    "describe_columns": ['column'],
    "daily_performance": ['day'],
    "score_histogram": ['bin'],
    "prediction_stats": [],
    "approx_daily_patients": ["day"],
    "patient_profile": ["patient_id"],
    "patient_summary": ["patient_id"],
    "recommendations": ["patient_id", "rule_id"],
    "care_actions": ["patient_id", "action_id"],
    "stream_prediction_log": ['prediction_id'],
    "stream_feature_push": ['patient_id'],
    "stream_monitoring": ['model_name', 'window_start'],
    "cardio_label": ['patient_id', 'event_timestamp'],
    "deterioration_label": ["patient_id"],
    "label_prevalence": [],
    "monitoring_status": [],
    "alert_log_query": ['alert_id'],
    "predictions_in_range": ['prediction_id'],
    "newest_predictions": ['prediction_id'],
    "recent_predictions": ['prediction_id'],
    "newest_labs_per_patient": ['patient_id', 'rank'],
    "latest_labs": ['patient_id'],
    "latest_per_entity": ['patient_id'],
    "high_risk_patients": ['prediction_id'],
    "cohort_scoring_job": ['patient_id'],
    "cohort_ranking": ['patient_id'],
    "cohort_summary": ['band'],
    "derived_vitals": ['patient_id', 'event_timestamp'],
    "standardize": ['patient_id', 'event_timestamp'],
    "missing_share": ['table_name'],
    "duplicate_constant_share": ['table_name'],
    "completeness": ['patient_id', 'table_name', 'window_days'],
    "outliers": ['result_id'],
    "temporal_gaps": ['patient_id'],
    "fill_series": ['patient_id', 'day'],
    "parse_feature_payload": ['prediction_id', 'feature'],
    "constraint_check": ['table_name', 'rule'],
}


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}" if isinstance(v, float) else f"{v:020d}") for v in row)


def _close(a, b, rel=1e-6, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, key_cols: list[str] | None = None, rel=1e-6, abs_=1e-7) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols = spark_df.columns
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    rel_ = con.execute(f"SELECT * FROM ({sql}) q")
    dcols = [d[0] for d in rel_.description]
    drows_raw = rel_.fetchall()
    idx = [dcols.index(c) for c in cols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in drows_raw]
    problems = []
    if len(srows) != len(drows):
        problems.append(f"row count spark={len(srows)} duckdb={len(drows)}")
    if key_cols == [] and len(srows) == len(drows) == 1:
        return [] if all(_close(a, b, rel, abs_) for a, b in zip(srows[0], drows[0])) else [
            f"differs: spark={srows[0]} duckdb={drows[0]}"]
    kidx = [cols.index(k) for k in key_cols] if key_cols else list(range(len(cols)))
    sk = {tuple(r[i] for i in kidx): r for r in srows}
    dk = {tuple(r[i] for i in kidx): r for r in drows}
    for k in list(dk)[:100000]:
        if k not in sk:
            problems.append(f"missing in spark: {dk[k]}")
        elif not all(_close(a, b, rel, abs_) for a, b in zip(sk[k], dk[k])):
            problems.append(f"differs: spark={sk[k]} duckdb={dk[k]}")
        if len(problems) > 10:
            break
    for k in sk:
        if k not in dk:
            problems.append(f"extra in spark: {sk[k]}")
            if len(problems) > 10:
                break
    return problems
