"""Reference SQL (DuckDB dialect) for the feature-store queries, stated as brute-force range joins."""

_VIEW = """
{name} AS (
  SELECT e.patient_id, e.event_timestamp,
         arg_max(struct_pack({fields}), (f.{time}, {tie})) AS r
  FROM ents e JOIN {table} f
    ON f.patient_id = e.patient_id AND f.{time} <= e.event_timestamp
   AND f.{time} >= e.event_timestamp - INTERVAL {ttl} DAY
  GROUP BY ALL
)"""


def _view(name, table, ttl, fields, time="event_timestamp", tie="0"):
    return _VIEW.format(name=name, table=table, ttl=ttl, time=time, tie=tie,
                        fields=", ".join(f"{f} := f.{f}" for f in fields))


POINT_IN_TIME_JOIN = f"""
WITH ents AS (SELECT DISTINCT patient_id, prediction_date AS event_timestamp FROM prediction_log),
{_view("demo", "demographics_features", 365, ["age", "sex", "bmi"])},
{_view("labs", "lab_features", 90, ["cholesterol_total", "hba1c", "glucose_fasting", "systolic_bp"])},
{_view("life", "lifestyle_features", 30, ["smoking_status", "steps_per_day", "sleep_hours_per_night"])},
{_view("wear", "wearable_readings", 7, ["resting_heart_rate", "hrv_rmssd"], tie="f.reading_id")}
SELECT e.patient_id, e.event_timestamp,
  demo.r.age AS demographics__age, demo.r.sex AS demographics__sex, demo.r.bmi AS demographics__bmi,
  labs.r.cholesterol_total AS labs__cholesterol_total, labs.r.hba1c AS labs__hba1c,
  labs.r.glucose_fasting AS labs__glucose_fasting, labs.r.systolic_bp AS labs__systolic_bp,
  life.r.smoking_status AS lifestyle__smoking_status, life.r.steps_per_day AS lifestyle__steps_per_day,
  life.r.sleep_hours_per_night AS lifestyle__sleep_hours_per_night,
  wear.r.resting_heart_rate AS wearables__resting_heart_rate, wear.r.hrv_rmssd AS wearables__hrv_rmssd
FROM ents e
LEFT JOIN demo USING (patient_id, event_timestamp)
LEFT JOIN labs USING (patient_id, event_timestamp)
LEFT JOIN life USING (patient_id, event_timestamp)
LEFT JOIN wear USING (patient_id, event_timestamp)
"""

_LATEST = """
{name} AS (
  SELECT patient_id, arg_max(struct_pack({fields}), event_timestamp) AS r
  FROM {table}
  WHERE event_timestamp <= TIMESTAMP '2025-01-01' AND event_timestamp >= TIMESTAMP '2025-01-01' - INTERVAL {ttl} DAY
  GROUP BY patient_id
)"""


def _latest(name, table, ttl, fields):
    return _LATEST.format(name=name, table=table, ttl=ttl, fields=", ".join(f"{f} := {f}" for f in fields))


FEATURE_LOOKUP = f"""
WITH ids AS (
  SELECT patient_id FROM demographics_features UNION SELECT patient_id FROM lab_features
  UNION SELECT patient_id FROM lifestyle_features
),
{_latest("demo", "demographics_features", 365, ["age", "sex", "bmi"])},
{_latest("labs", "lab_features", 90, ["cholesterol_total", "cholesterol_hdl", "systolic_bp", "diastolic_bp", "glucose_fasting"])},
{_latest("life", "lifestyle_features", 30, ["smoking_status", "steps_per_day", "exercise_minutes_per_week", "sleep_hours_per_night"])}
SELECT i.patient_id, demo.r.age AS age, demo.r.sex AS sex, demo.r.bmi AS bmi,
  labs.r.cholesterol_total AS cholesterol_total, labs.r.cholesterol_hdl AS cholesterol_hdl,
  labs.r.systolic_bp AS systolic_bp, labs.r.diastolic_bp AS diastolic_bp, labs.r.glucose_fasting AS glucose_fasting,
  life.r.smoking_status AS smoking_status, life.r.steps_per_day AS steps_per_day,
  life.r.exercise_minutes_per_week AS exercise_minutes_per_week, life.r.sleep_hours_per_night AS sleep_hours_per_night
FROM ids i LEFT JOIN demo USING (patient_id) LEFT JOIN labs USING (patient_id) LEFT JOIN life USING (patient_id)
"""
