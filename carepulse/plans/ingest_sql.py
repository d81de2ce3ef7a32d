"""Reference SQL (DuckDB dialect) for the ingest and snapshot jobs."""

from carepulse.plans.features_sql import CANON

PATIENT_INGEST = f"""
WITH {CANON.strip()}
SELECT patient_id, name, age, gender, smoking, exercise, diabetes, bp, bp_diastolic, cholesterol, height, weight, bmi,
  created_at
FROM canon WHERE broken = 0
"""

_LAB_KEPT = """
WITH d AS (SELECT DISTINCT ON (result_id) *, lower(trim(test_type)) AS t FROM lab_results),
v AS (SELECT * FROM d WHERE value IS NOT NULL AND value >= 0 AND value < 9999 AND test_date >= TIMESTAMP '2000-01-01'
      AND patient_id IN (SELECT patient_id FROM patients))
SELECT patient_id, t AS test_type, test_date,
  arg_max(struct_pack(result_id, value, unit, received_at), (received_at, result_id)) AS r
FROM v GROUP BY ALL
"""

LAB_INGEST = f"""
SELECT patient_id, test_type, test_date, r.result_id, r.value, r.unit, r.received_at FROM ({_LAB_KEPT})
"""

LIFESTYLE_INGEST = """
WITH k AS (
  SELECT patient_id, recorded_date, arg_max(struct_pack(record_id, steps_daily, exercise_minutes, calories_burned,
         heart_rate_avg, sleep_hours, stress_level, mood_score, activity_level, weight, bp_systolic, bp_diastolic),
         (received_at, record_id)) AS r
  FROM lifestyle_data GROUP BY ALL
),
l AS (
  SELECT patient_id, recorded_date, r.record_id, m.metric, m.value, m.ok FROM k,
  LATERAL (VALUES ('steps_daily', r.steps_daily::DOUBLE, r.steps_daily >= 0),
                  ('exercise_minutes', r.exercise_minutes::DOUBLE, r.exercise_minutes >= 0),
                  ('calories_burned', r.calories_burned::DOUBLE, r.calories_burned >= 0),
                  ('heart_rate_avg', r.heart_rate_avg::DOUBLE, r.heart_rate_avg BETWEEN 30 AND 250),
                  ('sleep_hours', r.sleep_hours, r.sleep_hours BETWEEN 0 AND 24),
                  ('stress_level', r.stress_level::DOUBLE, r.stress_level BETWEEN 1 AND 10),
                  ('mood_score', r.mood_score::DOUBLE, r.mood_score BETWEEN 1 AND 10),
                  ('activity_level', r.activity_level::DOUBLE, r.activity_level BETWEEN 1 AND 10),
                  ('weight', r.weight, r.weight > 0),
                  ('bp_systolic', r.bp_systolic::DOUBLE, r.bp_systolic BETWEEN 60 AND 300),
                  ('bp_diastolic', r.bp_diastolic::DOUBLE, r.bp_diastolic BETWEEN 40 AND 200)) m(metric, value, ok)
)
SELECT patient_id, recorded_date, metric, value, record_id FROM l WHERE value IS NOT NULL AND ok
"""

_CHANGES = """
ch AS (SELECT DISTINCT ON (change_id) *, lower(trim(change_type)) AS kind FROM patient_updates)"""

INSERT_IF_ABSENT = f"""
WITH {_CHANGES.strip()},
ins AS (
  SELECT patient_id, arg_min(struct_pack(name, age, gender, smoking, exercise, bp, cholesterol, diabetes_status, weight,
                                         changed_at), (changed_at, change_id)) AS r
  FROM ch WHERE kind = 'insert' AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
)
SELECT patient_id, name, age, gender, smoking, exercise, bp, cholesterol, diabetes_status, weight, created_at, updated_at
FROM patients
UNION ALL
SELECT patient_id, r.name, r.age, r.gender, r.smoking, r.exercise, r.bp, r.cholesterol, r.diabetes_status, r.weight,
  r.changed_at, r.changed_at FROM ins
"""

KEYED_UPDATE = f"""
WITH {_CHANGES.strip()},
u AS (SELECT * FROM ch WHERE kind = 'update' AND patient_id IN (SELECT patient_id FROM patients)),
n AS (
  SELECT patient_id,
    arg_max(name, (changed_at, change_id)) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(age, (changed_at, change_id)) FILTER (WHERE age IS NOT NULL) AS age,
    arg_max(gender, (changed_at, change_id)) FILTER (WHERE gender IS NOT NULL) AS gender,
    arg_max(smoking, (changed_at, change_id)) FILTER (WHERE smoking IS NOT NULL) AS smoking,
    arg_max(exercise, (changed_at, change_id)) FILTER (WHERE exercise IS NOT NULL) AS exercise,
    arg_max(bp, (changed_at, change_id)) FILTER (WHERE bp IS NOT NULL) AS bp,
    arg_max(cholesterol, (changed_at, change_id)) FILTER (WHERE cholesterol IS NOT NULL) AS cholesterol,
    arg_max(diabetes_status, (changed_at, change_id)) FILTER (WHERE diabetes_status IS NOT NULL) AS diabetes_status,
    arg_max(weight, (changed_at, change_id)) FILTER (WHERE weight IS NOT NULL) AS weight,
    max(changed_at) AS last
  FROM u GROUP BY patient_id
)
SELECT p.patient_id, coalesce(n.name, p.name) AS name, coalesce(n.age, p.age) AS age,
  coalesce(n.gender, p.gender) AS gender, coalesce(n.smoking, p.smoking) AS smoking,
  coalesce(n.exercise, p.exercise) AS exercise, coalesce(n.bp, p.bp) AS bp,
  coalesce(n.cholesterol, p.cholesterol) AS cholesterol, coalesce(n.diabetes_status, p.diabetes_status) AS diabetes_status,
  coalesce(n.weight, p.weight) AS weight,
  CASE WHEN n.last > p.updated_at THEN n.last ELSE p.updated_at END AS updated_at
FROM patients p LEFT JOIN n USING (patient_id)
"""

CASCADE_DELETE = f"""
WITH {_CHANGES.strip()},
del AS (SELECT DISTINCT patient_id FROM ch WHERE kind = 'delete' AND patient_id IN (SELECT patient_id FROM patients)),
t AS (
  SELECT 'patients' AS table_name, patient_id FROM patients UNION ALL SELECT 'lab_results', patient_id FROM lab_results
  UNION ALL SELECT 'lifestyle_data', patient_id FROM lifestyle_data
  UNION ALL SELECT 'prediction_log', patient_id FROM prediction_log UNION ALL SELECT 'alerts', patient_id FROM alerts
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM del)) AS rows_removed,
  count(*) - count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM del)) AS rows_after
FROM t GROUP BY table_name
"""

ALERT_TRANSITION = """
WITH u AS (SELECT DISTINCT ON (update_id) *, lower(trim(new_status)) AS s FROM alert_updates),
v AS (SELECT * FROM u WHERE s IN ('active', 'acknowledged', 'resolved') AND alert_id IN (SELECT alert_id FROM alerts)),
g AS (SELECT alert_id, arg_max(s, (updated_at, update_id)) AS s, min(updated_at) FILTER (WHERE s = 'acknowledged') AS ack,
             min(updated_at) FILTER (WHERE s = 'resolved') AS res FROM v GROUP BY alert_id)
SELECT a.alert_id, coalesce(g.s, a.status) AS status, coalesce(a.acknowledged_at, g.ack) AS acknowledged_at,
  coalesce(a.resolved_at, g.res) AS resolved_at
FROM alerts a LEFT JOIN g USING (alert_id)
"""
