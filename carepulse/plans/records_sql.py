"""Reference SQL (DuckDB dialect) for patient records, log lookups, cohort scoring and vitals."""

from carepulse.plans.features_sql import CANON

ALERT_LOG_QUERY = """
SELECT alert_id, patient_id, alert_type, severity, status, triggered_at FROM alerts
WHERE status = 'active' ORDER BY triggered_at DESC, alert_id DESC
"""

PREDICTIONS_IN_RANGE = """
SELECT DISTINCT ON (prediction_id) prediction_id, patient_id, probability, prediction_value, prediction_date, model_version
FROM prediction_log
WHERE prediction_date BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59.999999'
"""

NEWEST_PREDICTIONS = """
SELECT * EXCLUDE (input_features, risk_factors) FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
ORDER BY prediction_date DESC, prediction_id DESC LIMIT 10
"""

RECENT_PREDICTIONS = """
SELECT d.prediction_id, d.patient_id, p.name, d.prediction_value, d.probability, d.prediction_date
FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log) d JOIN patients p USING (patient_id)
ORDER BY d.prediction_date DESC, d.prediction_id DESC LIMIT 5
"""

NEWEST_LABS_PER_PATIENT = """
WITH d AS (SELECT DISTINCT ON (result_id) * FROM lab_results),
r AS (SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY test_date DESC, result_id DESC) AS rank,
             result_id, lower(trim(test_type)) AS test_type, value, test_date FROM d)
SELECT * FROM r WHERE rank <= 10
"""

LATEST_LABS = """
WITH d AS (SELECT DISTINCT ON (result_id) * FROM lab_results),
r AS (SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY test_date DESC, result_id DESC) AS rk,
             lower(trim(test_type)) AS t, value, test_date FROM d),
top AS (SELECT * FROM r WHERE rk <= 10),
g AS (
  SELECT patient_id,
    arg_min(value, rk) FILTER (WHERE t = 'cholesterol' AND value IS NOT NULL) AS cholesterol,
    arg_min(value, rk) FILTER (WHERE t = 'hdl' AND value IS NOT NULL) AS hdl,
    arg_min(value, rk) FILTER (WHERE t = 'ldl' AND value IS NOT NULL) AS ldl,
    arg_min(value, rk) FILTER (WHERE t = 'triglycerides' AND value IS NOT NULL) AS triglycerides,
    arg_min(value, rk) FILTER (WHERE t = 'glucose' AND value IS NOT NULL) AS glucose,
    arg_min(value, rk) FILTER (WHERE t = 'hba1c' AND value IS NOT NULL) AS hba1c,
    max(test_date) AS last_test_date
  FROM top GROUP BY patient_id
)
SELECT p.patient_id, coalesce(g.cholesterol, 200.0) AS cholesterol, coalesce(g.hdl, 50.0) AS hdl,
  coalesce(g.ldl, 120.0) AS ldl, coalesce(g.triglycerides, 150.0) AS triglycerides, coalesce(g.glucose, 90.0) AS glucose,
  coalesce(g.hba1c, 5.5) AS hba1c, g.last_test_date
FROM (SELECT patient_id FROM patients) p LEFT JOIN g USING (patient_id)
"""

LATEST_PER_ENTITY = """
WITH g AS (
  SELECT patient_id, arg_max(struct_pack(record_id, recorded_date, steps_daily, sleep_hours, heart_rate_avg, stress_level),
                             (recorded_date, record_id)) AS r
  FROM lifestyle_data GROUP BY patient_id
)
SELECT patient_id, r.record_id, r.recorded_date, r.steps_daily, r.sleep_hours, r.heart_rate_avg, r.stress_level FROM g
"""

HIGH_RISK_PATIENTS = """
SELECT d.prediction_id, d.patient_id, d.probability, d.prediction_date, p.name, p.age, p.gender
FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log) d LEFT JOIN patients p USING (patient_id)
WHERE d.probability >= 0.7::DOUBLE
"""

COHORT_SCORES = f"""
{CANON},
stored AS (
  SELECT patient_id, arg_max(probability, (prediction_date, prediction_id)) AS stored
  FROM prediction_log WHERE probability IS NOT NULL GROUP BY patient_id
),
lin AS (
  SELECT patient_id, age, cholesterol, bp,
    least(1.0::DOUBLE, greatest(0.0::DOUBLE, coalesce(0.01::DOUBLE * age, 0) + coalesce(0.002::DOUBLE * cholesterol, 0)
      + coalesce(0.003::DOUBLE * bp, 0) + coalesce(0.3::DOUBLE * diabetes, 0) + coalesce(0.2::DOUBLE * smoking, 0))) AS lin
  FROM canon
),
s AS (
  SELECT l.patient_id,
    CASE WHEN st.stored IS NOT NULL THEN st.stored
         WHEN l.age IS NULL AND l.cholesterol IS NULL AND l.bp IS NULL THEN 0.3::DOUBLE ELSE l.lin END AS risk_score,
    CASE WHEN st.stored IS NOT NULL THEN 'stored'
         WHEN l.age IS NULL AND l.cholesterol IS NULL AND l.bp IS NULL THEN 'fallback' ELSE 'scored' END AS source
  FROM lin l LEFT JOIN stored st USING (patient_id)
),
b AS (
  SELECT *, CASE WHEN source = 'fallback' THEN 'Medium' WHEN risk_score >= 0.7::DOUBLE THEN 'High'
                 WHEN risk_score >= 0.4::DOUBLE THEN 'Medium' ELSE 'Low' END AS band FROM s
)"""

COHORT_SCORING_JOB = f"""
WITH {COHORT_SCORES.strip()}
SELECT patient_id, risk_score, band, source FROM b
"""

COHORT_RANKING = f"""
WITH {COHORT_SCORES.strip()}
SELECT patient_id, row_number() OVER (ORDER BY risk_score DESC, patient_id) AS rank, risk_score, band FROM b
"""

COHORT_SUMMARY = f"""
WITH {COHORT_SCORES.strip()},
bands AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low'), ('All')) v(band)),
tot AS (SELECT count(*) AS n FROM b)
SELECT bands.band,
  (SELECT count(*) FROM b WHERE b.band = bands.band OR bands.band = 'All') AS count,
  CASE WHEN tot.n = 0 THEN 0.0::DOUBLE ELSE round(100.0::DOUBLE * (SELECT count(*) FROM b WHERE b.band = bands.band OR bands.band = 'All') / tot.n, 1) END AS percentage,
  round((SELECT avg(risk_score) FROM b WHERE b.band = bands.band OR bands.band = 'All'), 3) AS mean_risk
FROM bands, tot
"""

DERIVED_VITALS = """
SELECT l.patient_id, l.event_timestamp, (systolic_bp - diastolic_bp)::DOUBLE AS pulse_pressure,
  (systolic_bp + 2 * diastolic_bp) / 3.0::DOUBLE AS map, cholesterol_total / 200.0::DOUBLE AS cholesterol_ratio,
  CASE WHEN glucose_fasting IS NULL THEN NULL WHEN glucose_fasting > 126 THEN 1 ELSE 0 END AS high_glucose,
  CASE WHEN systolic_bp > 140 OR diastolic_bp > 90 THEN 1 WHEN systolic_bp IS NULL OR diastolic_bp IS NULL THEN NULL ELSE 0 END AS high_bp,
  CASE WHEN hba1c IS NULL THEN NULL WHEN hba1c > 6.5::DOUBLE THEN 1 ELSE 0 END AS high_hba1c,
  CASE WHEN lower(trim(s.smoking_status)) = 'current' THEN 1 ELSE 0 END AS current_smoker
FROM lab_features l LEFT JOIN lifestyle_features s USING (patient_id, event_timestamp)
"""

STANDARDIZE = """
WITH s AS (SELECT avg(cholesterol_total) m1, stddev_pop(cholesterol_total) s1, avg(cholesterol_ldl) m2, stddev_pop(cholesterol_ldl) s2,
                  avg(cholesterol_hdl) m3, stddev_pop(cholesterol_hdl) s3, avg(hba1c) m4, stddev_pop(hba1c) s4,
                  avg(glucose_fasting) m5, stddev_pop(glucose_fasting) s5, avg(systolic_bp) m6, stddev_pop(systolic_bp) s6,
                  avg(diastolic_bp) m7, stddev_pop(diastolic_bp) s7, avg(creatinine) m8, stddev_pop(creatinine) s8,
                  avg(bun) m9, stddev_pop(bun) s9 FROM lab_features)
SELECT patient_id, event_timestamp,
  (cholesterol_total - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS cholesterol_total,
  (cholesterol_ldl - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS cholesterol_ldl,
  (cholesterol_hdl - m3) / CASE WHEN s3 > 0 THEN s3 ELSE 1 END AS cholesterol_hdl,
  (hba1c - m4) / CASE WHEN s4 > 0 THEN s4 ELSE 1 END AS hba1c,
  (glucose_fasting - m5) / CASE WHEN s5 > 0 THEN s5 ELSE 1 END AS glucose_fasting,
  (systolic_bp - m6) / CASE WHEN s6 > 0 THEN s6 ELSE 1 END AS systolic_bp,
  (diastolic_bp - m7) / CASE WHEN s7 > 0 THEN s7 ELSE 1 END AS diastolic_bp,
  (creatinine - m8) / CASE WHEN s8 > 0 THEN s8 ELSE 1 END AS creatinine,
  (bun - m9) / CASE WHEN s9 > 0 THEN s9 ELSE 1 END AS bun
FROM lab_features, s
"""

RECOMMENDATIONS = f"""
WITH {CANON.strip()},
s AS (
  SELECT patient_id, least(1.0::DOUBLE, greatest(0.0::DOUBLE, coalesce(0.01::DOUBLE * age, 0)
      + coalesce(0.002::DOUBLE * cholesterol, 0) + coalesce(0.003::DOUBLE * bp, 0) + coalesce(0.3::DOUBLE * diabetes, 0)
      + coalesce(0.2::DOUBLE * smoking, 0) + 0.15::DOUBLE * family)) AS score,
    coalesce(cholesterol, 200) AS chol, coalesce(bp, 120) AS sbp, coalesce(bmi, 25) AS b, coalesce(exercise, 2) AS ex,
    coalesce(diabetes, 0) AS dia, coalesce(smoking, 0) AS smk
  FROM canon
),
b AS (SELECT *, CASE WHEN score >= 0.9::DOUBLE THEN 'critical' WHEN score >= 0.7::DOUBLE THEN 'high'
                     WHEN score >= 0.4::DOUBLE THEN 'medium' ELSE 'low' END AS band FROM s),
rules AS (SELECT * FROM (VALUES
  ('critical', 'c1', 'emergency_care', 'urgent', 'immediate', 'medical', 0.95, 1),
  ('critical', 'c2', 'schedule_visit', 'urgent', 'within_24h', 'medical', 0.90, 2),
  ('high', 'h1', 'schedule_visit', 'high', 'within_week', 'medical', 0.85, 3),
  ('high', 'h2', 'adjust_medication', 'high', 'within_week', 'medication', 0.80, 4),
  ('high', 'h3', 'monitoring', 'high', 'immediate', 'monitoring', 0.75, 5),
  ('medium', 'm1', 'schedule_visit', 'medium', 'within_month', 'medical', 0.70, 6),
  ('medium', 'm2', 'lifestyle_change', 'high', 'immediate', 'lifestyle', 0.85, 7),
  ('medium', 'm3', 'monitoring', 'medium', 'within_week', 'monitoring', 0.70, 8),
  ('low', 'l1', 'prevention', 'low', 'ongoing', 'lifestyle', 0.80, 9),
  ('low', 'l2', 'schedule_visit', 'low', 'within_year', 'medical', 0.60, 10)
  ) v(band, rule_id, type, priority, timeline, category, confidence, ord)),
fired AS (
  SELECT b.patient_id, r.rule_id, r.type, r.priority, r.timeline, r.category, r.confidence::DOUBLE AS confidence, r.ord
  FROM b JOIN rules r USING (band)
  UNION ALL SELECT patient_id, 'chol', 'lifestyle_change', CASE WHEN chol > 300 THEN 'high' ELSE 'medium' END, 'immediate', 'lifestyle', 0.90::DOUBLE, 11 FROM b WHERE chol > 240
  UNION ALL SELECT patient_id, 'bp', 'lifestyle_change', 'high', 'immediate', 'lifestyle', 0.85::DOUBLE, 12 FROM b WHERE sbp > 140
  UNION ALL SELECT patient_id, 'diabetes', 'monitoring', 'high', 'ongoing', 'monitoring', 0.90::DOUBLE, 13 FROM b WHERE dia = 1
  UNION ALL SELECT patient_id, 'smoker', 'lifestyle_change', 'urgent', 'immediate', 'lifestyle', 0.95::DOUBLE, 14 FROM b WHERE smk = 1
  UNION ALL SELECT patient_id, 'bmi', 'lifestyle_change', 'high', 'within_month', 'lifestyle', 0.80::DOUBLE, 15 FROM b WHERE b > 30
  UNION ALL SELECT patient_id, 'exercise', 'lifestyle_change', 'medium', 'immediate', 'lifestyle', 0.85::DOUBLE, 16 FROM b WHERE ex < 2
)
SELECT patient_id, rule_id, type, priority, timeline, category, confidence,
  row_number() OVER (PARTITION BY patient_id ORDER BY
    CASE priority WHEN 'urgent' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3 ELSE 4 END, confidence DESC, ord) AS rank
FROM fired
"""

CARE_ACTIONS = """
WITH d AS (SELECT *, try_cast(input_features AS JSON) AS j FROM prediction_log),
o AS (SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
latest AS (SELECT patient_id, arg_max(struct_pack(probability, j), (prediction_date, prediction_id)) AS r FROM o GROUP BY patient_id),
num AS (
  SELECT patient_id, r.probability AS p,
    CASE WHEN json_type(json_extract(r.j, '$.smoking')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.j, '$.smoking')::DOUBLE
         WHEN json_type(json_extract(r.j, '$.smoking')) = 'BOOLEAN' THEN json_extract(r.j, '$.smoking')::BOOLEAN::INT::DOUBLE END AS smoking,
    CASE WHEN json_type(json_extract(r.j, '$.blood_pressure')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.j, '$.blood_pressure')::DOUBLE END AS bp,
    CASE WHEN json_type(json_extract(r.j, '$.exercise_frequency')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.j, '$.exercise_frequency')::DOUBLE END AS ex,
    CASE WHEN json_type(json_extract(r.j, '$.cholesterol')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.j, '$.cholesterol')::DOUBLE END AS chol,
    CASE WHEN json_type(json_extract(r.j, '$.bmi')) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(r.j, '$.bmi')::DOUBLE END AS bmi
  FROM latest
),
h AS (SELECT patient_id, arg_max(struct_pack(v := value), (test_date, result_id)).v AS hba1c FROM lab_results
      WHERE lower(trim(test_type)) = 'hba1c' GROUP BY patient_id),
x AS (SELECT num.*, h.hba1c FROM num LEFT JOIN h USING (patient_id))
SELECT patient_id, 'medical_1' AS action_id, 'Medical' AS category, 'High' AS priority FROM x WHERE p >= 0.7::DOUBLE
UNION ALL SELECT patient_id, 'medical_2', 'Medical', 'High' FROM x WHERE p >= 0.7::DOUBLE
UNION ALL SELECT patient_id, 'smoking', 'Lifestyle', 'High' FROM x WHERE smoking = 1
UNION ALL SELECT patient_id, 'bp', 'Lifestyle', 'High' FROM x WHERE bp > 140
UNION ALL SELECT patient_id, 'exercise', 'Exercise', 'Medium' FROM x WHERE ex < 3
UNION ALL SELECT patient_id, 'diet', 'Diet', CASE WHEN p >= 0.7::DOUBLE THEN 'High' ELSE 'Medium' END FROM x WHERE chol > 240
UNION ALL SELECT patient_id, 'hba1c', 'Medical', 'High' FROM x WHERE hba1c > 6.5::DOUBLE
UNION ALL SELECT patient_id, 'weight', 'Lifestyle', CASE WHEN bmi > 30 THEN 'Medium' ELSE 'Low' END FROM x WHERE bmi > 25
"""

PATIENT_PROFILE = f"""
WITH {CANON.strip()},
labs AS ({LATEST_LABS}),
life AS (
  SELECT patient_id, arg_max(struct_pack(steps_daily, sleep_hours, heart_rate_avg, bp_systolic, bp_diastolic, recorded_date),
                             (recorded_date, record_id)) AS lifestyle
  FROM lifestyle_data GROUP BY patient_id
)
SELECT c.patient_id, struct_pack(age := c.age, gender := c.gender) AS demographics,
  struct_pack(cholesterol := l.cholesterol, hdl := l.hdl, ldl := l.ldl, triglycerides := l.triglycerides,
              glucose := l.glucose, hba1c := l.hba1c, last_test_date := l.last_test_date) AS labs,
  life.lifestyle
FROM canon c LEFT JOIN labs l USING (patient_id) LEFT JOIN life USING (patient_id)
"""

PATIENT_SUMMARY = """
WITH dl AS (SELECT DISTINCT ON (result_id) * FROM lab_results),
rl AS (SELECT patient_id, list(struct_pack(test_type, value, test_date) ORDER BY test_date DESC, result_id DESC) AS l
       FROM dl GROUP BY patient_id),
dd AS (SELECT DISTINCT ON (record_id) * FROM lifestyle_data
       WHERE recorded_date >= TIMESTAMP '2025-01-01' - INTERVAL 7 DAY AND recorded_date <= TIMESTAMP '2025-01-01'),
l7 AS (SELECT patient_id, list(struct_pack(recorded_date, steps_daily, sleep_hours) ORDER BY recorded_date, record_id) AS l
       FROM dd GROUP BY patient_id),
lp AS (SELECT patient_id, arg_max(struct_pack(probability), (prediction_date, prediction_id)).probability AS p
       FROM prediction_log GROUP BY patient_id),
aa AS (SELECT patient_id, count(*) AS n FROM alerts WHERE status = 'active' GROUP BY patient_id)
SELECT p.patient_id, coalesce(rl.l[1:5], []) AS recent_labs, coalesce(l7.l, []) AS lifestyle_7d, lp.p AS latest_probability,
  coalesce(aa.n, 0) AS active_alerts
FROM patients p LEFT JOIN rl USING (patient_id) LEFT JOIN l7 USING (patient_id) LEFT JOIN lp USING (patient_id)
LEFT JOIN aa USING (patient_id)
"""
