"""Reference SQL (DuckDB dialect) for the feature and score reports.

Each constant states in plain SQL what the matching function in
``features.py`` computes over the raw tables (registered as views under their
table names).  Tests run both and compare the results.
"""

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

COHORT = f"""
cohort AS (
  SELECT patient_id, created_at FROM patients
  WHERE created_at BETWEEN {AS_OF} - INTERVAL 180 DAY AND {AS_OF} - INTERVAL 30 DAY
)"""

WINDOWS = """
wins AS (
  SELECT * FROM (VALUES ('recent_7d', 7), ('recent_30d', 30), ('recent_90d', 90), ('full_period', 180)) t(win, days)
)"""

LAB_OBS = f"""
obs AS (
  SELECT l.patient_id, lower(trim(l.test_type)) AS metric, l.test_date AS ts, l.value
  FROM lab_results l
  WHERE l.value IS NOT NULL AND l.test_date BETWEEN {AS_OF} - INTERVAL 180 DAY AND {AS_OF}
    AND l.patient_id IN (SELECT patient_id FROM cohort)
)"""

LIFE_OBS = f"""
obs AS (
  SELECT patient_id, recorded_date AS ts, m.metric, m.value
  FROM lifestyle_data,
  LATERAL (VALUES ('steps_daily', steps_daily::DOUBLE), ('sleep_hours', sleep_hours::DOUBLE),
                  ('heart_rate_avg', heart_rate_avg::DOUBLE), ('activity_level', activity_level::DOUBLE),
                  ('stress_level', stress_level::DOUBLE)) m(metric, value)
  WHERE recorded_date BETWEEN {AS_OF} - INTERVAL 180 DAY AND {AS_OF}
    AND patient_id IN (SELECT patient_id FROM cohort)
)"""

# statistics per (patient, metric, window) over observations "obs"
WINDOW_STATS = f"""
keys AS (SELECT DISTINCT patient_id, metric FROM obs),
inw AS (
  SELECT k.patient_id, k.metric, w.win, o.ts, o.value
  FROM keys k CROSS JOIN wins w
  LEFT JOIN obs o ON o.patient_id = k.patient_id AND o.metric = k.metric
       AND o.value IS NOT NULL AND o.ts >= {AS_OF} - to_days(w.days)
),
origin AS (
  SELECT patient_id, metric, win, min(ts) AS t0 FROM inw GROUP BY ALL
),
xy AS (
  SELECT i.*, floor((epoch_us(i.ts) - epoch_us(o.t0)) / 86400000000.0) AS x
  FROM inw i JOIN origin o USING (patient_id, metric, win)
),
stats AS (
  SELECT patient_id, metric, win,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
    CASE WHEN count(value) = 0 THEN NULL ELSE count(value) END AS count,
    CASE WHEN count(value) = 0 THEN NULL
         WHEN min(x) < max(x) AND min(value) < max(value)
           THEN greatest(-1.0, least(1.0, coalesce(regr_sxy(value, x) / sqrt(regr_sxx(value, x) * regr_syy(value, x)), 0)))
         ELSE 0.0 END AS trend
  FROM xy GROUP BY ALL
)"""

ELIGIBLE_COHORT = f"WITH {COHORT} SELECT * FROM cohort"

LAB_WINDOW_STATS = f"""
WITH {COHORT}, {WINDOWS}, {LAB_OBS}, {WINDOW_STATS}
SELECT patient_id, metric AS test_type, win AS "window", mean, std, min, max, count FROM stats
"""

WINDOW_TREND = f"""
WITH {COHORT}, {WINDOWS}, {LAB_OBS}, {WINDOW_STATS}
SELECT patient_id, metric AS test_type, win AS "window", trend FROM stats
"""

RECENT_VS_HISTORICAL = f"""
WITH {COHORT}, {WINDOWS}, {LAB_OBS}, {WINDOW_STATS},
m7 AS (SELECT patient_id, metric, mean AS m7 FROM stats WHERE win = 'recent_7d')
SELECT s.patient_id, s.metric AS test_type, s.win AS "window",
  CASE WHEN m7.m7 IS NULL OR s.mean IS NULL THEN NULL
       WHEN s.mean = 0 THEN 0.0 ELSE (m7.m7 - s.mean) / s.mean END AS change
FROM stats s JOIN m7 USING (patient_id, metric)
WHERE s.win <> 'recent_7d'
"""

LIFESTYLE_WINDOW_STATS = f"""
WITH {COHORT}, {WINDOWS}, {LIFE_OBS}, {WINDOW_STATS}
SELECT patient_id, metric, win AS "window", mean, std, min, max, trend,
  CASE WHEN std IS NULL THEN NULL WHEN mean = 0 THEN 0.0 ELSE std / mean END AS cv
FROM stats
"""

CROSS_METRIC_CORR = f"""
WITH {COHORT},
r AS (
  SELECT * FROM lifestyle_data
  WHERE recorded_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}
    AND patient_id IN (SELECT patient_id FROM cohort)
),
p AS (
  SELECT patient_id,
    CASE WHEN steps_daily IS NOT NULL AND sleep_hours IS NOT NULL THEN steps_daily::DOUBLE END AS a1,
    CASE WHEN steps_daily IS NOT NULL AND sleep_hours IS NOT NULL THEN sleep_hours::DOUBLE END AS b1,
    CASE WHEN activity_level IS NOT NULL AND stress_level IS NOT NULL THEN activity_level::DOUBLE END AS a2,
    CASE WHEN activity_level IS NOT NULL AND stress_level IS NOT NULL THEN stress_level::DOUBLE END AS b2
  FROM r
)
SELECT patient_id,
  CASE WHEN count(a1) <= 5 THEN NULL
       WHEN min(a1) < max(a1) AND min(b1) < max(b1)
         THEN greatest(-1.0, least(1.0, coalesce(regr_sxy(b1, a1) / sqrt(regr_sxx(b1, a1) * regr_syy(b1, a1)), 0)))
       ELSE 0.0 END AS steps_sleep_corr,
  CASE WHEN count(a2) <= 5 THEN NULL
       WHEN min(a2) < max(a2) AND min(b2) < max(b2)
         THEN greatest(-1.0, least(1.0, coalesce(regr_sxy(b2, a2) / sqrt(regr_sxx(b2, a2) * regr_syy(b2, a2)), 0)))
       ELSE 0.0 END AS activity_stress_corr
FROM p GROUP BY patient_id
"""

LAB_PIVOT = """
WITH m AS (
  SELECT patient_id,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'glucose') AS glucose_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'cholesterol') AS cholesterol_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'hdl') AS hdl_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'ldl') AS ldl_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'triglycerides') AS triglycerides_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'hba1c') AS hba1c_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'creatinine') AS creatinine_mean,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'bun') AS bun_mean
  FROM lab_results WHERE value IS NOT NULL GROUP BY patient_id
)
SELECT p.patient_id, m.* EXCLUDE (patient_id) FROM patients p LEFT JOIN m USING (patient_id)
"""

LIFESTYLE_MEANS = f"""
SELECT patient_id,
  avg(steps_daily) AS steps_daily_30d, avg(sleep_hours) AS sleep_hours_30d,
  avg(heart_rate_avg) AS heart_rate_avg_30d, avg(activity_level) AS activity_level_30d,
  avg(stress_level) AS stress_level_30d
FROM lifestyle_data
WHERE recorded_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}
GROUP BY patient_id
"""

FIRST_LAST_CHANGE = f"""
WITH r AS (
  SELECT patient_id, lower(trim(test_type)) AS test_type, test_date, result_id, value FROM lab_results
  WHERE value IS NOT NULL AND test_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}
)
SELECT patient_id, test_type,
  CASE WHEN count(DISTINCT result_id) < 2 THEN 0.0
       ELSE arg_max(value, (test_date, result_id)) - arg_min(value, (test_date, result_id)) END AS change
FROM r GROUP BY ALL
"""

TREND_SLOPE = f"""
WITH r AS (
  SELECT patient_id, lower(trim(test_type)) AS test_type, test_date,
         epoch_us(test_date) / 86400000000.0 AS x, value FROM lab_results
  WHERE value IS NOT NULL AND test_date BETWEEN {AS_OF} - INTERVAL 180 DAY AND {AS_OF}
)
SELECT patient_id, test_type,
  CASE WHEN min(test_date) < max(test_date) THEN regr_slope(value, x) END AS slope_per_day,
  count(*) AS n
FROM r GROUP BY ALL
"""

# canonical patient values, as conformed on ingest
CANON = """
canon AS (
  SELECT patient_id, trim(name) AS name, age,
    CASE lower(trim(gender)) WHEN 'm' THEN 'M' WHEN 'male' THEN 'M' WHEN 'f' THEN 'F'
         WHEN 'female' THEN 'F' WHEN 'other' THEN 'Other' END AS gender,
    CASE lower(trim(smoking)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoking,
    CASE lower(trim(exercise)) WHEN 'regular' THEN 2 WHEN 'occasional' THEN 1 WHEN 'none' THEN 0 END AS exercise,
    CASE WHEN lower(trim(diabetes_status)) IN ('yes', 'diabetic', 'type2') THEN 1
         WHEN lower(trim(diabetes_status)) IN ('no', 'normal', 'pre-diabetic', 'prediabetes') THEN 0 END AS diabetes,
    coalesce(bp, CASE WHEN len(string_split(bp_text, '/')) = 2
                      THEN try_cast(trim(string_split(bp_text, '/')[1]) AS DOUBLE) END) AS bp,
    CASE WHEN len(string_split(bp_text, '/')) = 2
         THEN try_cast(trim(string_split(bp_text, '/')[2]) AS DOUBLE) END AS bp_diastolic,
    cholesterol, height, weight,
    CASE WHEN weight > 0 AND height > 0 THEN weight / pow(height / 100.0, 2) END AS bmi,
    created_at, diabetes_status,
    CASE WHEN (age IS NOT NULL AND (age < 0 OR age > 150)) OR height <= 0 OR weight <= 0
         THEN 1 ELSE 0 END AS broken,
    CASE WHEN try_cast(family_history AS JSON) IS NOT NULL
          AND json_type(try_cast(family_history AS JSON)) = 'OBJECT'
          AND list_contains(
                list_transform(json_keys(try_cast(family_history AS JSON)),
                               lambda k: json_extract(try_cast(family_history AS JSON), '$."' || k || '"')::VARCHAR = 'true'
                                    AND json_type(json_extract(try_cast(family_history AS JSON), '$."' || k || '"')) = 'BOOLEAN'),
                true)
         THEN 1 ELSE 0 END AS family
  FROM patients
)"""

ENCODE_CATEGORIES = """
SELECT patient_id,
  CASE WHEN lower(trim(gender)) IN ('m', 'male') THEN 1 WHEN lower(trim(gender)) IN ('f', 'female') THEN 0 END AS gender_code,
  CASE lower(trim(smoking)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoking_code,
  CASE lower(trim(exercise)) WHEN 'regular' THEN 2 WHEN 'occasional' THEN 1 WHEN 'none' THEN 0 END AS exercise_code
FROM patients
"""

BMI_CATEGORY = """
WITH b AS (SELECT patient_id, CASE WHEN weight > 0 AND height > 0 THEN weight / pow(height / 100.0, 2) END AS bmi FROM patients)
SELECT patient_id, bmi,
  CASE WHEN bmi IS NULL THEN NULL WHEN bmi <= 18.5 THEN 0 WHEN bmi <= 25 THEN 1 WHEN bmi <= 30 THEN 2 ELSE 3 END AS bmi_category
FROM b
"""

CARDIO_SCORE = f"""
WITH {CANON},
p AS (SELECT patient_id, (CASE WHEN age > 50 THEN 3 ELSE 0 END) + (CASE WHEN bp > 140 THEN 4 ELSE 0 END)
                         + (CASE WHEN cholesterol > 200 THEN 3 ELSE 0 END) AS pts FROM canon)
SELECT patient_id, pts / 10.0 AS score, CASE WHEN pts > 5 THEN 1 ELSE 0 END AS label FROM p
"""

COHORT_SCORECARD = f"""
WITH {CANON},
p AS (
  SELECT patient_id,
    (CASE WHEN age > 65 THEN 3 WHEN age > 50 THEN 2 WHEN age > 35 THEN 1 ELSE 0 END)
    + (CASE WHEN bp > 140 THEN 3 WHEN bp > 120 THEN 2 ELSE 0 END)
    + (CASE WHEN cholesterol > 240 THEN 2 WHEN cholesterol > 200 THEN 1 ELSE 0 END)
    + (CASE lower(trim(diabetes_status)) WHEN 'type2' THEN 3 WHEN 'prediabetes' THEN 2 ELSE 0 END) AS pts
  FROM canon
)
SELECT patient_id, pts / 10.0 AS score,
  CASE WHEN pts >= 7 THEN 'High' WHEN pts >= 4 THEN 'Medium' ELSE 'Low' END AS band
FROM p
"""

TEMPORAL_SCORECARD = f"""
WITH {CANON},
lab AS (
  SELECT patient_id,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'glucose') AS glucose,
    avg(value) FILTER (WHERE lower(trim(test_type)) = 'cholesterol') AS chol
  FROM lab_results WHERE test_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF} GROUP BY patient_id
),
life AS (
  SELECT patient_id, max(bp_systolic) AS sys_max, avg(steps_daily) AS steps
  FROM lifestyle_data WHERE recorded_date BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF} GROUP BY patient_id
),
p AS (
  SELECT c.patient_id,
    least(10, (CASE WHEN c.age > 60 THEN 2 ELSE 0 END) + (CASE WHEN lab.glucose > 100 THEN 2 ELSE 0 END)
      + (CASE WHEN lab.chol > 200 THEN 2 ELSE 0 END) + (CASE WHEN life.sys_max > 130 THEN 2 ELSE 0 END)
      + (CASE WHEN life.steps < 7000 THEN 2 ELSE 0 END)) AS pts
  FROM canon c LEFT JOIN lab USING (patient_id) LEFT JOIN life USING (patient_id)
)
SELECT patient_id, pts / 10.0 AS score,
  CASE WHEN pts > 6 THEN 'High' WHEN pts > 3 THEN 'Medium' ELSE 'Low' END AS band
FROM p
"""

LINEAR_RISK = f"""
WITH {CANON},
t AS (
  SELECT patient_id,
    coalesce(0.01::DOUBLE * age, 0.0) AS c_age, coalesce(0.002::DOUBLE * cholesterol, 0.0) AS c_chol,
    coalesce(0.003::DOUBLE * bp, 0.0) AS c_bp, coalesce(0.3::DOUBLE * diabetes, 0.0) AS c_diabetes,
    coalesce(0.2::DOUBLE * smoking, 0.0) AS c_smoking, 0.15::DOUBLE * family AS c_family
  FROM canon
),
r AS (SELECT *, c_age + c_chol + c_bp + c_diabetes + c_smoking + c_family AS raw FROM t),
s AS (SELECT *, least(1.0, greatest(0.0, raw)) AS risk_score FROM r),
b AS (SELECT *, CASE WHEN risk_score >= 0.7 THEN 'High' WHEN risk_score >= 0.4 THEN 'Medium' ELSE 'Low' END AS band FROM s)
SELECT *, CASE band WHEN 'High' THEN risk_score WHEN 'Medium' THEN 1 - abs(0.55 - risk_score)
                    ELSE 1 - risk_score END AS confidence
FROM b
"""

IMPUTE_MEDIANS = f"""
WITH {CANON},
k AS (SELECT patient_id, age::DOUBLE AS age, bp, cholesterol, height, weight, bmi FROM canon WHERE broken = 0),
m AS (SELECT median(age) ma, median(bp) mb, median(cholesterol) mc, median(height) mh,
             median(weight) mw, median(bmi) mbmi FROM k)
SELECT patient_id, coalesce(age, ma) AS age, coalesce(bp, mb) AS bp, coalesce(cholesterol, mc) AS cholesterol,
  coalesce(height, mh) AS height, coalesce(weight, mw) AS weight, coalesce(bmi, mbmi) AS bmi
FROM k, m
"""


def _renamed(sql: str, names: dict[str, str]) -> str:
    """The same CTE text with its CTE names replaced (whole words only)."""
    import re
    for old, new in names.items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return sql


_LIFE_NAMES = {"obs": "lobs", "keys": "lkeys", "inw": "linw", "origin": "lorigin", "xy": "lxy", "stats": "lstats"}

DETERIORATION_POINTS = f"""
WITH {COHORT}, {WINDOWS}, {LAB_OBS}, {WINDOW_STATS}, {_renamed(LIFE_OBS, _LIFE_NAMES)},
{_renamed(WINDOW_STATS, _LIFE_NAMES)}, {CANON},
m7 AS (SELECT patient_id, metric, mean AS m7 FROM stats WHERE win = 'recent_7d'),
changes AS (
  SELECT s.patient_id, CASE WHEN m7.m7 IS NULL OR s.mean IS NULL THEN NULL
                            WHEN s.mean = 0 THEN 0.0 ELSE (m7.m7 - s.mean) / s.mean END AS change
  FROM stats s JOIN m7 USING (patient_id, metric) WHERE s.win <> 'recent_7d'
),
lt AS (SELECT patient_id, count(*) AS n FROM stats WHERE win = 'recent_30d' AND trend > 0.5::DOUBLE GROUP BY patient_id),
ft AS (SELECT patient_id, count(*) AS n FROM lstats WHERE win = 'recent_30d' AND trend > 0.5::DOUBLE GROUP BY patient_id),
ch AS (SELECT patient_id, count(*) AS n FROM changes WHERE abs(change) > 0.2::DOUBLE GROUP BY patient_id),
p AS (
  SELECT c.patient_id,
    (CASE WHEN c.age > 65 THEN 30 WHEN c.age > 50 THEN 10 ELSE 0 END) + (CASE WHEN c.bp > 140 THEN 25 ELSE 0 END)
    + (CASE WHEN c.cholesterol > 240 THEN 20 ELSE 0 END) + (CASE WHEN c.smoking = 1 THEN 30 ELSE 0 END)
    + (CASE WHEN c.exercise = 0 THEN 15 ELSE 0 END) + (CASE WHEN c.diabetes = 1 THEN 25 ELSE 0 END)
    + 10 * (coalesce(lt.n, 0) + coalesce(ft.n, 0) + coalesce(ch.n, 0)) AS pts
  FROM cohort JOIN canon c USING (patient_id)
  LEFT JOIN lt USING (patient_id) LEFT JOIN ft USING (patient_id) LEFT JOIN ch USING (patient_id)
)"""

DETERIORATION_LABEL = DETERIORATION_POINTS + """
SELECT patient_id, pts / 100.0 AS score, CASE WHEN pts > 60 THEN 1 ELSE 0 END AS label FROM p
"""

LABEL_PREVALENCE = DETERIORATION_POINTS + """
SELECT count(*) AS total, count(*) FILTER (WHERE pts > 60) AS positives, count(*) FILTER (WHERE pts <= 60) AS negatives,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pts > 60) / count(*)::DOUBLE END AS rate
FROM p
"""
