"""Reference SQL (DuckDB dialect) for the data-quality reports and payload parsing.

The per-column statements are generated from the declared table schemas.
"""

from carepulse.sources.tables import SCHEMAS


def _columns(table: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in SCHEMAS[table].split(",")]


def _missing(table: str) -> str:
    cols = _columns(table)
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, count(*) * {len(cols)} AS cells, "
            f"({nulls}) AS missing, CASE WHEN count(*) = 0 THEN 0.0::DOUBLE "
            f"ELSE ({nulls}) / (count(*) * {len(cols)})::DOUBLE END AS share FROM {table}")


MISSING_SHARE = "\nUNION ALL\n".join(_missing(t) for t in ["patients", "lab_results", "lifestyle_data", "prediction_log"])


def _dup_const(table: str) -> str:
    cols = _columns(table)
    const = " + ".join(f"(count(DISTINCT {c}) <= 1)::INT" for c in cols)
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS distinct_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))) / count(*)::DOUBLE "
            f"AS duplicate_share, ({const}) / {float(len(cols))} AS constant_share FROM {table}")


DUPLICATE_CONSTANT_SHARE = "\nUNION ALL\n".join(
    _dup_const(t) for t in ["patients", "lab_results", "lifestyle_data", "wearable_readings", "prediction_log"])

_LIFE_MEASURES = ["steps_daily", "sleep_hours", "heart_rate_avg", "activity_level", "stress_level", "exercise_minutes",
                  "calories_burned", "weight", "bp_systolic", "bp_diastolic", "mood_score"]

COMPLETENESS = f"""
WITH w AS (SELECT * FROM (VALUES (7), (30), (90), (180)) v(d)),
lab AS (SELECT DISTINCT ON (result_id) patient_id, test_date AS t, (value IS NOT NULL)::INT AS nn, 1 AS cells FROM lab_results),
life AS (SELECT DISTINCT ON (record_id) patient_id, recorded_date AS t,
         {" + ".join(f"({m} IS NOT NULL)::INT" for m in _LIFE_MEASURES)} AS nn, {len(_LIFE_MEASURES)} AS cells FROM lifestyle_data),
u AS (SELECT *, 'lab_results' AS table_name FROM lab UNION ALL SELECT *, 'lifestyle_data' FROM life),
g AS (
  SELECT u.patient_id, u.table_name, w.d::INT AS window_days, count(*) AS rows, sum(nn) / sum(cells)::DOUBLE AS completeness
  FROM u JOIN w ON u.t >= TIMESTAMP '2025-01-01' - to_days(w.d) AND u.t <= TIMESTAMP '2025-01-01'
  GROUP BY ALL
)
SELECT *, CASE WHEN completeness >= 0.95::DOUBLE THEN 'pass' WHEN completeness >= 0.8::DOUBLE THEN 'warning' ELSE 'fail' END AS status FROM g
"""

OUTLIERS = """
WITH d AS (SELECT DISTINCT ON (result_id) result_id, patient_id, lower(trim(test_type)) AS test_type, value
           FROM lab_results WHERE value IS NOT NULL),
q AS (SELECT test_type, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM d GROUP BY test_type),
f AS (SELECT test_type, q1 - 1.5::DOUBLE * (q3 - q1) AS lower, q3 + 1.5::DOUBLE * (q3 - q1) AS upper FROM q)
SELECT d.result_id, d.patient_id, d.test_type, d.value, f.lower, f.upper
FROM d JOIN f USING (test_type) WHERE d.value < f.lower OR d.value > f.upper
"""

TEMPORAL_GAPS = """
WITH d AS (SELECT DISTINCT ON (record_id) * FROM lifestyle_data),
days AS (SELECT DISTINCT patient_id, recorded_date::DATE AS day FROM d),
gl AS (SELECT patient_id, day, day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) AS gap FROM days),
g AS (SELECT patient_id, count(*) AS days, count(*) FILTER (WHERE gap > 1) AS gaps, coalesce(max(gap), 0)::INT AS max_gap_days
      FROM gl GROUP BY patient_id),
o AS (SELECT patient_id, recorded_date,
             max(recorded_date) OVER (PARTITION BY patient_id ORDER BY received_at, record_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d),
oo AS (SELECT patient_id, count(*) FILTER (WHERE recorded_date < before) AS out_of_order FROM o GROUP BY patient_id)
SELECT g.*, coalesce(oo.out_of_order, 0) AS out_of_order FROM g LEFT JOIN oo USING (patient_id)
"""

FILL_SERIES = """
WITH d AS (SELECT DISTINCT ON (record_id) * FROM lifestyle_data),
obs AS (SELECT patient_id, recorded_date::DATE AS day, avg(steps_daily) AS observed FROM d GROUP BY ALL),
span AS (SELECT patient_id, min(day) AS d0, max(day) AS d1 FROM obs GROUP BY patient_id),
cal AS (SELECT patient_id, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span),
j AS (SELECT cal.patient_id, cal.day, obs.observed FROM cal LEFT JOIN obs USING (patient_id, day)),
f AS (SELECT *, last_value(observed IGNORE NULLS) OVER (PARTITION BY patient_id ORDER BY day
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS steps FROM j)
SELECT patient_id, day, steps, (observed IS NULL AND steps IS NOT NULL) AS filled FROM f
"""

PARSE_FEATURE_PAYLOAD = """
WITH d AS (SELECT DISTINCT ON (prediction_id) prediction_id, try_cast(input_features AS JSON) AS j FROM prediction_log),
o AS (SELECT prediction_id, j FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
k AS (SELECT prediction_id, j, unnest(json_keys(j)) AS feature FROM o),
v AS (SELECT prediction_id, feature, json_extract(j, '$."' || feature || '"') AS x FROM k)
SELECT prediction_id, feature,
  CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN x::DOUBLE
       WHEN json_type(x) = 'BOOLEAN' THEN CASE WHEN x::BOOLEAN THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END AS value,
  x::VARCHAR AS raw
FROM v
"""

CONSTRAINT_CHECK = """
WITH known AS (SELECT DISTINCT patient_id FROM patients),
lab AS (SELECT l.*, k.patient_id IS NOT NULL AS known FROM lab_results l LEFT JOIN known k USING (patient_id)),
life AS (SELECT l.*, k.patient_id IS NOT NULL AS known FROM lifestyle_data l LEFT JOIN known k USING (patient_id)),
pred AS (SELECT l.*, k.patient_id IS NOT NULL AS known FROM prediction_log l LEFT JOIN known k USING (patient_id))
SELECT 'patients' AS table_name, 'age_range' AS rule, count(*) FILTER (WHERE age < 0 OR age > 150) AS violations, count(*) AS rows FROM patients
UNION ALL SELECT 'lab_results', 'status_enum', count(*) FILTER (WHERE status NOT IN ('normal', 'abnormal', 'critical')), count(*) FROM lab
UNION ALL SELECT 'lab_results', 'value_not_null', count(*) FILTER (WHERE value IS NULL), count(*) FROM lab
UNION ALL SELECT 'lab_results', 'patient_fk', count(*) FILTER (WHERE NOT known), count(*) FROM lab
UNION ALL SELECT 'lifestyle_data', 'steps_daily', count(*) FILTER (WHERE steps_daily < 0), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'heart_rate_avg', count(*) FILTER (WHERE heart_rate_avg < 30 OR heart_rate_avg > 250), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'sleep_hours', count(*) FILTER (WHERE sleep_hours < 0 OR sleep_hours > 24), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'stress_level', count(*) FILTER (WHERE stress_level < 1 OR stress_level > 10), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'mood_score', count(*) FILTER (WHERE mood_score < 1 OR mood_score > 10), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'bp_systolic', count(*) FILTER (WHERE bp_systolic < 60 OR bp_systolic > 300), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'bp_diastolic', count(*) FILTER (WHERE bp_diastolic < 40 OR bp_diastolic > 200), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'weight', count(*) FILTER (WHERE weight <= 0), count(*) FROM life
UNION ALL SELECT 'lifestyle_data', 'patient_fk', count(*) FILTER (WHERE NOT known), count(*) FROM life
UNION ALL SELECT 'prediction_log', 'probability_range', count(*) FILTER (WHERE probability < 0 OR probability > 1), count(*) FROM pred
UNION ALL SELECT 'prediction_log', 'confidence_range', count(*) FILTER (WHERE confidence_score < 0 OR confidence_score > 1), count(*) FROM pred
UNION ALL SELECT 'prediction_log', 'patient_fk', count(*) FILTER (WHERE NOT known), count(*) FROM pred
UNION ALL SELECT 'alerts', 'severity_enum', count(*) FILTER (WHERE severity NOT IN ('low', 'medium', 'high', 'critical')), count(*) FROM alerts
UNION ALL SELECT 'alerts', 'status_enum', count(*) FILTER (WHERE status NOT IN ('active', 'acknowledged', 'resolved')), count(*) FROM alerts
"""

APPROX_DAILY_PATIENTS = """
SELECT event_timestamp::DATE AS day, count(DISTINCT patient_id)::DOUBLE AS patients, count(*) AS readings
FROM wearable_readings GROUP BY 1
"""
