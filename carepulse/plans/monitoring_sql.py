"""Reference SQL (DuckDB dialect) for the monitoring and evaluation reports, written by brute force."""

LABELLED = """
lab AS (
  SELECT DISTINCT ON (prediction_id) *, CASE WHEN ground_truth = 1 THEN 1 ELSE 0 END AS y,
         CASE WHEN probability > 0.5::DOUBLE THEN 1 ELSE 0 END AS yhat
  FROM prediction_log WHERE ground_truth IS NOT NULL AND probability IS NOT NULL
)"""

CLASSIFICATION_METRICS = f"""
WITH {LABELLED},
c AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
    count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn, count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn
  FROM lab GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN tp + fp + tn + fn = 0 THEN 0.0::DOUBLE ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0::DOUBLE ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0::DOUBLE ELSE tp / (tp + fn) END AS recall,
    CASE WHEN tn + fp = 0 THEN 0.0::DOUBLE ELSE tn / (tn + fp) END AS specificity
  FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0::DOUBLE ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

AUROC = f"""
WITH {LABELLED},
pos AS (SELECT model_name, model_version, probability FROM lab WHERE y = 1),
neg AS (SELECT model_name, model_version, probability FROM lab WHERE y = 0),
n AS (SELECT model_name, model_version, count(*) FILTER (WHERE y = 1) AS n_pos,
             count(*) FILTER (WHERE y = 0) AS n_neg FROM lab GROUP BY ALL),
pairs AS (
  SELECT p.model_name, p.model_version,
         sum(CASE WHEN p.probability > q.probability THEN 1.0::DOUBLE WHEN p.probability = q.probability THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END) AS u
  FROM pos p JOIN neg q USING (model_name, model_version) GROUP BY ALL
)
SELECT n.model_name, n.model_version,
  CASE WHEN n.n_pos > 0 AND n.n_neg > 0 THEN pairs.u / (n.n_pos * n.n_neg) END AS auroc, n.n_pos, n.n_neg
FROM n LEFT JOIN pairs USING (model_name, model_version)
"""

AVERAGE_PRECISION = f"""
WITH {LABELLED},
t AS (SELECT model_name, model_version, probability, sum(y) AS pos, count(*) AS cnt FROM lab GROUP BY ALL),
c AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(cnt) OVER w AS cum_cnt,
         sum(pos) OVER (PARTITION BY model_name, model_version) AS tot_pos
  FROM t WINDOW w AS (PARTITION BY model_name, model_version ORDER BY probability DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, model_version,
  CASE WHEN max(tot_pos) > 0 THEN sum(pos / tot_pos * cum_pos / cum_cnt) END AS ap
FROM c GROUP BY ALL
"""

CALIBRATION = f"""
WITH {LABELLED},
b AS (
  SELECT *, 1 + (probability > 0.1::DOUBLE)::INT + (probability > 0.2::DOUBLE)::INT + (probability > 0.3::DOUBLE)::INT
           + (probability > 0.4::DOUBLE)::INT + (probability > 0.5::DOUBLE)::INT + (probability > 0.6::DOUBLE)::INT
           + (probability > 0.7::DOUBLE)::INT + (probability > 0.8::DOUBLE)::INT + (probability > 0.9::DOUBLE)::INT AS bin
  FROM lab WHERE probability BETWEEN 0 AND 1
),
g AS (SELECT model_name, model_version, bin, count(*) AS n, avg(probability) AS mean_predicted,
             avg(y::DOUBLE) AS fraction_positive FROM b GROUP BY ALL)
SELECT *, avg(abs(fraction_positive - mean_predicted)) OVER (PARTITION BY model_name, model_version) AS error FROM g
"""

CLASS_WEIGHTS = """
WITH d AS (SELECT DISTINCT ON (prediction_id) * FROM prediction_log WHERE ground_truth IS NOT NULL),
g AS (SELECT ground_truth::INT AS label, count(*) AS n_class FROM d GROUP BY ALL)
SELECT label, n_class, (sum(n_class) OVER ()) / (2.0::DOUBLE * n_class) AS weight FROM g
"""

METRIC_GRADES = """
WITH t AS (SELECT * FROM model_performance WHERE lower(trim(dataset_type)) = 'test'),
l AS (SELECT model_name, model_version, metric_name, arg_max(metric_value, (evaluation_date, evaluation_id)) AS v
      FROM t GROUP BY ALL),
w AS (
  SELECT model_name, model_version,
    max(v) FILTER (WHERE metric_name = 'auroc') AS auroc, max(v) FILTER (WHERE metric_name = 'auprc') AS auprc,
    max(v) FILTER (WHERE metric_name = 'recall') AS recall, max(v) FILTER (WHERE metric_name = 'specificity') AS specificity,
    max(v) FILTER (WHERE metric_name = 'calibration_error') AS cal
  FROM l GROUP BY ALL
)
SELECT model_name, model_version,
  CASE WHEN auroc > 0.8::DOUBLE THEN 'Excellent' WHEN auroc > 0.7::DOUBLE THEN 'Good' WHEN auroc IS NOT NULL THEN 'Fair' END AS auroc_grade,
  CASE WHEN auprc > 0.8::DOUBLE THEN 'Excellent' WHEN auprc > 0.7::DOUBLE THEN 'Good' WHEN auprc IS NOT NULL THEN 'Fair' END AS auprc_grade,
  CASE WHEN recall > 0.8::DOUBLE THEN 'High' WHEN recall > 0.6::DOUBLE THEN 'Medium' WHEN recall IS NOT NULL THEN 'Low' END AS sensitivity_grade,
  CASE WHEN specificity > 0.8::DOUBLE THEN 'High' WHEN specificity > 0.6::DOUBLE THEN 'Medium' WHEN specificity IS NOT NULL THEN 'Low' END AS specificity_grade,
  CASE WHEN cal < 0.1::DOUBLE THEN 'Well' WHEN cal < 0.2::DOUBLE THEN 'Moderate' WHEN cal IS NOT NULL THEN 'Poor' END AS calibration_grade,
  list_filter([CASE WHEN recall < 0.7::DOUBLE THEN 'sensitivity' END, CASE WHEN specificity < 0.7::DOUBLE THEN 'specificity' END,
               CASE WHEN cal > 0.15::DOUBLE THEN 'calibration' END, CASE WHEN auroc < 0.75::DOUBLE THEN 'discrimination' END],
              lambda x: x IS NOT NULL) AS advice
FROM w
"""

DEGRADATION_ALERTS = """
WITH r AS (
  SELECT * FROM model_performance
  WHERE metric_name IN ('accuracy', 'auroc') AND lower(trim(dataset_type)) = 'test'
    AND NOT (metric_name = 'auroc' AND (metric_value IS NULL OR metric_value = 0))
),
l AS (SELECT *, lag(metric_value) OVER (PARTITION BY model_name, metric_name ORDER BY evaluation_date, evaluation_id) AS previous FROM r)
SELECT evaluation_id, model_name, model_version, metric_name, evaluation_date, metric_value, previous,
       previous - metric_value AS "drop", 'warning' AS severity
FROM l WHERE metric_value < previous - 0.05::DOUBLE
"""

METRIC_DELTA = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, dataset_type, metric_name
                               ORDER BY evaluation_date DESC, evaluation_id DESC) AS rn
  FROM model_performance
)
SELECT a.model_name, a.dataset_type, a.metric_name, a.model_version, a.evaluation_date, a.metric_value AS latest,
       a.metric_value - b.metric_value AS delta
FROM o a LEFT JOIN o b ON a.model_name = b.model_name AND a.dataset_type = b.dataset_type
     AND a.metric_name = b.metric_name AND b.rn = 2
WHERE a.rn = 1
"""

PREDICTION_STATS = """
WITH d AS (
  SELECT DISTINCT ON (prediction_id) * FROM prediction_log
  WHERE prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 7 DAY AND TIMESTAMP '2025-01-01'
)
SELECT count(*) AS total, count(*) / 7.0::DOUBLE AS per_day,
  count(*) FILTER (WHERE prediction_value = 'high_risk') AS n_high,
  count(*) FILTER (WHERE prediction_value = 'medium_risk') AS n_medium,
  count(*) FILTER (WHERE prediction_value = 'low_risk') AS n_low,
  CASE WHEN count(*) = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * count(*) FILTER (WHERE prediction_value = 'high_risk') / count(*) END AS high_risk_pct,
  avg(probability) AS prob_mean, stddev_pop(probability) AS prob_std, min(probability) AS prob_min,
  max(probability) AS prob_max, median(probability) AS prob_median
FROM d
"""

DESCRIBE_COLUMNS = """
WITH l AS (
  SELECT m.col AS "column", m.v AS value FROM lifestyle_data,
  LATERAL (VALUES ('steps_daily', steps_daily::DOUBLE), ('sleep_hours', sleep_hours), ('heart_rate_avg', heart_rate_avg::DOUBLE),
                  ('activity_level', activity_level::DOUBLE), ('stress_level', stress_level::DOUBLE),
                  ('exercise_minutes', exercise_minutes::DOUBLE), ('calories_burned', calories_burned::DOUBLE),
                  ('weight', weight), ('bp_systolic', bp_systolic::DOUBLE), ('bp_diastolic', bp_diastolic::DOUBLE),
                  ('mood_score', mood_score::DOUBLE)) m(col, v)
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25::DOUBLE) AS p25, quantile_cont(value, 0.5::DOUBLE) AS p50, quantile_cont(value, 0.75::DOUBLE) AS p75,
  max(value) AS max
FROM l GROUP BY "column"
"""

DAILY_PERFORMANCE = """
WITH d AS (SELECT DISTINCT ON (prediction_id) *, prediction_date::DATE AS day FROM prediction_log),
g AS (
  SELECT day, count(*) AS volume,
    count(*) FILTER (WHERE ground_truth IS NOT NULL AND probability IS NOT NULL) AS labelled,
    sum(CASE WHEN ground_truth IS NOT NULL AND probability IS NOT NULL THEN (probability - ground_truth) ^ 2 END) AS sse,
    var_pop(CASE WHEN ground_truth IS NOT NULL AND probability IS NOT NULL THEN ground_truth END) AS vy
  FROM d GROUP BY day
)
SELECT day, volume, labelled,
  CASE WHEN labelled > 0 THEN sqrt(sse / labelled) END AS rmse,
  CASE WHEN labelled > 0 AND vy * labelled > 0 THEN 1 - sse / (vy * labelled) END AS r2,
  sum(volume) OVER (ORDER BY day) AS cumulative_volume
FROM g
"""

SCORE_HISTOGRAM = """
WITH d AS (SELECT DISTINCT ON (prediction_id) probability FROM prediction_log WHERE probability BETWEEN 0 AND 1),
b AS (SELECT 1 + list_sum(list_transform(range(1, 20), lambda k: (probability >= k::DOUBLE / 20)::INT)) AS bin FROM d),
e AS (SELECT range::INT AS bin, (range - 1) / 20.0::DOUBLE AS lower, range / 20.0::DOUBLE AS upper FROM range(1, 21))
SELECT e.bin, e.lower, e.upper, count(b.bin) AS count FROM e LEFT JOIN b USING (bin) GROUP BY ALL
"""

MONITORING_STATUS = """
WITH a AS (SELECT lower(trim(severity)) AS s FROM alerts WHERE status = 'active'),
c AS (SELECT count(*) FILTER (WHERE s = 'critical') AS n_critical, count(*) FILTER (WHERE s = 'high') AS n_high,
             count(*) FILTER (WHERE s = 'medium') AS n_medium, count(*) FILTER (WHERE s = 'low') AS n_low,
             count(*) AS n_active FROM a)
SELECT *, CASE WHEN n_critical > 0 THEN 'critical' WHEN n_high > 0 THEN 'degraded'
               WHEN n_medium > 0 THEN 'warning' ELSE 'healthy' END AS status FROM c
"""
