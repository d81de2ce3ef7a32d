"""Reference SQL (DuckDB dialect) for the linear-score explanations."""

from carepulse.plans.features_sql import CANON

# inputs of the linear score (NULL counted as 0) in feature order, with their weights
_LONG = f"""
{CANON},
x AS (
  SELECT patient_id, f.feature, f.position, f.w, f.value FROM canon,
  LATERAL (VALUES ('age', 1, 0.01::DOUBLE, coalesce(age::DOUBLE, 0)),
                  ('cholesterol', 2, 0.002::DOUBLE, coalesce(cholesterol, 0)),
                  ('bp', 3, 0.003::DOUBLE, coalesce(bp, 0)),
                  ('diabetes', 4, 0.3::DOUBLE, coalesce(diabetes::DOUBLE, 0)),
                  ('smoking', 5, 0.2::DOUBLE, coalesce(smoking::DOUBLE, 0)),
                  ('family_history', 6, 0.15::DOUBLE, family::DOUBLE)) f(feature, position, w, value)
),
m AS (SELECT feature, avg(value) AS mean FROM x GROUP BY feature),
b AS (SELECT sum(w * mean) AS base_value FROM (SELECT DISTINCT x.feature, x.w, m.mean FROM x JOIN m USING (feature))),
a AS (SELECT x.patient_id, x.feature, x.position, x.value, x.w * (x.value - m.mean) AS phi, b.base_value
      FROM x JOIN m USING (feature), b)"""

SHAP_VALUES = f"WITH {_LONG.strip()} SELECT * FROM a"

CONTRIBUTIONS = f"""
WITH {_LONG.strip()},
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY abs(phi) DESC, position) AS rank,
             max(abs(phi)) OVER (PARTITION BY patient_id) AS mx FROM a),
s AS (SELECT *, CASE WHEN mx = 0 THEN 0.0::DOUBLE ELSE abs(phi) / mx END AS ratio FROM r)
SELECT patient_id, feature, rank, phi, CASE WHEN phi > 0 THEN 'increases' ELSE 'decreases' END AS direction, ratio,
  CASE WHEN ratio >= 0.7::DOUBLE THEN 'Very High' WHEN ratio >= 0.4::DOUBLE THEN 'High'
       WHEN ratio >= 0.2::DOUBLE THEN 'Medium' WHEN ratio >= 0.1::DOUBLE THEN 'Low' ELSE 'Very Low' END AS strength
FROM s
"""

TOP_DRIVERS = f"""
WITH {_LONG.strip()},
p AS (SELECT patient_id, feature, 'positive' AS sign, row_number() OVER (PARTITION BY patient_id ORDER BY phi DESC, position) AS rank, phi
      FROM a WHERE phi > 0),
n AS (SELECT patient_id, feature, 'negative' AS sign, row_number() OVER (PARTITION BY patient_id ORDER BY phi, position) AS rank, phi
      FROM a WHERE phi < 0)
SELECT * FROM p WHERE rank <= 5 UNION ALL SELECT * FROM n WHERE rank <= 5
"""

WATERFALL = f"""
WITH {_LONG.strip()}
SELECT patient_id, 0 AS step, 'base' AS feature, max(base_value) AS delta, max(base_value) AS cumulative FROM a GROUP BY patient_id
UNION ALL
SELECT patient_id, position AS step, feature, phi AS delta,
  base_value + sum(phi) OVER (PARTITION BY patient_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM a
"""

GLOBAL_IMPORTANCE = f"""
WITH {_LONG.strip()},
g AS (SELECT feature, min(position) AS position, avg(abs(phi)) AS mean_abs, avg(phi) AS mean_phi, stddev_pop(phi) AS std_phi,
             avg(value) AS value_mean, stddev_samp(value) AS value_std FROM a GROUP BY feature)
SELECT feature, mean_abs, mean_phi, std_phi, row_number() OVER (ORDER BY mean_abs DESC, position) AS rank,
  CASE WHEN mean_phi > 0 THEN 'increases' ELSE 'decreases' END AS direction, value_mean, value_std,
  CASE WHEN std_phi < 0.5::DOUBLE * mean_abs THEN 'high' WHEN std_phi < mean_abs THEN 'medium' ELSE 'low' END AS consistency
FROM g
"""

ATTRIBUTION_QUARTILES = f"""
WITH {_LONG.strip()}
SELECT feature, min(phi) AS min, quantile_cont(phi, 0.25) AS q1, quantile_cont(phi, 0.5) AS median,
  quantile_cont(phi, 0.75) AS q3, max(phi) AS max
FROM a GROUP BY feature
"""

ATTRIBUTION_CORRELATION = f"""
WITH {_LONG.strip()},
pairs AS (
  SELECT i.feature AS feature_i, j.feature AS feature_j,
    CASE WHEN min(i.phi) < max(i.phi) AND min(j.phi) < max(j.phi)
         THEN greatest(-1.0::DOUBLE, least(1.0::DOUBLE, regr_sxy(j.phi, i.phi) / sqrt(regr_sxx(j.phi, i.phi) * regr_syy(j.phi, i.phi))))
         ELSE 0.0::DOUBLE END AS r
  FROM a i JOIN a j ON i.patient_id = j.patient_id AND i.position < j.position
  GROUP BY ALL
)
SELECT * FROM pairs WHERE abs(r) > 0.3::DOUBLE
"""

EXPLANATION_JOB = f"""
WITH {_LONG.strip()}
SELECT patient_id, max(base_value) AS base_value, max(base_value) + sum(phi) AS score,
  coalesce(list(feature ORDER BY phi DESC, feature) FILTER (WHERE phi > 0), [])[1:3] AS top_risk,
  coalesce(list(feature ORDER BY phi, feature) FILTER (WHERE phi < 0), [])[1:3] AS top_protective
FROM a GROUP BY patient_id
"""
