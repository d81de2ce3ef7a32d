"""Reference SQL (DuckDB dialect) for stream results, drift tests and model-facing tables.

A stream's final result equals a batch computation over the whole table; these
statements state that batch computation.
"""

import math

from carepulse.plans.feature_store_sql import POINT_IN_TIME_JOIN
from carepulse.plans.features_sql import CANON

_PAYLOAD = """
d AS (SELECT DISTINCT ON (prediction_id) *, try_cast(input_features AS JSON) AS j FROM prediction_log),
o AS (SELECT * FROM d WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
k AS (SELECT prediction_id, prediction_date, j, unnest(json_keys(j)) AS feature FROM o),
v AS (SELECT prediction_id, prediction_date, feature, json_extract(j, '$."' || feature || '"') AS x FROM k),
f AS (SELECT prediction_id, prediction_date, feature,
        CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN x::DOUBLE
             WHEN json_type(x) = 'BOOLEAN' THEN CASE WHEN x::BOOLEAN THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END END AS value
      FROM v)"""

STREAM_PREDICTION_LOG = f"""
WITH {_PAYLOAD.strip()},
w AS (
  SELECT prediction_id,
    sum(CASE feature WHEN 'age' THEN 0.01::DOUBLE WHEN 'cholesterol' THEN 0.002::DOUBLE
                     WHEN 'blood_pressure' THEN 0.003::DOUBLE WHEN 'diabetes' THEN 0.3::DOUBLE
                     WHEN 'smoking' THEN 0.2::DOUBLE WHEN 'family_history' THEN 0.15::DOUBLE ELSE 0 END
        * coalesce(value, 0)) AS raw
  FROM f GROUP BY prediction_id
),
s AS (SELECT o.prediction_id, o.patient_id, o.prediction_date,
             least(1.0::DOUBLE, greatest(0.0::DOUBLE, coalesce(w.raw, 0))) AS risk_score
      FROM o LEFT JOIN w USING (prediction_id))
SELECT *, CASE WHEN risk_score >= 0.7::DOUBLE THEN 'High' WHEN risk_score >= 0.4::DOUBLE THEN 'Medium' ELSE 'Low' END AS band,
  'linear-1' AS model_version
FROM s
"""

STREAM_FEATURE_PUSH = """
WITH g AS (
  SELECT patient_id, arg_max(struct_pack(event_timestamp, reading_id, hrv_rmssd, hrv_sdnn, resting_heart_rate,
         max_heart_rate, ecg_qt_interval, ecg_pr_interval, ecg_qrs_duration, sleep_efficiency, deep_sleep_minutes),
         (event_timestamp, reading_id)) AS r
  FROM wearable_readings GROUP BY patient_id
)
SELECT patient_id, r.* FROM g
"""

STREAM_MONITORING = """
WITH d AS (SELECT DISTINCT ON (prediction_id) *, time_bucket(INTERVAL 4 HOUR, prediction_date) AS window_start FROM prediction_log),
l AS (SELECT *, ground_truth IS NOT NULL AND probability IS NOT NULL AS lab, ground_truth = 1 AS y,
             probability > 0.5::DOUBLE AS yh FROM d),
c AS (
  SELECT model_name, window_start, count(*) AS n, count(*) FILTER (WHERE lab) AS n_labelled,
    count(*) FILTER (WHERE lab AND y AND yh) AS tp, count(*) FILTER (WHERE lab AND NOT y AND yh) AS fp,
    count(*) FILTER (WHERE lab AND NOT y AND NOT yh) AS tn, count(*) FILTER (WHERE lab AND y AND NOT yh) AS fn
  FROM l GROUP BY ALL
),
a AS (SELECT *, CASE WHEN n_labelled > 0 THEN (tp + tn) / n_labelled::DOUBLE ELSE 0.0::DOUBLE END AS accuracy FROM c)
SELECT *, coalesce(accuracy < lag(accuracy) OVER (PARTITION BY model_name ORDER BY window_start) - 0.05::DOUBLE, false) AS degraded
FROM a
"""

_THETA = " + ".join(f"exp(-{(2 * k - 1) ** 2 * math.pi ** 2 / 8.0!r} / (L * L))" for k in range(1, 12))
_SERIES = " + ".join(f"{'' if k % 2 else '-'}exp(-{2.0 * k * k!r} * L * L)" for k in range(1, 13))

KS_TEST = f"""
WITH {_PAYLOAD.strip()},
sides AS (SELECT feature, CASE WHEN prediction_date < TIMESTAMP '2024-07-01' THEN 'ref' ELSE 'cur' END AS side, value
          FROM f WHERE value IS NOT NULL),
n AS (SELECT feature, count(*) FILTER (WHERE side = 'ref') AS n_ref, count(*) FILTER (WHERE side = 'cur') AS n_cur
      FROM sides GROUP BY feature),
cnt AS (SELECT feature, value, count(*) FILTER (WHERE side = 'ref') AS r, count(*) FILTER (WHERE side = 'cur') AS c
        FROM sides GROUP BY ALL),
cum AS (SELECT feature, sum(r) OVER w AS cr, sum(c) OVER w AS cc FROM cnt
        WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT cum.feature, max(abs(cr / n.n_ref::DOUBLE - cc / n.n_cur::DOUBLE)) AS d
       FROM cum JOIN n USING (feature) WHERE n.n_ref > 0 AND n.n_cur > 0 GROUP BY cum.feature),
l AS (SELECT dd.feature, n.n_ref, n.n_cur, dd.d, dd.d * sqrt(n.n_ref * n.n_cur / (n.n_ref + n.n_cur)::DOUBLE) AS L
      FROM dd JOIN n USING (feature))
SELECT feature, n_ref, n_cur, d,
  CASE WHEN L <= 0 THEN 1.0::DOUBLE
       ELSE greatest(0.0::DOUBLE, least(1.0::DOUBLE,
            CASE WHEN L < 1 THEN 1 - {math.sqrt(2 * math.pi)!r} / L * ({_THETA}) ELSE 2 * ({_SERIES}) END)) END AS p_value
FROM l
"""

MONITORING_DATASET = f"""
WITH {CANON.strip()},
chol AS (SELECT patient_id, avg(value) FILTER (WHERE lower(trim(test_type)) = 'cholesterol') AS m
         FROM lab_results WHERE value IS NOT NULL GROUP BY patient_id),
s AS (
  SELECT c.patient_id, coalesce(chol.m, c.cholesterol) AS cholesterol,
    coalesce(0.02::DOUBLE * c.age, 0) + coalesce(0.01::DOUBLE * coalesce(chol.m, c.cholesterol), 0)
    + coalesce(0.015::DOUBLE * c.bp, 0) + coalesce(0.1::DOUBLE * c.bmi, 0) + coalesce(10.0::DOUBLE * c.diabetes, 0)
    + coalesce(8.0::DOUBLE * c.smoking, 0) + 5.0::DOUBLE * c.family AS score
  FROM canon c LEFT JOIN chol USING (patient_id)
),
r AS (SELECT *, row_number() OVER (ORDER BY patient_id) AS pos, count(*) OVER () AS n, median(score) OVER () AS med FROM s)
SELECT patient_id, cholesterol, score, CASE WHEN score > med THEN 1 ELSE 0 END AS target,
  CASE WHEN pos <= floor(0.7::DOUBLE * n) THEN 'reference' ELSE 'current' END AS side
FROM r
"""

CARDIO_LABEL = f"""
WITH pit AS ({POINT_IN_TIME_JOIN}),
p AS (
  SELECT patient_id, event_timestamp,
    (CASE WHEN demographics__age > 60 THEN 25 ELSE 0 END)
    + (CASE WHEN lower(trim(lifestyle__smoking_status)) = 'current' THEN 30 ELSE 0 END)
    + (CASE WHEN labs__systolic_bp > 140 THEN 20 ELSE 0 END)
    + (CASE WHEN labs__cholesterol_total > 240 THEN 15 ELSE 0 END)
    + (CASE WHEN demographics__bmi > 30 THEN 10 ELSE 0 END) AS pts
  FROM pit
)
SELECT patient_id, event_timestamp, pts / 100.0 AS score, CASE WHEN pts > 40 THEN 1 ELSE 0 END AS label FROM p
"""

# standard normal distribution function, same rational approximation as the library (|error| < 1.5e-7)
_PHI = ("(CASE WHEN z >= 0 THEN 0.5 * (1 + ({erf})) ELSE 0.5 * (1 - ({erf})) END)".format(
    erf="1 - (t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))))"
        " * exp(-(abs(z) / sqrt(2)) * (abs(z) / sqrt(2)))"))

MANN_WHITNEY = f"""
WITH {_PAYLOAD.strip()},
sides AS (SELECT feature, CASE WHEN prediction_date < TIMESTAMP '2024-07-01' THEN 'ref' ELSE 'cur' END AS side, value
          FROM f WHERE value IS NOT NULL),
rk AS (SELECT feature, side, value, rank() OVER w AS lo, count(*) OVER (PARTITION BY feature, value) AS t
       FROM sides WINDOW w AS (PARTITION BY feature ORDER BY value)),
g AS (
  SELECT feature, count(*) FILTER (WHERE side = 'ref')::DOUBLE AS n, count(*) FILTER (WHERE side = 'cur')::DOUBLE AS m,
    sum(lo + (t - 1) / 2.0) FILTER (WHERE side = 'ref') AS rsum
  FROM rk GROUP BY feature
),
ties AS (SELECT feature, sum(t::DOUBLE * t * t - t) AS tt FROM (SELECT DISTINCT feature, value, t FROM rk) GROUP BY feature),
u AS (
  SELECT g.feature, g.rsum - g.n * (g.n + 1) / 2 AS u, g.n, g.m,
    sqrt(g.n * g.m / 12 * ((g.n + g.m + 1) - ties.tt / ((g.n + g.m) * (g.n + g.m - 1)))) AS sigma
  FROM g JOIN ties USING (feature) WHERE g.n > 0 AND g.m > 0
),
zz AS (SELECT *, CASE WHEN sigma > 0 THEN (abs(u - n * m / 2) - 0.5) / sigma END AS z FROM u),
tt AS (SELECT *, 1 / (1 + 0.3275911 * abs(z) / sqrt(2)) AS t FROM zz)
SELECT feature, u, z,
  CASE WHEN sigma IS NULL OR sigma <= 0 THEN 1.0::DOUBLE
       ELSE greatest(0.0::DOUBLE, least(1.0::DOUBLE, 2 * (1 - {_PHI}))) END AS p_value
FROM tt
"""


def _num(key: str) -> str:
    x = f"json_extract(j, '$.{key}')"
    return (f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {x}::DOUBLE "
            f"WHEN json_type({x}) = 'BOOLEAN' THEN {x}::BOOLEAN::INT::DOUBLE END")


_MONITORED = ["age", "cholesterol", "blood_pressure", "bmi", "diabetes", "smoking", "family_history",
              "exercise_frequency"]

_DRIFT = f"""
d AS (SELECT DISTINCT ON (prediction_id) *, try_cast(input_features AS JSON) AS j FROM prediction_log),
w AS (SELECT CASE WHEN prediction_date < TIMESTAMP '2024-07-01' THEN 'ref' ELSE 'cur' END AS side,
             {", ".join(f"{_num(k)} AS {k}" for k in _MONITORED)}, probability, ground_truth FROM d),
lng AS (SELECT side, u.col AS "column", u.v AS value FROM w,
        LATERAL (VALUES {", ".join(f"('{c}', {c})" for c in _MONITORED + ["probability", "ground_truth"])}) u(col, v)),
cnt AS (SELECT "column", value, count(*) FILTER (WHERE side = 'ref') AS r, count(*) FILTER (WHERE side = 'cur') AS c
        FROM lng WHERE value IS NOT NULL GROUP BY ALL),
info AS (SELECT "column", count(*) FILTER (WHERE r > 0) AS k_ref, sum(r) AS n_ref, sum(c) AS n_cur,
                max(value) FILTER (WHERE r > 0) AS v_hi FROM cnt GROUP BY "column"),
cum AS (SELECT "column", value, r, c, sum(r) OVER o AS cr, sum(c) OVER o AS cc,
               lead(value) OVER (PARTITION BY "column" ORDER BY value) AS nxt
        FROM cnt WINDOW o AS (PARTITION BY "column" ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
num AS (
  SELECT cum."column", max(abs(cr / i.n_ref::DOUBLE - cc / i.n_cur::DOUBLE)) AS dks,
    sum(CASE WHEN nxt IS NOT NULL THEN abs(cr / i.n_ref::DOUBLE - cc / i.n_cur::DOUBLE) * (nxt - value) END) AS w1,
    sum(r * value) / max(i.n_ref) AS mu, sum(r * value * value) / max(i.n_ref) AS m2
  FROM cum JOIN info i USING ("column") WHERE i.n_ref > 0 AND i.n_cur > 0 GROUP BY cum."column"
),
fr AS (
  SELECT c."column",
    sum(CASE WHEN value = i.v_hi THEN r ELSE 0 END) AS x1, sum(CASE WHEN value = i.v_hi THEN c ELSE 0 END) AS x2,
    sum(CASE WHEN r > 0 THEN c ELSE 0 END) AS m_in, sum(CASE WHEN r > 0 THEN c::DOUBLE * c / r END) AS c2r,
    sum(((CASE WHEN r > 0 THEN (r / i.n_ref::DOUBLE) * ln((r / i.n_ref::DOUBLE) / ((r / i.n_ref::DOUBLE + c / i.n_cur::DOUBLE) / 2)) ELSE 0 END)
       + (CASE WHEN c > 0 THEN (c / i.n_cur::DOUBLE) * ln((c / i.n_cur::DOUBLE) / ((r / i.n_ref::DOUBLE + c / i.n_cur::DOUBLE) / 2)) ELSE 0 END)) / 2) AS jsd
  FROM cnt c JOIN info i USING ("column") GROUP BY c."column"
),
res AS (
  SELECT i."column", CASE WHEN i.k_ref = 2 THEN 'binary' WHEN i.k_ref <= 5 THEN 'categorical' ELSE 'numeric' END AS kind,
    i.n_ref, i.n_cur, num.dks, num.w1, sqrt(greatest(0, num.m2 - num.mu * num.mu)) AS sd, sqrt(greatest(fr.jsd, 0)) AS js
  FROM info i JOIN fr USING ("column") LEFT JOIN num USING ("column")
),
drift AS (
  SELECT "column", kind,
    CASE WHEN n_ref <= 1000 THEN (CASE kind WHEN 'numeric' THEN 'ks' WHEN 'binary' THEN 'z' ELSE 'chisquare' END)
         ELSE (CASE kind WHEN 'numeric' THEN 'wasserstein' ELSE 'jensenshannon' END) END AS method,
    CASE WHEN n_ref > 1000 AND kind = 'numeric' THEN CASE WHEN sd > 0 THEN coalesce(w1, 0) / sd ELSE coalesce(w1, 0) END
         WHEN n_ref > 1000 THEN js END AS drift_score
  FROM res
)"""

def _phi(e: str) -> str:
    """Standard normal distribution function of SQL expression ``e`` (same approximation as the library)."""
    a = f"(abs({e}) / sqrt(2))"
    t = f"(1 / (1 + 0.3275911 * {a}))"
    erf = (f"(1 - ({t} * (0.254829592 + {t} * (-0.284496736 + {t} * (1.421413741 + {t} * (-1.453152027 + {t} "
           f"* 1.061405429))))) * exp(-{a} * {a}))")
    return f"(CASE WHEN ({e}) >= 0 THEN 0.5 * (1 + {erf}) ELSE 0.5 * (1 - {erf}) END)"


_KS_P = ("CASE WHEN L <= 0 THEN 1.0::DOUBLE ELSE greatest(0.0::DOUBLE, least(1.0::DOUBLE, "
         f"CASE WHEN L < 1 THEN 1 - {math.sqrt(2 * math.pi)!r} / L * ({_THETA}) ELSE 2 * ({_SERIES}) END)) END")

COLUMN_DRIFT = f"""
WITH {_DRIFT.strip()},
small AS (
  SELECT res."column", res.n_ref::DOUBLE AS n1, res.n_cur::DOUBLE AS n2, res.dks, i.k_ref,
    fr.x1, fr.x2, fr.m_in::DOUBLE AS m_in, fr.c2r,
    res.dks * sqrt(res.n_ref * res.n_cur / (res.n_ref + res.n_cur)::DOUBLE) AS L
  FROM res JOIN fr USING ("column") JOIN info i USING ("column")
),
pv AS (
  SELECT *, (x1 + x2) / (n1 + n2) AS pooled,
    sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1 / n1 + 1 / n2)) AS se,
    n1 / m_in * c2r - m_in AS chi2
  FROM small
),
pz AS (
  SELECT "column",
    {_KS_P} AS ks_p,
    CASE WHEN se > 0 THEN 2 * (1 - {_phi("abs((x1 / n1 - x2 / n2) / se)")}) ELSE 1.0::DOUBLE END AS z_p,
    CASE WHEN n2 > m_in THEN 0.0::DOUBLE
         WHEN m_in <= 0 OR k_ref - 1 <= 0 THEN 1.0::DOUBLE
         WHEN k_ref - 1 = 1 THEN 2 * (1 - {_phi("sqrt(chi2)")})
         WHEN k_ref - 1 = 2 THEN exp(-chi2 / 2)
         WHEN k_ref - 1 = 3 THEN 2 * (1 - {_phi("sqrt(chi2)")}) + sqrt(2 * chi2 / pi()) * exp(-chi2 / 2)
         ELSE exp(-chi2 / 2) * (1 + chi2 / 2) END AS chi_p
  FROM pv
),
fin AS (
  SELECT d."column", d.kind, d.method,
    CASE d.method WHEN 'ks' THEN pz.ks_p WHEN 'z' THEN pz.z_p WHEN 'chisquare' THEN pz.chi_p ELSE d.drift_score END AS drift_score
  FROM drift d JOIN pz USING ("column")
)
SELECT "column", kind, method, drift_score,
  CASE WHEN method IN ('ks', 'z', 'chisquare') THEN drift_score < 0.05::DOUBLE ELSE drift_score >= 0.1::DOUBLE END AS drifted
FROM fin
"""


_REPORT = COLUMN_DRIFT.strip().rsplit("SELECT \"column\", kind, method, drift_score,", 1)[0].rstrip() + """,
cd AS (
  SELECT "column", kind, method, drift_score,
    CASE WHEN method IN ('ks', 'z', 'chisquare') THEN drift_score < 0.05::DOUBLE ELSE drift_score >= 0.1::DOUBLE END AS drifted
  FROM fin
),
miss AS (SELECT "column", avg((value IS NULL)::INT::DOUBLE) AS missing_share, count(*) FILTER (WHERE value IS NULL) AS nm,
                count(*) AS cells FROM lng WHERE side = 'cur' GROUP BY "column"),
per AS (SELECT cd."column", cd.method, cd.drift_score, cd.drifted, miss.missing_share, miss.nm, miss.cells
        FROM cd LEFT JOIN miss USING ("column")),
report AS (
  SELECT "column", method, drift_score, drifted, missing_share FROM per
  UNION ALL
  SELECT '__dataset__', 'share_of_drifted_columns', avg(drifted::INT::DOUBLE), avg(drifted::INT::DOUBLE) > 0.5::DOUBLE,
         sum(nm) / sum(cells)::DOUBLE FROM per
)"""

DRIFT_MONITORING_JOB = _REPORT + """
SELECT * FROM report
"""

HEALTH_SUMMARY = _REPORT + """,
f AS (
  SELECT list_filter([
      CASE WHEN max(drifted) FILTER (WHERE "column" = '__dataset__') THEN 'data_drift' END,
      CASE WHEN max(drifted) FILTER (WHERE "column" = 'ground_truth') THEN 'target_drift' END,
      CASE WHEN max(drifted) FILTER (WHERE "column" = 'probability') THEN 'prediction_drift' END,
      CASE WHEN max(missing_share) FILTER (WHERE "column" = '__dataset__') > 0.05::DOUBLE THEN 'missing_values' END],
      lambda x: x IS NOT NULL) AS factors,
    max(missing_share) FILTER (WHERE "column" = '__dataset__') AS ms
  FROM report
)
SELECT factors, len(factors)::INT AS n_factors,
  ['excellent', 'good', 'fair', 'poor'][least(len(factors), 3) + 1] AS overall_health,
  ['low', 'medium', 'high', 'critical'][least(len(factors), 3) + 1] AS risk_level,
  1 - coalesce(ms, 0) AS data_quality_score
FROM f
"""

DRIFT_ALERTS = _REPORT + """
SELECT 'data_drift' AS alert_type, 'high' AS severity, drift_score AS value, 'active' AS status FROM report
  WHERE "column" = '__dataset__' AND drift_score > 0.5::DOUBLE
UNION ALL SELECT 'target_drift', 'critical', drift_score, 'active' FROM report WHERE "column" = 'ground_truth' AND drifted
UNION ALL SELECT 'prediction_drift', 'high', drift_score, 'active' FROM report WHERE "column" = 'probability' AND drifted
UNION ALL SELECT 'missing_values', 'medium', missing_share, 'active' FROM report
  WHERE "column" = '__dataset__' AND missing_share > 0.05::DOUBLE
"""


def _window_sides(sql: str) -> str:
    """The same statement with sides taken from the feature-drift windows instead of a split date."""
    return sql.replace(
        "CASE WHEN prediction_date < TIMESTAMP '2024-07-01' THEN 'ref' ELSE 'cur' END AS side",
        "CASE WHEN prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 60 DAY AND TIMESTAMP '2025-01-01' - INTERVAL 30 DAY "
        "THEN 'ref' WHEN prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 7 DAY AND TIMESTAMP '2025-01-01' THEN 'cur' END AS side",
    ).replace("FROM f WHERE value IS NOT NULL)", "FROM f WHERE value IS NOT NULL) WHERE side IS NOT NULL)")


FEATURE_DRIFT = f"""
WITH ks AS ({_window_sides(KS_TEST).replace("sides AS (SELECT", "sides AS (SELECT * FROM (SELECT")}),
mw AS ({_window_sides(MANN_WHITNEY).replace("sides AS (SELECT", "sides AS (SELECT * FROM (SELECT")}),
{_PAYLOAD.strip()},
sz AS (SELECT count(*) FILTER (WHERE prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 60 DAY
                                AND TIMESTAMP '2025-01-01' - INTERVAL 30 DAY) AS r,
              count(*) FILTER (WHERE prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 7 DAY
                                AND TIMESTAMP '2025-01-01') AS c FROM d),
sd AS (SELECT feature, CASE WHEN prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 60 DAY
                                AND TIMESTAMP '2025-01-01' - INTERVAL 30 DAY THEN 'ref'
                            WHEN prediction_date BETWEEN TIMESTAMP '2025-01-01' - INTERVAL 7 DAY
                                AND TIMESTAMP '2025-01-01' THEN 'cur' END AS side, value FROM f),
st AS (SELECT feature, avg(value) FILTER (WHERE side = 'ref') AS ref_mean, avg(value) FILTER (WHERE side = 'cur') AS cur_mean,
              stddev_samp(value) FILTER (WHERE side = 'ref') AS ref_std, stddev_samp(value) FILTER (WHERE side = 'cur') AS cur_std,
              count(value) FILTER (WHERE side = 'ref') AS nr, count(value) FILTER (WHERE side = 'cur') AS nc
       FROM sd GROUP BY feature)
SELECT st.feature, ref_mean, cur_mean, ref_std, cur_std, ks.p_value AS ks_p, mw.p_value AS mw_p,
  ks.p_value < 0.05::DOUBLE OR mw.p_value < 0.05::DOUBLE AS drifted
FROM st LEFT JOIN ks USING (feature) LEFT JOIN mw USING (feature), sz
WHERE st.nr > 10 AND st.nc > 10 AND sz.r >= 100 AND sz.c >= 100
"""
