"""Watching over models and patients: recent model quality, and alerts for patients at high risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import minus_days, norm
from carepulse.operators import evaluation as V
from carepulse.operators.records import global_rank
from carepulse.session import AS_OF, append_run, output_root, run_dir
from carepulse.sources.tables import Tables, table_path

QUALITY = ["accuracy", "precision", "recall", "specificity", "f1", "auroc"]
DROP = 0.05


def recent_quality(pred: DataFrame, as_of: str = AS_OF, days_back: int = 7) -> DataFrame:
    """Metrics of each model version over the last days, beside accuracy and AUROC of as many days before."""
    t = F.col("prediction_date")
    rows = V.labelled(pred.filter((t >= minus_days(as_of, 2 * days_back)) & (t <= F.to_timestamp(F.lit(as_of)))))
    rows = rows.withColumn("recent", t >= minus_days(as_of, days_back))
    keys = [*V.MODEL_KEYS, "recent"]
    both = V.classification_metrics(rows, keys).join(V.auroc(rows, keys).select(*keys, "auroc"), keys, "left")
    before = both.filter(~F.col("recent")).select(
        *V.MODEL_KEYS, F.col("accuracy").alias("previous_accuracy"), F.col("auroc").alias("previous_auroc"))

    def fell(metric: str) -> Column:
        # rounded, so that binary fractions do not turn a fall of exactly 0.05 into a larger one
        return F.coalesce(F.round(F.col(f"previous_{metric}") - F.col(metric), 12) > DROP, F.lit(False))

    ranked = (F.col("auroc") != 0) & (F.col("previous_auroc") != 0)  # an AUROC of 0 is a placeholder, not a measurement
    return both.filter("recent").join(before, V.MODEL_KEYS, "left").select(
        *V.MODEL_KEYS, (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("sample_count"), "tp", "fp", "tn", "fn",
        *QUALITY, "previous_accuracy", "previous_auroc",
        fell("accuracy").alias("accuracy_drop"), (fell("auroc") & F.coalesce(ranked, F.lit(False))).alias("auroc_drop"))


def recent_evaluation_job(spark: SparkSession, root: str, as_of: str = AS_OF, days_back: int = 7,
                          out_dir: str | None = None) -> DataFrame:
    """Evaluate each model version on the labelled predictions of the last days; warn when it has become worse.

    The metrics are appended to the model performance history, and one warning per drop is stored with the run.
    """
    path = run_dir(spark, "recent_evaluation", out_dir)
    recent_quality(Tables(spark, root).prediction_log, as_of, days_back).write.parquet(f"{path}/quality")
    result = spark.read.parquet(f"{path}/quality")
    cells = [F.struct(F.lit("f1_score" if m == "f1" else m).alias("metric_name"), F.col(m).alias("metric_value")) for m in QUALITY]
    measured = result.select(*V.MODEL_KEYS, F.inline(F.array(*cells)), F.col("sample_count").cast("int").alias("sample_size"),
                             F.current_timestamp().alias("evaluation_date"), F.lit("recent").alias("dataset_type"))
    append_run(measured.filter(F.col("metric_value").isNotNull()), f"{output_root(spark, out_dir)}/model_performance_history", path.rsplit("/", 1)[-1])
    drops = [F.when(F.col(f"{m}_drop"), F.struct(
        F.lit(f"{m}_drop").alias("alert_type"), F.col(f"previous_{m}").alias("previous"), F.col(m).alias("value")))
        for m in ("accuracy", "auroc")]
    result.select(*V.MODEL_KEYS, F.inline(F.array_compact(F.array(*drops))), F.lit("warning").alias("severity"),
                  F.lit("active").alias("status"), F.current_timestamp().alias("triggered_at")).write.parquet(f"{path}/alerts")
    return result


HIGH_RISK = "high_risk"


def due_risk_alerts(patients: DataFrame, pred: DataFrame, alerts: DataFrame, high: float = 0.7, critical: float = 0.9) -> DataFrame:
    """Patients whose newest valid prediction is at or above ``high`` and who have no active alert of that kind."""
    newest = pred.filter(F.col("probability").between(0, 1)).groupBy("patient_id").agg(
        F.max(F.struct("prediction_date", "prediction_id", "probability")).alias("p")).select("patient_id", "p.*")
    is_open = alerts.filter((norm("alert_type") == HIGH_RISK) & (norm("status") == "active")).select("patient_id")
    return newest.filter(F.col("probability") >= high).join(patients.select("patient_id"), "patient_id", "left_semi") \
        .join(is_open, "patient_id", "left_anti").select(
            "patient_id", "prediction_id", "probability",
            F.when(F.col("probability") >= critical, "critical").otherwise("high").alias("severity"),
            F.col("prediction_date").alias("triggered_at"))


def risk_alert_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Raise an alert for every patient newly at high risk; the run's folder has the alerts table with the new ones added."""
    t = Tables(spark, root)
    path = run_dir(spark, "risk_alerts", out_dir)
    due_risk_alerts(t.patients, t.prediction_log, t.alerts).write.parquet(f"{path}/new")
    new = spark.read.parquet(f"{path}/new")
    last_id = t.alerts.agg(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0]
    added = global_rank(new, [F.col("patient_id")], "_place").select(
        (F.col("_place") + last_id).alias("alert_id"), "patient_id", F.lit(HIGH_RISK).alias("alert_type"), "severity",
        F.lit("High risk predicted").alias("title"), F.lit("active").alias("status"), "triggered_at")
    t.alerts.unionByName(added, allowMissingColumns=True).write.parquet(table_path(path, "alerts"))
    return new


DUE_RISK_ALERTS = """
WITH newest AS (
    SELECT patient_id, prediction_id, probability, prediction_date FROM (SELECT DISTINCT * FROM prediction_log)
    WHERE probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY prediction_date DESC, prediction_id DESC) = 1)
SELECT patient_id, prediction_id, probability, CASE WHEN probability >= 0.9 THEN 'critical' ELSE 'high' END AS severity,
       prediction_date AS triggered_at
FROM newest
WHERE probability >= 0.7 AND patient_id IN (SELECT patient_id FROM patients)
  AND patient_id NOT IN (SELECT patient_id FROM alerts WHERE lower(trim(alert_type)) = 'high_risk' AND lower(trim(status)) = 'active'
                         AND patient_id IS NOT NULL)
"""
