"""Patient records, log lookups, cohort scoring and care rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import norm
from carepulse.operators import canonical as C
from carepulse.operators import evaluation as V
from carepulse.operators import records as R
from carepulse.operators import rules as RU
from carepulse.operators.scorecards import linear_score
from carepulse.session import AS_OF, append_run, output_root, run_dir
from carepulse.sources.tables import Tables


def alert_log_query(spark: SparkSession, root: str, status: str | None = "active", severity: str | None = None,
                    alert_type: str | None = None, patient_id: int | None = None) -> DataFrame:
    """Alerts matching the given equality filters, newest first."""
    return R.alert_log_query(Tables(spark, root).alerts, status, severity, alert_type, patient_id)


def predictions_in_range(spark: SparkSession, root: str, start: str | None = "2024-12-01 00:00:00",
                         end: str | None = "2024-12-31 23:59:59.999999") -> DataFrame:
    """Logged predictions between inclusive time bounds, newest first."""
    return R.predictions_in_range(Tables(spark, root).prediction_log, start, end)


def newest_predictions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Global top-k newest logged predictions."""
    rows = Tables(spark, root).prediction_log.dropDuplicates(["prediction_id"]).drop("input_features", "risk_factors")
    return R.newest_n(rows, k, [F.col("prediction_date").desc(), F.col("prediction_id").desc()])


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Five newest predictions of known patients with the patient's name."""
    t = Tables(spark, root)
    return R.recent_predictions(t.prediction_log, t.patients)


def newest_labs_per_patient(spark: SparkSession, root: str, tests: list[str] | None = None) -> DataFrame:
    """Ten newest lab rows of every patient across the chosen tests."""
    return R.newest_labs(Tables(spark, root).lab_results, 10, tests)


def latest_labs(spark: SparkSession, root: str) -> DataFrame:
    """Newest value per test among each patient's ten newest lab rows, with defaults."""
    t = Tables(spark, root)
    return R.latest_labs(t.lab_results, t.patients)


def latest_per_entity(spark: SparkSession, root: str) -> DataFrame:
    """Newest lifestyle record of every patient."""
    return R.latest_lifestyle(Tables(spark, root).lifestyle_data).select(
        "patient_id", "record_id", "recorded_date", "steps_daily", "sleep_hours", "heart_rate_avg", "stress_level")


def high_risk_patients(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Every prediction at or above the threshold with patient details, highest first."""
    t = Tables(spark, root)
    return R.high_risk_patients(t.prediction_log, t.patients, threshold)


def patient_profile(spark: SparkSession, root: str) -> DataFrame:
    """Demographics, newest labs with defaults and newest lifestyle record per patient."""
    t = Tables(spark, root)
    return R.patient_profile(C.conform_patients(t.patients), t.lab_results, t.lifestyle_data)


def patient_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Nested per-patient summary: recent labs, a week of lifestyle, newest prediction, alerts."""
    t = Tables(spark, root)
    return R.patient_summary(t.patients, t.lab_results, t.lifestyle_data, t.prediction_log, t.alerts, as_of)


def cohort_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return R.cohort_scores(C.conform_patients(t.patients), t.prediction_log)


def cohort_scoring_job(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Score every patient (stored prediction, else linear rule, else fallback).

    Newly scored rows are appended as predictions to a scored-predictions log
    in the output folder; the input prediction log is never written.  A job that is repeated
    under the same ``run_id`` adds them once.
    """
    scores = cohort_scores(spark, root)
    path = run_dir(spark, "cohort_scoring", out_dir)
    scores.write.parquet(f"{path}/scores")
    written = spark.read.parquet(f"{path}/scores")
    new = written.filter(F.col("source") != "stored").select(
        "patient_id", F.lit("risk_score").alias("prediction_type"),
        F.concat(F.lower("band"), F.lit("_risk")).alias("prediction_value"),
        F.col("risk_score").alias("probability"), F.current_timestamp().alias("prediction_date"),
        F.lit("linear-1").alias("model_version"), "source")
    append_run(new, f"{output_root(spark, out_dir)}/scored_predictions", run_id or path.rsplit("/", 1)[-1])
    return written.orderBy(F.col("risk_score").desc(), F.col("patient_id"))


def cohort_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All patients by descending risk score, then id, with their 1-based rank."""
    ranked = R.global_rank(cohort_scores(spark, root), [F.col("risk_score").desc(), F.col("patient_id")])
    return ranked.select("patient_id", "rank", "risk_score", "band")


def cohort_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Patients per band with share and mean risk; the ranked cohort and summary go to CSV."""
    scores = cohort_scores(spark, root)
    summary = R.cohort_summary(scores)
    path = run_dir(spark, "cohort_report", out_dir)
    summary.coalesce(1).write.option("header", True).csv(f"{path}/summary")
    R.global_rank(scores, [F.col("risk_score").desc(), F.col("patient_id")]) \
        .select("rank", "patient_id", "risk_score", "band", "source") \
        .write.option("header", True).csv(f"{path}/cohort")
    return summary


def condition_register(patients: DataFrame) -> DataFrame:
    """One row per patient and medical condition or medication: its details as the patient's record has them.

    Names are trimmed and in lower case.  Text that is not a JSON object has no entries.
    """
    def entries(column: str, kind: str) -> DataFrame:
        rows = patients.select("patient_id", F.explode(F.from_json(column, "map<string,string>")).alias("key", "value"))
        return rows.groupBy("patient_id", F.lit(kind).alias("kind"), norm("key").alias("name")).agg(F.max("value").alias("value"))

    both = entries("medical_conditions", "condition").unionByName(entries("medications", "medication"))
    return both.select("patient_id", "kind", "name", *(F.get_json_object("value", f"$.{x}").alias(x) for x in ("diagnosed", "severity", "dosage", "frequency")))


def condition_risk_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How many patients have each medical condition and medication, and how high their risk is; the register behind it is written."""
    path = run_dir(spark, "condition_register", out_dir)
    condition_register(Tables(spark, root).patients).write.parquet(path)
    scored = spark.read.parquet(path).join(cohort_scores(spark, root), "patient_id")
    return scored.groupBy("kind", "name").agg(
        F.count("*").alias("patients"), F.count_if(F.col("band") == "High").alias("n_high"), F.avg("risk_score").alias("mean_risk"))


def score_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Logged probabilities in equal-width bins over [0, 1]."""
    return R.score_histogram(Tables(spark, root).prediction_log, bins)


def recommendation_inputs(spark: SparkSession, root: str) -> DataFrame:
    canon = C.conform_patients(Tables(spark, root).patients)
    return canon.select("patient_id", "cholesterol", "bp", "bmi", "exercise", "diabetes", "smoking", linear_score().alias("risk_score"))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rule-based recommendations per patient from risk band and risk factors."""
    return RU.recommendations(recommendation_inputs(spark, root)).select(
        "patient_id", "rule_id", "type", "priority", "timeline", "category", "confidence", "rank")


def care_actions(spark: SparkSession, root: str) -> DataFrame:
    """Care actions from each patient's newest parseable prediction inputs and newest HbA1c."""
    t = Tables(spark, root)
    wide = V.payload_wide(t.prediction_log, keep=("prediction_id", "patient_id", "prediction_date", "probability"))
    wide = wide.filter(F.col("_parsed"))
    latest = R.latest_row(wide, ["patient_id"],
                          ["probability", "smoking", "blood_pressure", "exercise_frequency", "cholesterol", "bmi"],
                          ["prediction_date", "prediction_id"]).withColumnRenamed("probability", "p")
    hba1c = t.lab_results.filter(norm("test_type") == "hba1c") \
        .groupBy("patient_id").agg(F.max_by("value", F.struct("test_date", "result_id")).alias("hba1c"))
    return RU.care_actions(latest.join(hba1c, "patient_id", "left"))


LAB_FEATURE_COLUMNS = ["cholesterol_total", "cholesterol_ldl", "cholesterol_hdl", "hba1c", "glucose_fasting",
                       "systolic_bp", "diastolic_bp", "creatinine", "bun"]


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Lab feature columns scaled to zero mean and unit population std (value - mean when std is 0)."""
    lf = Tables(spark, root).lab_features
    stats = lf.agg(*[F.avg(c).alias(f"m_{c}") for c in LAB_FEATURE_COLUMNS],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in LAB_FEATURE_COLUMNS]).first()
    out = []
    for c in LAB_FEATURE_COLUMNS:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        centred = F.col(c).cast("double") - F.lit(m)
        out.append((centred / F.lit(s) if s else centred).alias(c))
    return lf.select("patient_id", "event_timestamp", *out)


def derived_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Pulse pressure, mean arterial pressure, cholesterol ratio and clinical flags per lab feature row."""
    t = Tables(spark, root)
    smoker = t.lifestyle_features.select(
        "patient_id", "event_timestamp", (norm("smoking_status") == "current").alias("_cur"))
    lf = t.lab_features.join(smoker, ["patient_id", "event_timestamp"], "left")
    sys_, dia = F.col("systolic_bp"), F.col("diastolic_bp")
    high_bp = F.when((sys_ > 140) | (dia > 90), 1).when(sys_.isNull() | dia.isNull(), None).otherwise(0)

    def flag(cond, src):
        return F.when(src.isNull(), F.lit(None)).when(cond, 1).otherwise(0).cast("int")

    return lf.select(
        "patient_id", "event_timestamp",
        (sys_ - dia).cast("double").alias("pulse_pressure"),
        ((sys_ + 2 * dia) / F.lit(3.0)).alias("map"),
        (F.col("cholesterol_total") / F.lit(200.0)).alias("cholesterol_ratio"),
        flag(F.col("glucose_fasting") > 126, F.col("glucose_fasting")).alias("high_glucose"),
        high_bp.cast("int").alias("high_bp"),
        flag(F.col("hba1c") > 6.5, F.col("hba1c")).alias("high_hba1c"),
        F.when(F.col("_cur"), 1).otherwise(0).cast("int").alias("current_smoker"),
    )
