"""Scheduled feature jobs: the labelled historical feature build and the daily ETL."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import bmi_class, code_map
from carepulse.functions.ranks import exact_medians_wide
from carepulse.operators import canonical as C
from carepulse.operators import model as M
from carepulse.operators import scorecards as S
from carepulse.operators import temporal as T
from carepulse.plans.cardio import evaluate, record, tree_attributions
from carepulse.plans.features import prevalence
from carepulse.session import AS_OF, run_dir
from carepulse.sources.tables import Tables

log = logging.getLogger(__name__)

def _nonnull(cols: list[str]) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def temporal_statistics(spark: SparkSession, root: str, path: str, as_of: str = AS_OF, lookback_days: int = 180,
                        min_history_days: int = 30) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The cohort with its lab statistics, lab changes and lifestyle statistics, written under ``path`` and read back for several uses."""
    t = Tables(spark, root)
    cohort = T.eligible_cohort(t.patients, as_of, lookback_days, min_history_days)
    windows = T.windows_for(lookback_days)
    T.window_stats(T.lab_observations(t.lab_results, cohort, as_of, lookback_days), as_of, windows).write.parquet(f"{path}/_lab_stats")
    T.window_stats(T.lifestyle_observations(t.lifestyle_data, cohort, as_of, lookback_days), as_of, windows) \
        .write.parquet(f"{path}/_life_stats")
    labs = spark.read.parquet(f"{path}/_lab_stats")
    return cohort, labs, T.recent_vs_historical(labs), spark.read.parquet(f"{path}/_life_stats")


def historical_feature_job(spark: SparkSession, root: str, as_of: str = AS_OF, lookback_days: int = 180,
                           min_history_days: int = 30, out_dir: str | None = None) -> DataFrame:
    """Labelled temporal features for the eligible cohort as of a date.

    Writes the wide feature matrix (median-imputed after labelling) and the
    label summary; returns one row per cohort patient with its labels, codes
    and the number of non-null lab and lifestyle feature values.
    """
    t = Tables(spark, root)
    path = run_dir(spark, "historical_features", out_dir)
    cohort, lab_stats, changes, life_stats = temporal_statistics(spark, root, path, as_of, lookback_days, min_history_days)

    canon = C.conform_patients(t.patients)
    det = S.deterioration_label(canon, cohort, lab_stats, changes, life_stats)
    cardio = S.cardio_score(canon)
    codes = C.encode_categories(t.patients)
    n_lab = lab_stats.groupBy("patient_id").agg(F.sum(_nonnull(T.LAB_STATS)).alias("_a")).join(
        changes.groupBy("patient_id").agg(F.sum(_nonnull(["change"])).alias("_b")), "patient_id", "full") \
        .select("patient_id", (F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("int").alias("n_lab_features"))
    n_life = life_stats.groupBy("patient_id").agg(F.sum(_nonnull(T.LIFESTYLE_STATS)).cast("int").alias("n_lifestyle_features"))
    out = det.select("patient_id", F.col("score").alias("deterioration_score"), F.col("label").alias("deterioration_label")) \
        .join(cardio.select("patient_id", F.col("score").alias("cardio_score"), F.col("label").alias("cardio_label")), "patient_id", "left") \
        .join(canon.select("patient_id", bmi_class(F.col("bmi")).alias("bmi_category")), "patient_id", "left") \
        .join(codes, "patient_id", "left").join(n_lab, "patient_id", "left").join(n_life, "patient_id", "left")
    out = out.select("patient_id", "deterioration_score", "deterioration_label", "cardio_score", "cardio_label",
                     "bmi_category", "gender_code", "smoking_code", "exercise_code",
                     F.coalesce("n_lab_features", F.lit(0)).alias("n_lab_features"),
                     F.coalesce("n_lifestyle_features", F.lit(0)).alias("n_lifestyle_features"))
    out.write.parquet(f"{path}/labels")
    result = spark.read.parquet(f"{path}/labels")

    T.feature_values(lab_stats, changes, life_stats, T.cross_metric_corr(t.lifestyle_data, cohort, as_of)) \
        .write.parquet(f"{path}/_values")
    matrix = T.feature_matrix(cohort, spark.read.parquet(f"{path}/_values"))
    feat_cols = [c for c in matrix.columns if c != "patient_id"]
    med = exact_medians_wide(matrix, feat_cols).first()
    filled = matrix.select("patient_id", *[
        F.coalesce(F.col(c).cast("double"), F.lit(med[c] if med is not None else None).cast("double")).alias(c)
        for c in feat_cols])
    filled.join(result.select("patient_id", "deterioration_label"), "patient_id") \
        .write.parquet(f"{path}/feature_matrix")
    prevalence(result.select(F.col("deterioration_label").alias("label"))) \
        .write.json(f"{path}/label_summary")
    return result


ETL_IMPUTED = ["glucose_mean", "cholesterol_mean", "hdl_mean", "ldl_mean", "hba1c_mean",
               "steps_daily_30d", "sleep_hours_30d", "heart_rate_avg_30d", "bmi_category"]
ETL_COLUMNS = ["patient_id", "glucose_mean", "cholesterol_mean", "hdl_mean", "ldl_mean", "hba1c_mean",
               "steps_daily_30d", "sleep_hours_30d", "heart_rate_avg_30d", "gender_code", "smoking_code",
               "exercise_code", "cardio_score", "bmi_category"]


def etl_matrix(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, root)
    labs = T.lab_pivot(t.lab_results, t.patients, ["glucose", "cholesterol", "hdl", "ldl", "hba1c"])
    life = T.lifestyle_means(t.lifestyle_data, as_of, 30, ["steps_daily", "sleep_hours", "heart_rate_avg"])
    canon = C.conform_patients(t.patients)
    return labs.join(life, "patient_id", "left").join(C.encode_categories(t.patients), "patient_id", "left") \
        .join(S.cardio_score(canon).select("patient_id", F.col("score").alias("cardio_score")), "patient_id", "left") \
        .join(canon.select("patient_id", bmi_class(F.col("bmi")).alias("bmi_category")), "patient_id", "left")


def etl_feature_job(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Daily ETL: imputed feature matrix, three feature groups, and a boosted-tree model of the cardiovascular rule label on it."""
    m = etl_matrix(spark, root, as_of)
    med = exact_medians_wide(m, ETL_IMPUTED).first()

    def fill(c: str) -> Column:
        v = med[c] if med is not None else None
        filled = F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double"))
        return (filled.cast("int") if c == "bmi_category" else filled).alias(c)

    out = m.select(*[fill(c) if c in ETL_IMPUTED else F.col(c) for c in ETL_COLUMNS])
    path = run_dir(spark, "etl_features", out_dir)
    out.write.parquet(f"{path}/matrix")
    result = spark.read.parquet(f"{path}/matrix")
    ts = F.to_timestamp(F.lit(as_of)).alias("event_timestamp")
    groups = {
        "demographics": ["gender_code", "bmi_category"],
        "lifestyle": ["steps_daily_30d", "sleep_hours_30d", "heart_rate_avg_30d", "smoking_code", "exercise_code"],
        "labs": ["glucose_mean", "cholesterol_mean", "hdl_mean", "ldl_mean", "hba1c_mean"],
    }
    for name, cols in groups.items():
        result.select(F.col("patient_id").cast("string").alias("patient_id"), ts, *cols) \
            .write.parquet(f"{path}/feature_groups/{name}")
    feats = [c for c in ETL_COLUMNS if c not in ("patient_id", "cardio_score")]
    rows = result.select("patient_id", (F.col("cardio_score") > 0.5).cast("int").alias("label"),
                         *[F.col(c).cast("double").alias(f"x_{c}") for c in feats])
    train_and_record(spark, M.assign_split(rows), feats, "etl_cardio_gbt", path, out_dir)
    return result


def train_and_record(spark: SparkSession, rows: DataFrame, features: list[str], name: str, path: str, out_dir: str | None = None,
                     **fit) -> tuple[PipelineModel | None, DataFrame | None]:
    """Fit boosted trees on the rows whose split is train, save them as ``path``/model and record their metrics on the test rows.

    The model's version is the name of the run's folder.  Without any training row there is no model, and a warning is logged.
    """
    train = rows.filter(F.col("split") == "train")
    if train.isEmpty():
        log.warning("%s: no training rows, so no model", name)
        return None, None
    model = M.fit_gbt(train, features=features, **fit)
    model.write().save(f"{path}/model")
    version = path.rsplit("/", 1)[-1]
    evaluate(model, rows.filter(F.col("split") == "test"), version, name, undefined=True).write.parquet(f"{path}/metrics")
    metrics = spark.read.parquet(f"{path}/metrics")
    record(spark, metrics, version, out_dir)
    return model, metrics


PATIENT_INPUTS = ["age", "bp", "cholesterol", "gender", "smoking", "exercise", "diabetes"]
DETERIORATION_TREES = dict(maxIter=100, maxDepth=6, stepSize=0.1)


def deterioration_training_job(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Train the deterioration model on the cohort's temporal features and patient attributes; metrics on held-out patients.

    Writes the training matrix, the model with its medians, and the attributions of its predictions for every patient.
    """
    t = Tables(spark, root)
    path = run_dir(spark, "deterioration_model", out_dir)
    cohort, labs, changes, life = temporal_statistics(spark, root, path, as_of)
    T.feature_values(labs, changes, life, T.cross_metric_corr(t.lifestyle_data, cohort, as_of)).write.parquet(f"{path}/_values")
    temporal = T.feature_matrix(cohort, spark.read.parquet(f"{path}/_values"))
    canon = C.conform_patients(t.patients)
    people = canon.withColumn("gender", code_map(F.col("gender"), {"f": 0, "m": 1, "other": 2}))
    labels = S.deterioration_label(canon, cohort, labs, changes, life).select("patient_id", "label")
    features = [c for c in temporal.columns if c != "patient_id"] + PATIENT_INPUTS
    matrix = temporal.join(people.select("patient_id", *PATIENT_INPUTS), "patient_id").join(labels, "patient_id")
    M.assign_split(matrix.select("patient_id", "label", *[F.col(c).cast("double").alias(f"x_{c}") for c in features])) \
        .write.parquet(f"{path}/matrix")
    rows = spark.read.parquet(f"{path}/matrix")
    model, metrics = train_and_record(spark, rows, features, "deterioration_gbt", path, out_dir, val_share=0, params=DETERIORATION_TREES)
    if model is None:
        return spark.createDataFrame([], "metric_name string, metric_value double, sample_size int")
    tree_attributions(spark, model, f"{path}/model", rows, features, {"patient_id": "long"}).write.parquet(f"{path}/attributions")
    return metrics.select("metric_name", "metric_value", "sample_size")
