"""Feature and score reports over the raw tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; parameters default to the values the scheduled jobs
use (``as_of`` 2025-01-01, 180-day look-back, 30-day minimum history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import bmi, bmi_class
from carepulse.functions.ranks import exact_medians_wide
from carepulse.operators import canonical as C
from carepulse.operators import scorecards as S
from carepulse.operators import temporal as T
from carepulse.session import AS_OF, run_dir
from carepulse.sources.tables import Tables


def eligible_cohort(spark: SparkSession, root: str, as_of: str = AS_OF,
                    lookback_days: int = 180, min_history_days: int = 30) -> DataFrame:
    """Patients created inside the look-back but at least the minimum history before as_of."""
    return T.eligible_cohort(Tables(spark, root).patients, as_of, lookback_days, min_history_days)


def _lab_stats(spark: SparkSession, root: str, as_of: str, lookback_days: int = 180,
               min_history_days: int = 30, trend: bool = True) -> DataFrame:
    t = Tables(spark, root)
    cohort = T.eligible_cohort(t.patients, as_of, lookback_days, min_history_days)
    obs = T.lab_observations(t.lab_results, cohort, as_of, lookback_days)
    return T.window_stats(obs, as_of, T.windows_for(lookback_days), trend=trend)


def _life_stats(spark: SparkSession, root: str, as_of: str, lookback_days: int = 180,
                min_history_days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    cohort = T.eligible_cohort(t.patients, as_of, lookback_days, min_history_days)
    obs = T.lifestyle_observations(t.lifestyle_data, cohort, as_of, lookback_days)
    return T.window_stats(obs, as_of, T.windows_for(lookback_days))


def lab_window_stats(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Mean, sample std, min, max and count per patient, lab test and nested window."""
    s = _lab_stats(spark, root, as_of, trend=False)
    return s.select("patient_id", F.col("metric").alias("test_type"), "window",
                    "mean", "std", "min", "max", "count")


def window_trend(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Pearson r of lab value against whole days since the window's first row."""
    s = _lab_stats(spark, root, as_of)
    return s.select("patient_id", F.col("metric").alias("test_type"), "window", "trend")


def recent_vs_historical(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Relative change of the 7-day mean against the 30/90/180-day means."""
    ch = T.recent_vs_historical(_lab_stats(spark, root, as_of, trend=False))
    return ch.select("patient_id", F.col("metric").alias("test_type"), "window", "change")


def lifestyle_window_stats(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Mean, std, min, max, trend and cv per patient, lifestyle metric and window."""
    return _life_stats(spark, root, as_of).select(
        "patient_id", "metric", "window", "mean", "std", "min", "max", "trend", "cv")


def cross_metric_corr(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """30-day steps~sleep and activity~stress correlations per cohort patient."""
    t = Tables(spark, root)
    cohort = T.eligible_cohort(t.patients, as_of)
    return T.cross_metric_corr(t.lifestyle_data, cohort, as_of)


def temporal_feature_matrix(spark: SparkSession, root: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every temporal lab and lifestyle feature of the cohort, as one value per patient and feature.

    Writes the values, and the matrix made from them with one row per patient and one column per feature.
    """
    path = run_dir(spark, "temporal_features", out_dir)
    labs = _lab_stats(spark, root, as_of)
    labs.write.parquet(f"{path}/lab_stats")
    labs = spark.read.parquet(f"{path}/lab_stats")
    T.feature_values(labs, T.recent_vs_historical(labs), _life_stats(spark, root, as_of), cross_metric_corr(spark, root, as_of)) \
        .write.parquet(f"{path}/values")
    values = spark.read.parquet(f"{path}/values")
    T.feature_matrix(eligible_cohort(spark, root, as_of), values).write.parquet(f"{path}/matrix")
    return values


def lab_pivot(spark: SparkSession, root: str) -> DataFrame:
    """All-time mean of each lab test per patient, one column per test."""
    t = Tables(spark, root)
    return T.lab_pivot(t.lab_results, t.patients)


def lifestyle_means(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Thirty-day means of the five lifestyle metrics per patient."""
    return T.lifestyle_means(Tables(spark, root).lifestyle_data, as_of)


def first_last_change(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Last minus first lab value per patient and test within 30 days."""
    return T.first_last_change(Tables(spark, root).lab_results, as_of)


def trend_slope(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Least-squares slope of lab value per day over the look-back."""
    return T.trend_slope(Tables(spark, root).lab_results, as_of)


def deterioration_scores(spark: SparkSession, root: str, as_of: str = AS_OF,
                         lookback_days: int = 180, min_history_days: int = 30) -> DataFrame:
    """Deterioration score and label per eligible patient (no label noise)."""
    t = Tables(spark, root)
    cohort = T.eligible_cohort(t.patients, as_of, lookback_days, min_history_days)
    lab_stats = T.window_stats(T.lab_observations(t.lab_results, cohort, as_of, lookback_days),
                               as_of, T.windows_for(lookback_days))
    life_stats = T.window_stats(T.lifestyle_observations(t.lifestyle_data, cohort, as_of, lookback_days),
                                as_of, T.windows_for(lookback_days))
    canon = C.conform_patients(t.patients)
    return S.deterioration_label(canon, cohort, lab_stats, T.recent_vs_historical(lab_stats), life_stats)


def label_prevalence(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Total, positives, negatives and positive rate of the deterioration label."""
    return prevalence(deterioration_scores(spark, root, as_of))


def prevalence(labels: DataFrame) -> DataFrame:
    g = labels.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("positives"),
        F.count(F.when(F.col("label") == 0, F.lit(1))).alias("negatives"),
    )
    return g.withColumn(
        "rate", F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("positives") / F.col("total"))
    )


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes for raw gender, smoking and exercise text."""
    return C.encode_categories(Tables(spark, root).patients)


def bmi_category(spark: SparkSession, root: str) -> DataFrame:
    """BMI and its four right-closed classes per patient."""
    p = Tables(spark, root).patients
    b = bmi(F.col("weight"), F.col("height"))
    return p.select("patient_id", b.alias("bmi"), bmi_class(b).alias("bmi_category"))


def cardio_score(spark: SparkSession, root: str) -> DataFrame:
    """Simple cardiovascular points score and label before imputation."""
    return S.cardio_score(C.conform_patients(Tables(spark, root).patients))


def cohort_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard cohort points per patient, unclamped, with band."""
    return S.cohort_scorecard(C.conform_patients(Tables(spark, root).patients))


def temporal_scorecard(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Age and 30-day lab/lifestyle points, capped at one, with band."""
    t = Tables(spark, root)
    return S.temporal_scorecard(C.conform_patients(t.patients), t.lab_results, t.lifestyle_data, as_of)


def linear_risk(spark: SparkSession, root: str) -> DataFrame:
    """Linear risk score per patient with contributions, band and confidence."""
    return S.linear_risk(C.conform_patients(Tables(spark, root).patients))


IMPUTE_COLUMNS = ["age", "bp", "cholesterol", "height", "weight", "bmi"]


def fill_with_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULLs with the exact column median (computed distributed, one small row returned)."""
    med = exact_medians_wide(df, cols).first()
    values = med.asDict() if med is not None else {}
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(values.get(c)).cast("double")).alias(c)
        if c in cols else F.col(c)
        for c in df.columns
    ])


def impute_medians(spark: SparkSession, root: str) -> DataFrame:
    """Canonical patients with numeric attributes filled by the exact column median."""
    canon = C.canonical_patients(Tables(spark, root).patients).select("patient_id", *IMPUTE_COLUMNS)
    return fill_with_medians(canon, IMPUTE_COLUMNS)
