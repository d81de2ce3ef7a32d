"""Points scorecards, linear risk and risk bands.

All scorecards sum integer points (hundredths or tenths) so that a threshold
such as "above 0.6" compares exactly.  A NULL input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.exprs import band3, confidence, minus_days, norm, points_int
from carepulse.session import AS_OF


def cardio_score(canon: DataFrame) -> DataFrame:
    """0.3 age>50 + 0.4 bp>140 + 0.3 cholesterol>200 (tenths); label score > 0.5."""
    pts = points_int([
        (F.col("age") > 50, 3), (F.col("bp") > 140, 4), (F.col("cholesterol") > 200, 3),
    ])
    return canon.select(
        "patient_id", (pts / F.lit(10.0)).alias("score"), (pts > 5).cast("int").alias("label")
    )


def cohort_scorecard(canon: DataFrame) -> DataFrame:
    """Dashboard points from age, bp, cholesterol and diabetes category, unclamped."""
    age, bp, chol = F.col("age"), F.col("bp"), F.col("cholesterol")
    diab = norm("diabetes_status")
    pts = points_int([
        (age > 65, 3), ((age <= 65) & (age > 50), 2), ((age <= 50) & (age > 35), 1),
        (bp > 140, 3), ((bp <= 140) & (bp > 120), 2),
        (chol > 240, 2), ((chol <= 240) & (chol > 200), 1),
        (diab == "type2", 3), (diab == "prediabetes", 2),
    ])
    score = pts / F.lit(10.0)
    return canon.select("patient_id", score.alias("score"), band3(pts / F.lit(10.0)).alias("band"))


LINEAR_WEIGHTS = [
    # (feature, canonical column, weight) of the linear risk score
    ("age", "age", 0.01),
    ("cholesterol", "cholesterol", 0.002),
    ("bp", "bp", 0.003),
    ("diabetes", "diabetes", 0.3),
    ("smoking", "smoking", 0.2),
    ("family_history", "family", 0.15),
]


def linear_score() -> Column:
    """The linear risk of a canonical patient row, clamped to [0, 1]; a missing value adds nothing."""
    raw = sum((F.coalesce(F.col(col).cast("double") * F.lit(w), F.lit(0.0)) for _, col, w in LINEAR_WEIGHTS), F.lit(0.0))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))


def linear_risk(canon: DataFrame) -> DataFrame:
    """Linear risk: per-term contributions, raw sum, clamp to [0,1], band, confidence."""
    terms = {
        name: F.coalesce(F.col(col).cast("double") * F.lit(w), F.lit(0.0))
        for name, col, w in LINEAR_WEIGHTS
    }
    df = canon.select(
        "patient_id",
        terms["age"].alias("c_age"), terms["cholesterol"].alias("c_chol"), terms["bp"].alias("c_bp"),
        terms["diabetes"].alias("c_diabetes"), terms["smoking"].alias("c_smoking"),
        terms["family_history"].alias("c_family"),
    )
    raw = (F.col("c_age") + F.col("c_chol") + F.col("c_bp") + F.col("c_diabetes")
           + F.col("c_smoking") + F.col("c_family"))
    df = df.withColumn("raw", raw).withColumn(
        "risk_score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("raw")))
    )
    df = df.withColumn("band", band3(F.col("risk_score")))
    return df.withColumn("confidence", confidence(F.col("risk_score"), F.col("band")))


def deterioration_label(
    canon: DataFrame,
    cohort: DataFrame,
    lab_stats: DataFrame,
    lab_changes: DataFrame,
    life_stats: DataFrame,
) -> DataFrame:
    """Rule score per cohort patient; label is score above 0.6 (exact hundredths).

    Temporal points: 0.10 for each lab test and each lifestyle metric whose
    30-day trend is above 0.5, and 0.10 for each lab (test, window) whose
    recent-vs-historical change exceeds 0.2 in absolute value.
    """
    lab_trend = lab_stats.filter((F.col("window") == "recent_30d") & (F.col("trend") > 0.5)) \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_lab_trend"))
    life_trend = life_stats.filter((F.col("window") == "recent_30d") & (F.col("trend") > 0.5)) \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_life_trend"))
    changes = lab_changes.filter(F.abs(F.col("change")) > 0.2) \
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_change"))
    base = cohort.select("patient_id").join(canon, "patient_id", "inner")
    df = (base.join(lab_trend, "patient_id", "left").join(life_trend, "patient_id", "left")
          .join(changes, "patient_id", "left"))
    age = F.col("age")
    pts = points_int([
        (age > 65, 30), ((age <= 65) & (age > 50), 10),
        (F.col("bp") > 140, 25), (F.col("cholesterol") > 240, 20),
        (F.col("smoking") == 1, 30), (F.col("exercise") == 0, 15), (F.col("diabetes") == 1, 25),
    ]) + 10 * (F.coalesce(F.col("n_lab_trend"), F.lit(0)) + F.coalesce(F.col("n_life_trend"), F.lit(0))
               + F.coalesce(F.col("n_change"), F.lit(0)))
    return df.select(
        "patient_id", (pts / F.lit(100.0)).alias("score"), (pts > 60).cast("int").alias("label")
    )


def temporal_scorecard(patients_canon: DataFrame, labs: DataFrame, lifestyle: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """0.2 each: age>60, 30-day mean glucose>100, mean cholesterol>200, max systolic>130, mean steps<7000."""
    lo, hi = minus_days(as_of, 30), F.to_timestamp(F.lit(as_of))
    t = norm("test_type")
    lab30 = labs.filter((F.col("test_date") >= lo) & (F.col("test_date") <= hi)).groupBy("patient_id").agg(
        F.avg(F.when(t == "glucose", F.col("value"))).alias("glucose"),
        F.avg(F.when(t == "cholesterol", F.col("value"))).alias("chol"),
    )
    life30 = lifestyle.filter((F.col("recorded_date") >= lo) & (F.col("recorded_date") <= hi)).groupBy(
        "patient_id").agg(F.max("bp_systolic").alias("sys_max"), F.avg("steps_daily").alias("steps"))
    df = patients_canon.select("patient_id", "age").join(lab30, "patient_id", "left").join(
        life30, "patient_id", "left")
    pts = points_int([
        (F.col("age") > 60, 2), (F.col("glucose") > 100, 2), (F.col("chol") > 200, 2),
        (F.col("sys_max") > 130, 2), (F.col("steps") < 7000, 2),
    ])
    score = F.least(pts, F.lit(10)) / F.lit(10.0)
    return df.select("patient_id", score.alias("score"), band3(score, 0.6, 0.3, strict=True).alias("band"))


def cardio_label(features: DataFrame) -> DataFrame:
    """Training label from point-in-time features: score above 0.4 (hundredths)."""
    pts = points_int([
        (F.col("demographics__age") > 60, 25),
        (norm("lifestyle__smoking_status") == "current", 30),
        (F.col("labs__systolic_bp") > 140, 20),
        (F.col("labs__cholesterol_total") > 240, 15),
        (F.col("demographics__bmi") > 30, 10),
    ])
    return features.withColumn("score", pts / F.lit(100.0)).withColumn(
        "label", (pts > 40).cast("int")
    )
