"""Rule-based recommendations and care actions.

A rule set is a list of (condition, record) pairs.  Each patient row becomes
``explode(array_compact(array(when(cond, record) ...)))``: one pass, no join,
no per-patient Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PRIORITY_ORDER = {"urgent": 1, "high": 2, "medium": 3, "low": 4}

# Recommendation rules: rule_id, type, priority, timeline, category, confidence
BAND_RULES = {
    "critical": [
        ("c1", "emergency_care", "urgent", "immediate", "medical", 0.95),
        ("c2", "schedule_visit", "urgent", "within_24h", "medical", 0.90),
    ],
    "high": [
        ("h1", "schedule_visit", "high", "within_week", "medical", 0.85),
        ("h2", "adjust_medication", "high", "within_week", "medication", 0.80),
        ("h3", "monitoring", "high", "immediate", "monitoring", 0.75),
    ],
    "medium": [
        ("m1", "schedule_visit", "medium", "within_month", "medical", 0.70),
        ("m2", "lifestyle_change", "high", "immediate", "lifestyle", 0.85),
        ("m3", "monitoring", "medium", "within_week", "monitoring", 0.70),
    ],
    "low": [
        ("l1", "prevention", "low", "ongoing", "lifestyle", 0.80),
        ("l2", "schedule_visit", "low", "within_year", "medical", 0.60),
    ],
}
ERROR_RULE = ("error", "schedule_visit", "medium", "within_month", "medical", 0.50)


def _rec(rule: tuple, order: int, priority: Column | None = None) -> Column:
    rid, typ, prio, timeline, cat, conf = rule
    return F.struct(
        F.lit(rid).alias("rule_id"), F.lit(typ).alias("type"),
        (priority if priority is not None else F.lit(prio)).alias("priority"),
        F.lit(timeline).alias("timeline"), F.lit(cat).alias("category"),
        F.lit(conf).alias("confidence"), F.lit(order).alias("order"),
    )


def recommendation_band(score: Column) -> Column:
    return (F.when(score >= 0.9, "critical").when(score >= 0.7, "high")
            .when(score >= 0.4, "medium").when(score.isNotNull(), "low"))


def recommendations(inputs: DataFrame) -> DataFrame:
    """Ranked recommendations per patient.

    ``inputs`` has patient_id, risk_score and canonical cholesterol, bp, bmi,
    exercise, diabetes, smoking; missing factors take the defaults cholesterol
    200, bp 120, bmi 25, exercise 2 and flags 0.  A NULL score yields only the
    error rule.
    """
    chol = F.coalesce(F.col("cholesterol"), F.lit(200.0))
    bp = F.coalesce(F.col("bp"), F.lit(120.0))
    bmi = F.coalesce(F.col("bmi"), F.lit(25.0))
    exercise = F.coalesce(F.col("exercise"), F.lit(2))
    diabetes = F.coalesce(F.col("diabetes"), F.lit(0))
    smoking = F.coalesce(F.col("smoking"), F.lit(0))
    band = recommendation_band(F.col("risk_score"))
    recs = []
    order = 0
    for name, rules in BAND_RULES.items():
        for rule in rules:
            order += 1
            recs.append(F.when(band == name, _rec(rule, order)))
    factor_rules = [
        (chol > 240, ("chol", "lifestyle_change", None, "immediate", "lifestyle", 0.90),
         F.when(chol > 300, F.lit("high")).otherwise(F.lit("medium"))),
        (bp > 140, ("bp", "lifestyle_change", "high", "immediate", "lifestyle", 0.85), None),
        (diabetes == 1, ("diabetes", "monitoring", "high", "ongoing", "monitoring", 0.90), None),
        (smoking == 1, ("smoker", "lifestyle_change", "urgent", "immediate", "lifestyle", 0.95), None),
        (bmi > 30, ("bmi", "lifestyle_change", "high", "within_month", "lifestyle", 0.80), None),
        (exercise < 2, ("exercise", "lifestyle_change", "medium", "immediate", "lifestyle", 0.85), None),
    ]
    for cond, rule, prio in factor_rules:
        order += 1
        recs.append(F.when(band.isNotNull() & cond, _rec(rule, order, prio)))
    recs.append(F.when(band.isNull(), _rec(ERROR_RULE, 0)))
    rows = inputs.select("patient_id", F.explode(F.array_compact(F.array(*recs))).alias("r")).select(
        "patient_id", "r.*")
    prio_rank = F.create_map(*[x for k, v in PRIORITY_ORDER.items() for x in (F.lit(k), F.lit(v))])[F.col("priority")]
    w = Window.partitionBy("patient_id").orderBy(prio_rank, F.col("confidence").desc(), F.col("order"))
    return rows.withColumn("rank", F.row_number().over(w)).drop("order")


def care_actions(latest: DataFrame) -> DataFrame:
    """Care actions from the newest prediction inputs (p, smoking, blood_pressure,
    exercise_frequency, cholesterol, bmi) and the newest HbA1c."""
    p = F.col("p")
    high = p >= 0.7
    actions = [
        (high, "medical_1", "Medical", F.lit("High")),
        (high, "medical_2", "Medical", F.lit("High")),
        (F.col("smoking") == 1, "smoking", "Lifestyle", F.lit("High")),
        (F.col("blood_pressure") > 140, "bp", "Lifestyle", F.lit("High")),
        (F.col("exercise_frequency") < 3, "exercise", "Exercise", F.lit("Medium")),
        (F.col("cholesterol") > 240, "diet", "Diet",
         F.when(F.coalesce(high, F.lit(False)), F.lit("High")).otherwise(F.lit("Medium"))),
        (F.col("hba1c") > 6.5, "hba1c", "Medical", F.lit("High")),
        (F.col("bmi") > 30, "weight", "Lifestyle", F.lit("Medium")),
        ((F.col("bmi") <= 30) & (F.col("bmi") > 25), "weight", "Lifestyle", F.lit("Low")),
    ]
    arr = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(aid).alias("action_id"), F.lit(cat).alias("category"), prio.alias("priority")))
        for cond, aid, cat, prio in actions
    ]))
    return latest.select("patient_id", F.explode(arr).alias("a")).select("patient_id", "a.*")


__all__ = ["recommendations", "care_actions"]
