"""Conform raw tables into the canonical shapes the feature jobs use.

* patients: categorical text to codes, blood pressure from either column,
  BMI, and range rules whose breakers are quarantined with the rule name.
* lab results: normalised test type, exact copies once, corrections resolved
  to the latest received row, invalid rows quarantined with a reason.
* lifestyle: per-metric range checks (out-of-range values become missing and
  are quarantined), re-synced days resolved, and the wide daily row turned
  into long observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.exprs import bmi, code_map, norm

GENDER_LABELS = {"m": "M", "male": "M", "f": "F", "female": "F", "other": "Other"}
# Codes the models use: yes/no smoking, regular/occasional/none exercise,
# M/F gender, and the diabetes spellings seen in the source systems.
SMOKING_CODES = {"yes": 1, "no": 0}
EXERCISE_CODES = {"regular": 2, "occasional": 1, "none": 0}
GENDER_CODES = {"m": 1, "male": 1, "f": 0, "female": 0}
DIABETES_CODES = {
    "yes": 1, "diabetic": 1, "type2": 1,
    "no": 0, "normal": 0, "pre-diabetic": 0, "prediabetes": 0,
}


def gender_label(c: Column) -> Column:
    pairs: list[Column] = []
    for key, value in GENDER_LABELS.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), norm(c))


def bp_from_text(text: Column, idx: int) -> Column:
    """Number before (idx=1) or after (idx=2) the '/' of ``sys/dia`` text, NULL if unparsable."""
    parts = F.split(text, "/")
    piece = F.when(F.size(parts) == 2, F.trim(F.try_element_at(parts, F.lit(idx))))
    return piece.try_cast("double")


def family_flag(js: Column | str) -> Column:
    """1 when the family-history JSON object has any value ``true``, else 0.

    NULL, malformed or non-object text gives 0; only JSON booleans count.
    """
    col = js if isinstance(js, str) else None
    src = col or "family_history"
    any_true = F.expr(
        f"exists(map_values(from_json({src}, 'map<string,variant>')), "
        "v -> schema_of_variant(v) = 'BOOLEAN' AND variant_get(v, '$', 'boolean'))"
    )
    return F.when(any_true, F.lit(1)).otherwise(F.lit(0))


def conform_patients(patients: DataFrame) -> DataFrame:
    """Canonical values for every patients row (no rows removed).

    Adds ``rule_broken`` naming the first broken rule, or NULL.
    """
    age = F.col("age")
    height = F.col("height")
    weight = F.col("weight")
    rule = (
        F.when(age.isNotNull() & ((age < 0) | (age > 150)), F.lit("age_range"))
        .when(height.isNotNull() & (height <= 0), F.lit("height_positive"))
        .when(weight.isNotNull() & (weight <= 0), F.lit("weight_positive"))
    )
    return patients.select(
        "patient_id",
        F.trim("name").alias("name"),
        age.alias("age"),
        gender_label(F.col("gender")).alias("gender"),
        code_map(F.col("smoking"), SMOKING_CODES).alias("smoking"),
        code_map(F.col("exercise"), EXERCISE_CODES).alias("exercise"),
        code_map(F.col("diabetes_status"), DIABETES_CODES).alias("diabetes"),
        F.coalesce(F.col("bp"), bp_from_text(F.col("bp_text"), 1)).alias("bp"),
        bp_from_text(F.col("bp_text"), 2).alias("bp_diastolic"),
        F.col("cholesterol"),
        height.alias("height"),
        weight.alias("weight"),
        bmi(weight, height).alias("bmi"),
        F.col("created_at"),
        family_flag("family_history").alias("family"),
        F.col("diabetes_status"),
        rule.alias("rule_broken"),
    )


CANONICAL_PATIENT_COLUMNS = [
    "patient_id", "name", "age", "gender", "smoking", "exercise", "diabetes", "bp",
    "bp_diastolic", "cholesterol", "height", "weight", "bmi", "created_at",
]


def canonical_patients(patients: DataFrame) -> DataFrame:
    """Rows that pass the patient rules, canonical columns only."""
    return conform_patients(patients).filter(F.col("rule_broken").isNull()).select(
        *CANONICAL_PATIENT_COLUMNS
    )


def patient_quarantine(patients: DataFrame) -> DataFrame:
    return conform_patients(patients).filter(F.col("rule_broken").isNotNull()).select(
        "patient_id", F.col("rule_broken").alias("rule")
    )


def encode_categories(patients: DataFrame) -> DataFrame:
    return patients.select(
        "patient_id",
        code_map(F.col("gender"), GENDER_CODES).alias("gender_code"),
        code_map(F.col("smoking"), SMOKING_CODES).alias("smoking_code"),
        code_map(F.col("exercise"), EXERCISE_CODES).alias("exercise_code"),
    )


# ---------------------------------------------------------------- lab results

LAB_MIN_DATE = "2000-01-01 00:00:00"


def lab_validity(labs: DataFrame, patients: DataFrame, distinct: bool = True) -> DataFrame:
    """Each lab row (each distinct row when ``distinct``) with a ``reason`` (NULL when valid).

    The patient check is a left join on the key, so the patient table is
    shuffled once by id (or broadcast by AQE when small).
    """
    known = patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    rows = labs.dropDuplicates(["result_id"]) if distinct else labs
    rows = rows.withColumn("test_type", norm("test_type"))
    rows = rows.join(known, "patient_id", "left")
    reason = (
        F.when(F.col("value").isNull(), "value_null")
        .when(F.col("value") < 0, "value_negative")
        .when(F.col("value") >= 9999, "value_placeholder")
        .when(F.col("test_date") < F.to_timestamp(F.lit(LAB_MIN_DATE)), "date_placeholder")
        .when(F.col("_known").isNull(), "unknown_patient")
    )
    return rows.withColumn("reason", reason).drop("_known")


def conform_labs(labs: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per (patient, test, test_date): the latest received correction wins.

    Exact copies are identical structs, so the ``max_by`` collapses them and no
    separate de-duplication shuffle is needed.
    """
    valid = lab_validity(labs, patients, distinct=False).filter(F.col("reason").isNull())
    best = F.max_by(
        F.struct("result_id", "value", "unit", "received_at"),
        F.struct("received_at", "result_id"),
    )
    return (
        valid.groupBy("patient_id", "test_type", "test_date")
        .agg(best.alias("b"))
        .select("patient_id", "test_type", "test_date", "b.result_id", "b.value", "b.unit", "b.received_at")
    )


def lab_quarantine(labs: DataFrame, patients: DataFrame) -> DataFrame:
    return lab_validity(labs, patients).filter(F.col("reason").isNotNull()).select(
        "result_id", "patient_id", "test_type", "value", "test_date", "reason"
    )


# -------------------------------------------------------------- lifestyle rows

# Declared ranges of the daily lifestyle measures (inclusive bounds, None = open).
LIFESTYLE_RANGES: dict[str, tuple[float | None, float | None, bool]] = {
    "steps_daily": (0, None, False),
    "exercise_minutes": (0, None, False),
    "calories_burned": (0, None, False),
    "heart_rate_avg": (30, 250, False),
    "sleep_hours": (0, 24, False),
    "stress_level": (1, 10, False),
    "mood_score": (1, 10, False),
    "activity_level": (1, 10, False),
    "weight": (0, None, True),  # strictly above 0
    "bp_systolic": (60, 300, False),
    "bp_diastolic": (40, 200, False),
}


def in_range(c: Column, lo: float | None, hi: float | None, strict_lo: bool) -> Column:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c > lo) if strict_lo else (c >= lo))
    if hi is not None:
        ok = ok & (c <= hi)
    return ok


def lifestyle_long_checked(lifestyle: DataFrame) -> DataFrame:
    """Kept daily records in long form with an ``ok`` flag per metric value.

    Exact copies collapse on record_id; several records for the same
    (patient, recorded_date) keep the latest received_at, then the largest
    record_id.  Resolution is an aggregation (partial aggregation absorbs
    hot patients) rather than a window over a patient's whole history.
    """
    metrics = list(LIFESTYLE_RANGES)
    kept = (
        lifestyle.groupBy("patient_id", "recorded_date")
        .agg(F.max_by(F.struct("record_id", *metrics), F.struct("received_at", "record_id")).alias("r"))
        .select("patient_id", "recorded_date", "r.*")
    )
    longf = kept.select(
        "patient_id", "recorded_date", "record_id",
        F.explode(F.array(*[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(m).cast("double").alias("value"),
                in_range(F.col(m), *LIFESTYLE_RANGES[m]).alias("ok"),
            )
            for m in metrics
        ])).alias("kv"),
    ).select("patient_id", "recorded_date", "record_id", "kv.*")
    return longf.filter(F.col("value").isNotNull())


def conform_lifestyle(lifestyle: DataFrame) -> DataFrame:
    return lifestyle_long_checked(lifestyle).filter("ok").select(
        "patient_id", "recorded_date", "metric", "value", "record_id"
    )


def lifestyle_quarantine(lifestyle: DataFrame) -> DataFrame:
    return lifestyle_long_checked(lifestyle).filter(~F.col("ok")).select(
        "record_id", "metric", "value"
    )
