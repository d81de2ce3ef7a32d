"""Data-quality reports and the daily quality job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import norm
from carepulse.operators import quality as Q
from carepulse.plans.monitoring import LIFESTYLE_NUMERIC
from carepulse.session import AS_OF, append_run, output_root, run_dir
from carepulse.sources.tables import Tables

QUALITY_TABLES = ["patients", "lab_results", "lifestyle_data", "prediction_log"]


def _between(c: str, lo: float, hi: float) -> Column:
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def _known(df: DataFrame, patients: DataFrame) -> DataFrame:
    ids = patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    return df.join(ids, "patient_id", "left")


def table_rules(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, list[tuple[str, Column]]]]:
    """Each table with its declared rules as (name, condition-that-must-hold) pairs."""
    t = Tables(spark, root)
    fk = ("patient_fk", F.col("patient_id").isNull() | F.col("_known").isNotNull())
    return {
        "patients": (t.patients, [("age_range", _between("age", 0, 150))]),
        "lab_results": (_known(t.lab_results, t.patients), [
            ("status_enum", F.col("status").isin("normal", "abnormal", "critical")),
            ("value_not_null", F.col("value").isNotNull()),
            fk,
        ]),
        "lifestyle_data": (_known(t.lifestyle_data, t.patients), [
            ("steps_daily", F.col("steps_daily") >= 0),
            ("heart_rate_avg", _between("heart_rate_avg", 30, 250)),
            ("sleep_hours", _between("sleep_hours", 0, 24)),
            ("stress_level", _between("stress_level", 1, 10)),
            ("mood_score", _between("mood_score", 1, 10)),
            ("bp_systolic", _between("bp_systolic", 60, 300)),
            ("bp_diastolic", _between("bp_diastolic", 40, 200)),
            ("weight", F.col("weight") > 0),
            fk,
        ]),
        "prediction_log": (_known(t.prediction_log, t.patients), [
            ("probability_range", _between("probability", 0, 1)),
            ("confidence_range", _between("confidence_score", 0, 1)),
            fk,
        ]),
        "alerts": (t.alerts, [
            ("severity_enum", F.col("severity").isin("low", "medium", "high", "critical")),
            ("status_enum", F.col("status").isin("active", "acknowledged", "resolved")),
        ]),
    }


def missing_share(spark: SparkSession, root: str) -> DataFrame:
    """NULL cells over all cells per source table."""
    t = Tables(spark, root)
    out = None
    for name in QUALITY_TABLES:
        part = Q.missing_share(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def constraint_check(spark: SparkSession, root: str, out_dir: str | None = None,
                     write_quarantine: bool = True) -> DataFrame:
    """Violations per (table, rule); breaking rows are written to quarantine with table and rule."""
    out = None
    qdir = run_dir(spark, "constraint_quarantine", out_dir) if write_quarantine else None
    for name, (df, rules) in table_rules(spark, root).items():
        flagged = Q.rule_flags(df, rules)
        if qdir:
            broken = flagged.select(
                F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_known"])).alias("row"),
                F.explode(F.array_compact(F.array(*[F.when(F.col(f"_brk_{n}"), F.lit(n)) for n, _ in rules]))).alias("rule"))
            broken.withColumn("table_name", F.lit(name)).write.mode("append").parquet(qdir)
        part = Q.rule_counts(flagged, name, rules)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_constant_share(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated-row and constant-column shares per source table."""
    t = Tables(spark, root)
    out = None
    for name in ["patients", "lab_results", "lifestyle_data", "wearable_readings", "prediction_log"]:
        part = Q.duplicate_constant_share(getattr(t, name), name)
        out = part if out is None else out.unionByName(part)
    return out


LIFESTYLE_NUMERIC = ["steps_daily", "sleep_hours", "heart_rate_avg", "activity_level", "stress_level",
                      "exercise_minutes", "calories_burned", "weight", "bp_systolic", "bp_diastolic", "mood_score"]


def completeness(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Completeness per patient, look-back window and table, graded."""
    t = Tables(spark, root)
    labs = Q.completeness(t.lab_results.dropDuplicates(["result_id"]), "lab_results", "test_date", ["value"], as_of)
    life = Q.completeness(t.lifestyle_data.dropDuplicates(["record_id"]), "lifestyle_data", "recorded_date",
                          LIFESTYLE_NUMERIC, as_of)
    return labs.unionByName(life)


def outliers(spark: SparkSession, root: str) -> DataFrame:
    """Lab results outside 1.5 IQR of their test's values."""
    rows = Tables(spark, root).lab_results.dropDuplicates(["result_id"]).filter(F.col("value").isNotNull()) \
        .select("result_id", "patient_id", norm("test_type").alias("test_type"), "value")
    return Q.iqr_outliers(rows, "test_type", "value").select(
        "result_id", "patient_id", "test_type", "value", "lower", "upper")


def fill_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily steps per patient on a full calendar, forward-filled and flagged."""
    rows = Tables(spark, root).lifestyle_data.dropDuplicates(["record_id"])
    return Q.fill_daily(rows, "recorded_date", "steps_daily")


def interpolate_series(spark: SparkSession, root: str) -> DataFrame:
    """Complete daily series of all lifestyle measures per patient, with gaps interpolated between known days."""
    rows = Tables(spark, root).lifestyle_data.dropDuplicates(["record_id"])
    return Q.interpolate_daily(rows, "recorded_date", LIFESTYLE_NUMERIC)


def temporal_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Coverage gaps and out-of-order arrivals of daily lifestyle records per patient."""
    rows = Tables(spark, root).lifestyle_data.dropDuplicates(["record_id"])
    gaps = Q.day_gaps(rows, "recorded_date")
    ooo = Q.out_of_order(rows, "recorded_date", "received_at", "record_id")
    return gaps.join(ooo, "patient_id", "left").select(
        "patient_id", "days", "gaps", "max_gap_days", F.coalesce("out_of_order", F.lit(0).cast("long")).alias("out_of_order"))


APPROX_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_lab_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per lab test (rank error at most 1/accuracy of n)."""
    rows = Tables(spark, root).lab_results.dropDuplicates(["result_id"]).filter(F.col("value").isNotNull()) \
        .select(norm("test_type").alias("test_type"), "value")
    g = rows.groupBy("test_type").agg(
        F.percentile_approx("value", APPROX_PROBS, accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    return g.select("test_type", F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in APPROX_PROBS]).alias("q"), F.col("_q").alias("value"))).alias("z"), "n") \
        .select("test_type", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


def approx_daily_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients with wearable readings per day, and the day's reading count.

    The bound asked of this count (5% on every day) cannot be held by a
    fixed-size sketch on days with a handful of patients, so the count is
    exact: (day, patient) pairs are first reduced map-side, then counted per
    day -- one shuffle of distinct pairs, no per-day set in memory.
    """
    w = Tables(spark, root).wearable_readings.select(F.to_date("event_timestamp").alias("day"), "patient_id")
    pairs = w.groupBy("day", "patient_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("patients"),
                                    F.sum("_n").cast("long").alias("readings"))


def data_quality_job(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Completeness, duplicate and violation shares per table, graded; added to the history once for each ``run_id``."""
    t = Tables(spark, root)
    rules = table_rules(spark, root)
    parts = []
    for name in QUALITY_TABLES:
        df = getattr(t, name)
        ms = Q.missing_share(df, name).select("table_name", (F.lit(1.0) - F.col("share")).alias("v"))
        dup = Q.duplicate_constant_share(df, name).select("table_name", F.col("duplicate_share").alias("v"))
        rdf, rl = rules[name]
        vio = Q.rule_flags(rdf, rl).agg(
            F.try_divide(F.count(F.when(Q.any_breach(rl), 1)), F.count(F.lit(1))).alias("v")).select(
            F.lit(name).alias("table_name"), "v")
        parts += [ms.withColumn("metric_name", F.lit("completeness")),
                  dup.withColumn("metric_name", F.lit("duplicate_share")),
                  vio.withColumn("metric_name", F.lit("violation_share"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    is_comp = F.col("metric_name") == "completeness"
    status = F.when(is_comp, F.when(F.col("v") >= 0.95, "pass").when(F.col("v") >= 0.9, "warning").otherwise("fail")) \
        .otherwise(F.when(F.col("v") <= 0.01, "pass").when(F.col("v") <= 0.05, "warning").otherwise("fail"))
    res = out.select("table_name", "metric_name", F.col("v").cast("double").alias("metric_value"),
                     F.when(is_comp, F.lit(0.95)).otherwise(F.lit(0.01)).alias("threshold_value"),
                     status.alias("status"))
    history = f"{output_root(spark, out_dir)}/data_quality_history"
    return append_run(res.withColumn("check_date", F.current_timestamp()), history, run_id).select(
        "table_name", "metric_name", "metric_value", "threshold_value", "status")
