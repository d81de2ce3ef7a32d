"""Windowed temporal features over long observations.

The canonical observation shape is long: (patient_id, metric, ts, value).
Nested look-back windows (7/30/90 days and the full look-back) are evaluated
in a single grouped aggregation with conditional aggregates, so each source is
shuffled by (patient, metric) once, with map-side partial aggregation.  Only the
correlation trend needs each window's first timestamp, which comes from a first
cheap aggregation joined back to the rows by key and week, so that the rows of a
patient with very many of them are joined in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import (
    fractional_days_between,
    minus_days,
    norm,
    safe_corr,
    whole_days_between,
)
from carepulse.session import AS_OF

WINDOWS: list[tuple[str, int]] = [
    ("recent_7d", 7), ("recent_30d", 30), ("recent_90d", 90), ("full_period", 180),
]
LAB_TESTS = ["glucose", "cholesterol", "hdl", "ldl", "triglycerides", "hba1c", "creatinine", "bun"]
LIFESTYLE_METRICS = ["steps_daily", "sleep_hours", "heart_rate_avg", "activity_level", "stress_level"]


def windows_for(lookback_days: int) -> list[tuple[str, int]]:
    return [(n, d if n != "full_period" else lookback_days) for n, d in WINDOWS]


def eligible_cohort(
    patients: DataFrame, as_of: str = AS_OF, lookback_days: int = 180, min_history_days: int = 30
) -> DataFrame:
    """Patients created inside the look-back but at least ``min_history_days`` before as_of."""
    lo = minus_days(as_of, lookback_days)
    hi = minus_days(as_of, min_history_days)
    return patients.filter((F.col("created_at") >= lo) & (F.col("created_at") <= hi)).select(
        "patient_id", "created_at"
    )


def lab_observations(
    labs: DataFrame, cohort: DataFrame | None, as_of: str = AS_OF, lookback_days: int = 180
) -> DataFrame:
    """Long lab observations (patient_id, metric, ts, value, obs_id) of the cohort in the look-back."""
    rows = labs.filter(
        F.col("value").isNotNull()
        & (F.col("test_date") >= minus_days(as_of, lookback_days))
        & (F.col("test_date") <= F.to_timestamp(F.lit(as_of)))
    ).select(
        "patient_id", norm("test_type").alias("metric"), F.col("test_date").alias("ts"), "value",
        F.col("result_id").alias("obs_id"),
    )
    if cohort is not None:
        rows = rows.join(cohort.select("patient_id"), "patient_id", "left_semi")
    return rows


def lifestyle_observations(
    lifestyle: DataFrame, cohort: DataFrame | None, as_of: str = AS_OF, lookback_days: int = 180,
    metrics: Sequence[str] = LIFESTYLE_METRICS,
) -> DataFrame:
    """Long lifestyle observations; NULL measures are kept so every metric has a row."""
    rows = lifestyle.filter(
        (F.col("recorded_date") >= minus_days(as_of, lookback_days))
        & (F.col("recorded_date") <= F.to_timestamp(F.lit(as_of)))
    )
    if cohort is not None:
        rows = rows.join(cohort.select("patient_id"), "patient_id", "left_semi")
    return rows.select(
        "patient_id", F.col("recorded_date").alias("ts"), F.col("record_id").alias("obs_id"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics
        ])).alias("kv"),
    ).select("patient_id", "kv.metric", "ts", "kv.value", "obs_id")


def window_stats(
    obs: DataFrame,
    as_of: str = AS_OF,
    windows: Sequence[tuple[str, int]] = WINDOWS,
    keys: Sequence[str] = ("patient_id", "metric"),
    trend: bool = True,
) -> DataFrame:
    """Per key and window: mean, sample std, min, max, count, cv and, unless turned off, the correlation trend.

    Rows are produced for every (key, window) whose key has any observation
    row; an empty window gives NULL for all statistics, count included.
    Observations with NULL value are skipped by every statistic.
    """
    keys = list(keys)
    asof = F.to_timestamp(F.lit(as_of))
    valued = F.col("value").isNotNull()

    def in_w(days: int) -> Column:
        return valued & (F.col("ts") >= asof - F.make_interval(days=F.lit(days)))

    if trend:
        obs = obs.withColumn("_week", F.date_trunc("week", "ts"))
        weeks = obs.groupBy(*keys, "_week").agg(*[F.min(F.when(in_w(d), F.col("ts"))).alias(f"_o_{n}") for n, d in windows])
        all_weeks = Window.partitionBy(*keys)
        origins = weeks.select(*keys, "_week", *[F.min(f"_o_{n}").over(all_weeks).alias(f"_o_{n}") for n, _ in windows])
        obs = obs.join(origins.hint("merge"), [*keys, "_week"])  # origins grow with the observations

    aggs = []
    for n, d in windows:
        v = F.when(in_w(d), F.col("value"))
        aggs += [
            F.avg(v).alias(f"{n}__mean"),
            F.stddev_samp(v).alias(f"{n}__std"),
            F.min(v).alias(f"{n}__min"),
            F.max(v).alias(f"{n}__max"),
            F.count(v).alias(f"{n}__count"),
        ]
        if trend:
            x = F.when(in_w(d), whole_days_between(F.col(f"_o_{n}"), F.col("ts")))
            aggs.append(safe_corr(x, v).alias(f"{n}__trend"))
    wide = obs.groupBy(*keys).agg(*aggs)
    parts = []
    for n, _ in windows:
        cnt = F.col(f"{n}__count")
        present = cnt > 0
        mean = F.col(f"{n}__mean")
        std = F.col(f"{n}__std")
        parts.append(F.struct(
            F.lit(n).alias("window"),
            mean.alias("mean"), std.alias("std"),
            F.col(f"{n}__min").alias("min"), F.col(f"{n}__max").alias("max"),
            F.when(present, cnt).alias("count"),
            *([F.when(present, F.col(f"{n}__trend")).alias("trend")] if trend else []),
            F.when(std.isNull(), F.lit(None).cast("double"))
            .when(mean == 0, F.lit(0.0)).otherwise(std / mean).alias("cv"),
        ))
    return wide.select(*keys, F.explode(F.array(*parts)).alias("w")).select(*keys, "w.*")


def recent_vs_historical(stats: DataFrame, keys: Sequence[str] = ("patient_id", "metric")) -> DataFrame:
    """(mean_7d - mean_w) / mean_w for the longer windows; 0 when mean_w is 0."""
    keys = list(keys)
    wide = stats.groupBy(*keys).agg(
        *[F.max(F.when(F.col("window") == n, F.col("mean"))).alias(n) for n, _ in WINDOWS]
    )
    m7 = F.col("recent_7d")
    parts = []
    for n in ("recent_30d", "recent_90d", "full_period"):
        mw = F.col(n)
        change = (
            F.when(m7.isNull() | mw.isNull(), F.lit(None).cast("double"))
            .when(mw == 0, F.lit(0.0)).otherwise((m7 - mw) / mw)
        )
        parts.append(F.struct(F.lit(n).alias("window"), change.alias("change")))
    return wide.select(*keys, F.explode(F.array(*parts)).alias("c")).select(*keys, "c.*")


def cross_metric_corr(lifestyle: DataFrame, cohort: DataFrame | None, as_of: str = AS_OF) -> DataFrame:
    """30-day steps~sleep and activity~stress correlations; NULL unless more than 5 pairs."""
    rows = lifestyle.filter(
        (F.col("recorded_date") >= minus_days(as_of, 30))
        & (F.col("recorded_date") <= F.to_timestamp(F.lit(as_of)))
    )
    if cohort is not None:
        rows = rows.join(cohort.select("patient_id"), "patient_id", "left_semi")

    def gated(x: str, y: str) -> Column:
        n = F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.lit(1)))
        return F.when(n > 5, safe_corr(F.col(x).cast("double"), F.col(y).cast("double")))

    return rows.groupBy("patient_id").agg(
        gated("steps_daily", "sleep_hours").alias("steps_sleep_corr"),
        gated("activity_level", "stress_level").alias("activity_stress_corr"),
    )


LAB_STATS = ["mean", "std", "min", "max", "count", "trend"]
LIFESTYLE_STATS = ["mean", "std", "min", "max", "trend", "cv"]


def feature_values(lab_stats: DataFrame, lab_changes: DataFrame, life_stats: DataFrame, correlations: DataFrame) -> DataFrame:
    """All temporal features as rows (patient_id, feature, value), named {metric}_{window}_{stat}; nulls are left out."""

    def named(rows: DataFrame, columns: Sequence[str], prefix: Sequence[Column] = ()) -> DataFrame:
        cells = [F.struct(F.concat_ws("_", *prefix, F.lit(c)).alias("feature"), F.col(c).cast("double").alias("value"))
                 for c in columns]
        return rows.select("patient_id", F.inline(F.array(*cells))).filter(F.col("value").isNotNull())

    of_window = [F.col("metric"), F.col("window")]
    return named(lab_stats, LAB_STATS, of_window).unionByName(named(lab_changes.withColumnRenamed("change", "recent_vs_historical"), ["recent_vs_historical"], of_window)) \
        .unionByName(named(life_stats, LIFESTYLE_STATS, of_window)) \
        .unionByName(named(correlations.withColumnsRenamed({"steps_sleep_corr": "steps_sleep_correlation",
                                                            "activity_stress_corr": "activity_stress_correlation"}),
                           ["steps_sleep_correlation", "activity_stress_correlation"]))


def feature_matrix(cohort: DataFrame, values: DataFrame) -> DataFrame:
    """One row per cohort patient and one column per feature that occurs (their number grows with the kinds of test, not with rows)."""
    wide = values.groupBy("patient_id").pivot("feature").agg(F.first("value"))
    return cohort.select("patient_id").join(wide, "patient_id", "left")


def lab_pivot(labs: DataFrame, patients: DataFrame, tests: Sequence[str] = LAB_TESTS) -> DataFrame:
    """All-time mean per test, one column per test, one row per patient."""
    t = norm("test_type")
    means = labs.filter(F.col("value").isNotNull()).groupBy("patient_id").agg(
        *[F.avg(F.when(t == name, F.col("value"))).alias(f"{name}_mean") for name in tests]
    )
    return patients.select("patient_id").join(means, "patient_id", "left")


def lifestyle_means(
    lifestyle: DataFrame, as_of: str = AS_OF, days: int = 30, metrics: Sequence[str] = LIFESTYLE_METRICS
) -> DataFrame:
    rows = lifestyle.filter(
        (F.col("recorded_date") >= minus_days(as_of, days))
        & (F.col("recorded_date") <= F.to_timestamp(F.lit(as_of)))
    )
    return rows.groupBy("patient_id").agg(
        *[F.avg(F.col(m).cast("double")).alias(f"{m}_{days}d") for m in metrics]
    )


def first_last_change(labs: DataFrame, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Last minus first value per (patient, test) inside the window."""
    rows = labs.filter(
        F.col("value").isNotNull()
        & (F.col("test_date") >= minus_days(as_of, days))
        & (F.col("test_date") <= F.to_timestamp(F.lit(as_of)))
    ).withColumn("test_type", norm("test_type"))
    g = rows.groupBy("patient_id", "test_type").agg(
        F.max_by("value", F.struct("test_date", "result_id")).alias("last"),
        F.min_by("value", F.struct("test_date", "result_id")).alias("first"),
        F.count_distinct("result_id").alias("n"),
    )
    return g.select(
        "patient_id", "test_type",
        F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.col("last") - F.col("first")).alias("change"),
    )


def trend_slope(labs: DataFrame, as_of: str = AS_OF, lookback_days: int = 180) -> DataFrame:
    """OLS slope of value per elapsed day (fractional) per (patient, test).

    The slope does not depend on the time origin, so days since the epoch are
    used directly and no per-group origin is needed.
    """
    rows = lab_observations(labs, None, as_of, lookback_days)
    x = fractional_days_between(F.to_timestamp(F.lit("1970-01-01 00:00:00")), F.col("ts"))
    g = rows.groupBy("patient_id", "metric").agg(
        F.when(F.min("ts") < F.max("ts"), F.regr_slope(F.col("value"), x)).alias("slope_per_day"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.select("patient_id", F.col("metric").alias("test_type"), "slope_per_day", "n")
