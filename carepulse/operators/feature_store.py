"""Offline feature views: point-in-time (as-of) joins, online lookup and materialisation.

A feature view is a table keyed by (patient_id, event_timestamp) with fields
and a time-to-live.  The point-in-time join attaches, for each entity time t,
the newest view row with t - ttl <= v <= t, taking all fields from that one
row (a NULL field is never filled from an older row).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import AS_OF


@dataclass(frozen=True)
class FeatureView:
    name: str
    table: str
    ttl_days: int
    fields: tuple[str, ...]
    time_col: str = "event_timestamp"
    tie_col: str | None = None  # breaks ties between rows with the same time (largest wins)


VIEWS = {
    "demographics": FeatureView("demographics", "demographics_features", 365,
                                ("age", "sex", "bmi", "height", "weight")),
    "labs": FeatureView("labs", "lab_features", 90,
                        ("cholesterol_total", "cholesterol_ldl", "cholesterol_hdl", "hba1c", "glucose_fasting",
                         "systolic_bp", "diastolic_bp", "creatinine", "bun")),
    "lifestyle": FeatureView("lifestyle", "lifestyle_features", 30,
                             ("smoking_status", "steps_per_day", "exercise_minutes_per_week",
                              "alcohol_drinks_per_week", "sleep_hours_per_night", "stress_level")),
    "wearables": FeatureView("wearables", "wearable_readings", 7,
                             ("hrv_rmssd", "hrv_sdnn", "resting_heart_rate", "max_heart_rate", "ecg_qt_interval",
                              "ecg_pr_interval", "ecg_qrs_duration", "sleep_efficiency", "deep_sleep_minutes"),
                             tie_col="reading_id"),
}

# Named selections of view fields used by the models.
SERVICES = {
    "cardiovascular": [
        ("demographics", "age"), ("demographics", "sex"), ("demographics", "bmi"),
        ("labs", "cholesterol_total"), ("labs", "cholesterol_hdl"), ("labs", "systolic_bp"),
        ("labs", "diastolic_bp"), ("labs", "glucose_fasting"),
        ("lifestyle", "smoking_status"), ("lifestyle", "steps_per_day"),
        ("lifestyle", "exercise_minutes_per_week"), ("lifestyle", "sleep_hours_per_night"),
    ],
    "training": [
        ("demographics", "age"), ("demographics", "sex"), ("demographics", "bmi"),
        ("labs", "cholesterol_total"), ("labs", "hba1c"), ("labs", "glucose_fasting"), ("labs", "systolic_bp"),
        ("lifestyle", "smoking_status"), ("lifestyle", "steps_per_day"), ("lifestyle", "sleep_hours_per_night"),
        ("wearables", "resting_heart_rate"), ("wearables", "hrv_rmssd"),
    ],
}


def point_in_time(entities: DataFrame, tables: dict[str, DataFrame], selection: list[tuple[str, str]]) -> DataFrame:
    """All selected view fields for each distinct (patient_id, event_timestamp) entity.

    Each view gives its newest row at or before the entity's time, within the
    view's TTL; view rows that no entity can use never leave the scan.
    Entities and the rows of all views are united and grouped by patient and
    week, so a patient with a long history is spread over many tasks.  Inside
    a week a running ``last`` per view finds the newest earlier row; the newest
    rows of earlier weeks come from a table with one row per patient and week.
    View rows sort before entities at equal times, so a row exactly at that
    time counts.
    """
    by_view: dict[str, list[str]] = {}
    for v, f in selection:
        by_view.setdefault(v, []).append(f)
    ents = entities.select("patient_id", "event_timestamp").distinct()
    span = entities.agg(F.min(F.unix_micros("event_timestamp")).alias("lo"),
                        F.max(F.unix_micros("event_timestamp")).alias("hi")).first()
    lo, hi = (F.timestamp_micros(F.lit(x).cast("long")) for x in (span["lo"], span["hi"]))

    rows = ents.select("patient_id", F.col("event_timestamp").alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(0).cast("long").alias("_tie"))
    for name, fields in by_view.items():
        view = VIEWS[name]
        t = F.col(view.time_col)
        tie = F.col(view.tie_col) if view.tie_col else F.lit(0)
        usable = tables[view.table].filter((t >= lo - F.make_interval(days=F.lit(view.ttl_days))) & (t <= hi))
        rows = rows.unionByName(usable.select(
            "patient_id", t.alias("_t"), F.lit(0).alias("_kind"), tie.cast("long").alias("_tie"),
            F.struct(t.alias("_v"), *fields).alias(name)), allowMissingColumns=True)
    rows = rows.withColumn("_week", F.date_trunc("week", "_t"))

    place = F.struct("_t", "_tie")
    weeks = rows.groupBy("patient_id", "_week").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in by_view])
    earlier = Window.partitionBy("patient_id").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    carried = weeks.select("patient_id", "_week", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_before_{v}") for v in by_view])
    so_far = Window.partitionBy("patient_id", "_week").orderBy("_t", "_kind", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = rows.select("patient_id", "_week", "_t", "_kind", *[F.last(v, ignorenulls=True).over(so_far).alias(v) for v in by_view]) \
        .filter(F.col("_kind") == 1)

    def picked(v: str, f: str):
        best = F.coalesce(F.col(v), F.col(f"_before_{v}"))
        fresh = best["_v"] >= F.col("_t") - F.make_interval(days=F.lit(VIEWS[v].ttl_days))
        return F.when(fresh, best[f]).alias(f"{v}__{f}")

    return local.join(carried, ["patient_id", "_week"]).select(
        "patient_id", F.col("_t").alias("event_timestamp"), *[picked(v, f) for v, f in selection])


def latest_in_range(view_df: DataFrame, view: FeatureView, start, end) -> DataFrame:
    """Newest row per patient with start <= time <= end (an aggregation, skew-proof)."""
    rows = view_df.filter((F.col(view.time_col) >= start) & (F.col(view.time_col) <= end))
    order = [view.time_col] + ([view.tie_col] if view.tie_col else [])
    return rows.groupBy("patient_id").agg(
        F.max_by(F.struct(F.col(view.time_col).alias("event_timestamp"), *view.fields), F.struct(*order)).alias("r")
    ).select("patient_id", "r.*")


def latest_features(tables: dict[str, DataFrame], selection: list[tuple[str, str]], as_of: str = AS_OF) -> DataFrame:
    """For every patient in a view of the selection, its newest fields within each view's TTL of as_of.

    The same values as ``point_in_time`` at one fixed time, by plain aggregations.
    """
    asof = F.to_timestamp(F.lit(as_of))
    views = sorted({v for v, _ in selection})
    ids = reduce(DataFrame.unionByName, [tables[VIEWS[v].table].select("patient_id") for v in views]).distinct()
    for v in views:
        view = VIEWS[v]
        latest = latest_in_range(tables[view.table], view, asof - F.make_interval(days=F.lit(view.ttl_days)), asof)
        ids = ids.join(latest.select("patient_id", *[F.col(f).alias(f"{v}__{f}") for vv, f in selection if vv == v]),
                       "patient_id", "left")
    return ids.select("patient_id", *[f"{v}__{f}" for v, f in selection])


def online_lookup(tables: dict[str, DataFrame], service: str = "cardiovascular", as_of: str = AS_OF) -> DataFrame:
    """Latest values of a service's fields within each view's TTL of as_of, per patient."""
    chosen = SERVICES[service]
    return latest_features(tables, chosen, as_of).select("patient_id", *[F.col(f"{v}__{f}").alias(f) for v, f in chosen])


def materialize(tables: dict[str, DataFrame], ranges: dict[str, tuple[str, str]]) -> DataFrame:
    """Long snapshot (view, patient_id, field, value, event_timestamp) of the newest row per patient in each view's time range."""
    parts = []
    for name, (start, end) in ranges.items():
        view = VIEWS[name]
        latest = latest_in_range(tables[view.table], view, F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end)))
        cells = [F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in view.fields]
        parts.append(latest.select(F.lit(name).alias("view"), "patient_id", F.inline(F.array(*cells)), "event_timestamp"))
    return reduce(DataFrame.unionByName, parts)


def merge_snapshot(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per view and patient the newer of the stored and the new row; the stored one stays if they are equally old.

    All fields of a row have the same time, so they are decided alike.
    """
    if stored is None:
        return new
    both = stored.withColumn("_stored", F.lit(1)).unionByName(new.withColumn("_stored", F.lit(0)))
    rest = [c for c in new.columns if c not in ("view", "patient_id", "field")]
    return both.groupBy("view", "patient_id", "field").agg(
        F.max_by(F.struct(*rest), F.struct("event_timestamp", "_stored")).alias("r")).select("view", "patient_id", "field", "r.*")
