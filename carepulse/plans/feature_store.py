"""Feature-store queries: point-in-time training features, online lookup, materialisation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import feature_store as FS
from carepulse.operators.wearables import daily_view, refreshed_view
from carepulse.session import AS_OF, latest_run, run_dir
from carepulse.sources.tables import Tables


def view_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {v.table: getattr(t, v.table) for v in FS.VIEWS.values()}


def prediction_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (patient_id, prediction_date) of the prediction log, as event_timestamp."""
    return Tables(spark, root).prediction_log.select(
        "patient_id", F.col("prediction_date").alias("event_timestamp")).distinct()


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time features of every prediction entity across the four views."""
    return FS.point_in_time(prediction_entities(spark, root), view_tables(spark, root), FS.SERVICES["training"])


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """For each prediction time, the newest view values known then and within each view's TTL."""
    return training_features(spark, root)


def feature_lookup(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest cardiovascular-service values per patient, within each view's TTL of as_of."""
    return FS.online_lookup(view_tables(spark, root), "cardiovascular", as_of)


SNAPSHOT_COLUMNS = ["view", "patient_id", "field", "value", "event_timestamp"]


def _store(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    snapshot.write.partitionBy("view").parquet(path)
    return spark.read.parquet(path).select(snapshot.columns)


def feature_materialize(spark: SparkSession, root: str, start: str = "2024-01-01 00:00:00",
                        end: str = "2025-01-01 00:00:00", existing: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Newest row per patient and view in [start, end], merged into the online snapshot.

    The snapshot merged into is ``existing``, or else the newest one made from
    the tables under ``root``; it is only read, and the result goes to a new folder.
    """
    job = f"online_store/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:10]}"
    stored = existing or latest_run(spark, job, out_dir)
    new = FS.materialize(view_tables(spark, root), {v: (start, end) for v in FS.VIEWS})
    old = spark.read.parquet(stored).select(SNAPSHOT_COLUMNS) if stored else None
    return _store(spark, FS.merge_snapshot(old, new).select(SNAPSHOT_COLUMNS), run_dir(spark, job, out_dir))


EARLY = ("2023-07-01 00:00:00", "2024-06-30 00:00:00")
LATE = ("2024-06-01 00:00:00", "2025-01-01 00:00:00")
BACKFILL_RUNS = [
    {"demographics": LATE, "labs": LATE, "lifestyle": EARLY, "wearables": EARLY},
    {"demographics": EARLY, "labs": EARLY, "lifestyle": LATE, "wearables": LATE},
]


def online_snapshot_merge(spark: SparkSession, root: str, runs: list[dict[str, tuple[str, str]]] = BACKFILL_RUNS,
                          out_dir: str | None = None) -> DataFrame:
    """One online snapshot from several runs over different time ranges, with the run that stored each row.

    A run replaces a patient's row of a view only by a later one, so a backfill
    of old data after a current run does no harm.  Each run reads the snapshot
    that the one before it wrote.
    """
    path = run_dir(spark, "online_snapshot", out_dir)
    snapshot = None
    for number, ranges in enumerate(runs, 1):
        new = FS.materialize(view_tables(spark, root), ranges).withColumn("run", F.lit(number))
        snapshot = _store(spark, FS.merge_snapshot(snapshot, new), f"{path}/{number}")
    return snapshot


def wearable_feature_job(spark: SparkSession, root: str, out_dir: str | None = None, arrived_after: str | None = None) -> DataFrame:
    """Write the wearables feature view: seven-day means of every signal per patient and day.

    With ``arrived_after`` only the days that later arrivals touch are worked out anew, and the rest is taken from the newest view.
    """
    readings, path = Tables(spark, root).wearable_readings, run_dir(spark, "wearable_features", out_dir)
    before = latest_run(spark, "wearable_features", out_dir) if arrived_after else None
    late = readings.filter(F.col("created_timestamp") > F.to_timestamp(F.lit(arrived_after)))
    (refreshed_view(spark.read.parquet(before), readings, late) if before else daily_view(readings)).write.parquet(path)
    return spark.read.parquet(path)
