"""Structured Streaming jobs over arriving prediction-log and wearable rows.

All three use ``foreachBatch`` with a checkpoint, and make each micro-batch
idempotent against what the sink already holds, so a restarted or replayed
batch neither loses nor repeats rows:

* prediction log: rows are keyed by prediction_id; a batch appends only ids
  not yet in the log (looked up in the prediction-day partitions the batch
  touches), so re-delivered copies and replays are dropped;
* feature push: each batch merges its newest reading per patient into the
  newest snapshot and writes the next one; an older reading never wins;
* monitoring: de-duplicated rows go to a log partitioned by window day, then
  only the windows touched by the batch are recounted from the log, so late
  rows land in their own window.  The counts are a snapshot as well.

A snapshot is a plain table in a folder of its own, and the newest completed one counts.  A stream removes the snapshots that it has written
and replaced since its start, so the storage in use does not grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import band3
from carepulse.operators import evaluation as V
from carepulse.operators import feature_store as FS
from carepulse.session import folder_names, latest_run, output_root, path_exists, remove_own, run_dir
from carepulse.sources.tables import SCHEMAS

LINEAR_PAYLOAD = [("age", 0.01), ("cholesterol", 0.002), ("blood_pressure", 0.003), ("diabetes", 0.3),
                  ("smoking", 0.2), ("family_history", 0.15)]


def stream_source(spark: SparkSession, data_dir: str, table: str, files: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the table, one file or a folder of part files; or over every file in ``data_dir`` matching ``files``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern the path may name a single file, which a stream does not take otherwise
    return reader.parquet(data_dir if files else f"{data_dir.rstrip('/')}/{table}[.]parquet")


def stream_home(spark: SparkSession, name: str, data_dir: str, out_dir: str | None) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark, out_dir)}/streams/{name}/{key}"


def partitions_of(rows: DataFrame, column: str) -> list[str]:
    """The partitions of a log that ``rows`` belong to."""
    return [f"{column}={r[0]}" for r in rows.select(column).distinct().collect()]


def read_partitions(rows: DataFrame, path: str, partitions: list[str]) -> DataFrame | None:
    """What a log holds in some partitions, with the columns of ``rows``; others are not even listed.  None if it has none of them."""
    there = set(folder_names(rows.sparkSession, path))
    found = [f"{path}/{name}" for name in partitions if name in there]
    return rows.sparkSession.read.schema(rows.schema).option("basePath", path).parquet(*found) if found else None


def append_new(batch: DataFrame, key: str, log_path: str, part_col: str) -> list[str]:
    """Append rows whose key is not in the log yet (only partitions the batch touches are read); returns these partitions."""
    touched = partitions_of(batch, part_col)
    if touched:
        fresh, before = batch.dropDuplicates([key]), read_partitions(batch, log_path, touched)
        if before is not None:
            fresh = fresh.join(before.select(key), key, "left_anti")
        fresh.hint("rebalance", part_col).write.mode("append").partitionBy(part_col).parquet(log_path)
    return touched


class Snapshots:
    """The states of a table that a stream rewrites as a whole, each in a folder of its own."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home, self.own = spark, home, []

    def newest(self, nothing: DataFrame | None = None) -> DataFrame | None:
        """The newest completed snapshot, or ``nothing`` if there is none."""
        path = latest_run(self.spark, "snapshots", self.home)
        return self.spark.read.parquet(path) if path else nothing

    def replace(self, rows: DataFrame) -> None:
        """Write the next snapshot, then remove all but the latest two that this object wrote: a reader may still use the last."""
        path = run_dir(self.spark, "snapshots", self.home)
        rows.write.parquet(path)
        self.own.append(path)
        while len(self.own) > 2:
            remove_own(self.spark, self.own.pop(0))


def run_stream(rows: DataFrame, home: str, handle: Callable[[DataFrame, int], None], once: bool, after_batch: Callable[[int], None] | None) -> None:
    """Work through a stream's batches with a checkpoint in ``home``.

    ``after_batch`` is called when a batch's results are written but the batch is not yet noted as done; if it fails, the stream stops there, and
    gets the batch again when it is started anew.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        if after_batch:
            after_batch(batch_id)

    query = rows.writeStream.foreachBatch(each).option("checkpointLocation", f"{home}/checkpoint")
    (query.trigger(availableNow=True) if once else query).start().awaitTermination()


def first_copies(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: a copy from the earliest ``month``."""
    others = [c for c in rows.columns if c not in (key, "month")]
    return rows.groupBy(key).agg(F.min(F.struct("month", *others)).alias("r")).select(key, "r.*")


def hold(rows: DataFrame, key: list[str], months: list[dt.date]) -> DataFrame:
    """Repeat rows that hold from their ``month`` until the next row of their ``key``: one copy for each of ``months`` in between."""
    until = F.lead("month").over(Window.partitionBy(*key).orderBy("month"))
    held = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col("month")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return rows.withColumn("_until", until).withColumn("month", F.explode(held)).drop("_until")


def score_requests(rows: DataFrame, *more: str) -> DataFrame:
    """Linear risk of each request from its JSON payload; ``_parsed`` marks usable payloads.  Columns named in ``more`` are kept."""
    wide = V.payload_wide(rows, [f for f, _ in LINEAR_PAYLOAD],
                          keep=("prediction_id", "patient_id", "prediction_date", *more))
    raw = sum((F.coalesce(F.col(f) * F.lit(w), F.lit(0.0)) for f, w in LINEAR_PAYLOAD), F.lit(0.0))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))
    return wide.select("prediction_id", "patient_id", "prediction_date", "_parsed",
                       score.alias("risk_score"), band3(score).alias("band"),
                       F.lit("linear-1").alias("model_version"),
                       F.to_date("prediction_date").alias("prediction_day"), *more)


SCORED = ["prediction_id", "patient_id", "prediction_date", "risk_score", "band", "model_version"]


def scored_requests(rows: DataFrame) -> DataFrame:
    """What the prediction log holds once ``rows`` have arrived, each row with the ``month`` from which on it is there."""
    return first_copies(score_requests(rows, "month"), "prediction_id").filter("_parsed").select(*SCORED, "month")


def stream_prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          files: str | None = None, max_files_per_trigger: int | None = None,
                          once: bool = True, after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Score arriving prediction requests and append them exactly once to the log sink."""
    home = stream_home(spark, "prediction_log", data_dir, out_dir)
    log_path, rejected_path = f"{home}/log", f"{home}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(batch).persist()
        append_new(scored.filter("_parsed").drop("_parsed"), "prediction_id", log_path, "prediction_day")
        append_new(scored.filter(~F.col("_parsed")).select("prediction_id", "patient_id", "prediction_date",
                                                           "prediction_day"),
                   "prediction_id", rejected_path, "prediction_day")
        scored.unpersist()

    run_stream(stream_source(spark, data_dir, "prediction_log", files, max_files_per_trigger), home, handle, once, after_batch)
    rows = score_requests(spark.createDataFrame([], SCHEMAS["prediction_log"]))
    if path_exists(spark, log_path):
        rows = spark.read.schema(rows.schema).parquet(log_path)
    return rows.select(*SCORED)


WEARABLE_FIELDS = list(FS.VIEWS["wearables"].fields)


def newest_reading() -> Column:
    """All fields of the newest reading of a group or window; ties go to the larger reading_id."""
    return F.max_by(F.struct("event_timestamp", "reading_id", *WEARABLE_FIELDS), F.struct("event_timestamp", "reading_id"))


def newest_readings(rows: DataFrame, *by: str) -> DataFrame:
    """All fields of each patient's newest reading, for each value of the columns ``by``."""
    return rows.groupBy("patient_id", *by).agg(newest_reading().alias("r")).select("patient_id", *by, "r.*")


def readings_by_month(rows: DataFrame, months: list[dt.date]) -> DataFrame:
    """What the online snapshot holds in each of ``months``, once the rows up to that ``month`` have arrived."""
    so_far = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = newest_readings(rows, "month").select("patient_id", "month", newest_reading().over(so_far).alias("r"))
    return hold(newest, ["patient_id"], months).select("patient_id", "r.*", "month")


def stream_feature_push(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files: str | None = None, max_files_per_trigger: int | None = None,
                        once: bool = True, after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Keep the newest wearable reading per patient current in the online snapshot.

    A replayed batch merges the same rows again, which changes nothing.
    """
    home = stream_home(spark, "feature_push", data_dir, out_dir)
    snapshots = Snapshots(spark, home)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh, before = newest_readings(batch), snapshots.newest()
        snapshots.replace(newest_readings(fresh.unionByName(before)) if before is not None else fresh)

    run_stream(stream_source(spark, data_dir, "wearable_readings", files, max_files_per_trigger), home, handle, once, after_batch)
    return snapshots.newest(newest_readings(spark.createDataFrame([], SCHEMAS["wearable_readings"])))


WINDOW_HOURS = 4
WINDOW = ["model_name", "window_start"]


def with_window(rows: DataFrame, *more: str) -> DataFrame:
    """The monitored columns and ``more``, with the start of the window and the day that each prediction falls in."""
    return rows.select("prediction_id", "model_name", "prediction_date", "probability", "ground_truth",
                       F.window("prediction_date", f"{WINDOW_HOURS} hours").start.alias("window_start"), F.to_date("prediction_date").alias("day"),
                       *more)


def window_counts(rows: DataFrame, *by: str) -> DataFrame:
    lab = F.col("ground_truth").isNotNull() & F.col("probability").isNotNull()
    y = F.col("ground_truth") == 1
    yh = F.col("probability") > 0.5
    return rows.groupBy(*WINDOW, *by).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(lab, 1)).alias("n_labelled"),
        F.count(F.when(lab & y & yh, 1)).alias("tp"), F.count(F.when(lab & ~y & yh, 1)).alias("fp"),
        F.count(F.when(lab & ~y & ~yh, 1)).alias("tn"), F.count(F.when(lab & y & ~yh, 1)).alias("fn"))


def flag_degraded(windows: DataFrame, drop: float = 0.05, by: tuple[str, ...] = ()) -> DataFrame:
    acc = F.when(F.col("n_labelled") > 0, (F.col("tp") + F.col("tn")) / F.col("n_labelled")).otherwise(F.lit(0.0))
    w = Window.partitionBy("model_name", *by).orderBy("window_start")
    out = windows.withColumn("accuracy", acc)
    prev = F.lag("accuracy").over(w)
    return out.withColumn("degraded", F.coalesce(F.col("accuracy") < prev - F.lit(drop), F.lit(False)))


def monitored_windows(rows: DataFrame, months: list[dt.date]) -> DataFrame:
    """What monitoring tells in each of ``months``, once the rows up to that ``month`` have arrived."""
    counts = window_counts(first_copies(with_window(rows, "month"), "prediction_id"), "month")
    so_far = Window.partitionBy(*WINDOW).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = counts.select(*WINDOW, "month", *[F.sum(c).over(so_far).alias(c) for c in counts.columns if c not in (*WINDOW, "month")])
    return flag_degraded(hold(total, WINDOW, months), by=("month",))


def stream_monitoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      files: str | None = None, max_files_per_trigger: int | None = None,
                      once: bool = True, after_batch: Callable[[int], None] | None = None) -> DataFrame:
    """Four-hour confusion counts per model from the arriving log, with degraded windows flagged."""
    home = stream_home(spark, "monitoring", data_dir, out_dir)
    log_path, snapshots = f"{home}/log", Snapshots(spark, home)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_window(batch)
        days = append_new(rows, "prediction_id", log_path, "day")
        if not days:
            return
        touched, before, logged = rows.select(*WINDOW).distinct(), snapshots.newest(), read_partitions(rows, log_path, days)
        counts = window_counts(logged).join(touched, WINDOW, "left_semi")
        snapshots.replace(before.join(touched, WINDOW, "left_anti").unionByName(counts) if before is not None else counts)

    run_stream(stream_source(spark, data_dir, "prediction_log", files, max_files_per_trigger), home, handle, once, after_batch)
    result = flag_degraded(snapshots.newest(window_counts(with_window(spark.createDataFrame([], SCHEMAS["prediction_log"])))))
    result.filter("degraded").select("model_name", "window_start", "accuracy",
                                     F.lit("performance_degradation").alias("alert_type"),
                                     F.lit("high").alias("severity")) \
        .write.parquet(run_dir(spark, "streams/monitoring_alerts", out_dir))
    return result
